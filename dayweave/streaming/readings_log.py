"""Store the readings a stream has processed, so results can be recomputed when late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dayweave.models.heart import DEVICE_DAY_KEY
from dayweave.sources.warehouse import Warehouse
from dayweave.streaming.runner import is_batch_pending
from dayweave.streaming.spans import read_rows_in_slots

READING_COLUMNS = [*DEVICE_DAY_KEY, "event_ts", "bpm"]


class ReadingsLog:
    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._table = warehouse.table(name, "day", order_by="event_ts")

    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if an interrupted attempt already wrote it."""
        if is_batch_pending(self._table, batch_id):
            self._table.append(readings.select(READING_COLUMNS), batch=batch_id)

    def within(self, slots: DataFrame) -> DataFrame:
        """Return the readings in the given per-device time slots."""
        return read_rows_in_slots(self._table, slots, "event_ts")
