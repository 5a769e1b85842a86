"""Upserts for partitioned tables: streaming jobs append changes, and batch jobs overwrite partitions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from dayweave.operators.rows import join_null_safe, union_all
from dayweave.sources.table import Table


def build_deduplication_sql(keys: str, order_by: str, unless: str = "false") -> str:
    """Build a SQL template that keeps each key's first row, except tombstones matching the ``unless`` predicate."""
    ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS _rank FROM {{rows}}"
    return (
        f"SELECT * EXCEPT (_rank) FROM ({ranked_sql}) WHERE _rank = 1 AND NOT {unless}"
    )


def replace_rows(
    table: Table,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    keys: Sequence[str],
    **progress: Any,
) -> None:
    """Delete rows matching ``deletes_df`` on ``keys`` and insert ``inserts_df``, rewriting affected partitions.

    Both DataFrames must include the partition column. They are read twice, so they should be materialized.
    """
    affected_partitions = table.partitions_of(
        union_all(df.select(table.partition_by) for df in (deletes_df, inserts_df))
    )
    retained_df = join_null_safe(
        table.read(affected_partitions), deletes_df.select(*keys), keys, "anti"
    )
    table.replace_partitions(
        retained_df.unionByName(inserts_df), affected_partitions, **progress
    )
