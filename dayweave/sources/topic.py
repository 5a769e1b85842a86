"""The heart-rate topic, backed by a Kafka broker or a directory of files.

Both backends expose the columns ``topic_partition``, ``msg_offset``, ``broker_ts`` and ``msg_value``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from dayweave.functions.ranges import any_of
from dayweave.functions.times import to_utc_ntz, utc_now
from dayweave.sources.frames import create_local_df
from dayweave.sources.inputs import stream_input
from dayweave.sources.schemas import INPUT_TABLES
from dayweave.sources.warehouse import Warehouse


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Spark's Kafka connector must be on the classpath."""

    broker: str
    name: str

    def stream(
        self,
        spark: SparkSession,
        batch_limit: int | None = None,
        start_offsets: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Stream messages from the per-partition ``start_offsets``, or from the earliest offsets if omitted."""
        # Without minPartitions, each Kafka partition maps to a single task, however skewed the batch is.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(
            reader.options(**self.stream_options(batch_limit, start_offsets)).load()
        )

    def stream_options(
        self, batch_limit: int | None, start_offsets: Mapping[int, int] | None
    ) -> dict[str, str]:
        options = self._subscription
        if start_offsets:
            options["startingOffsets"] = json.dumps({self.name: start_offsets})
        if batch_limit:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return options

    def extents(self, spark: SparkSession) -> DataFrame:
        """Fetch offset ranges (see :func:`get_offset_ranges`) from the broker without reading any messages."""
        deser_cls = "org.apache.kafka.common.serialization.ByteArrayDeserializer"
        config = {
            "bootstrap.servers": self.broker,
            "key.deserializer": deser_cls,
            "value.deserializer": deser_cls,
        }
        consumer = getattr(
            spark._jvm, "org.apache.kafka.clients.consumer.KafkaConsumer"
        )(config)
        try:
            partition_cls = getattr(
                spark._jvm, "org.apache.kafka.common.TopicPartition"
            )
            partitions = [
                partition_cls(self.name, info.partition())
                for info in consumer.partitionsFor(self.name)
            ]
            first_offsets = consumer.beginningOffsets(partitions)
            end_offsets = consumer.endOffsets(partitions)
            rows = [
                (tp.partition(), first_offsets[tp], end_offsets[tp])
                for tp in partitions
            ]
        finally:
            consumer.close()
        return create_local_df(
            spark,
            rows,
            "topic_partition bigint, first_offset bigint, end_offset bigint",
        )

    def retained(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently retained in the topic."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self._subscription).load()
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return an at-least-once writer for ``msg_value``. Each batch waits for acks from all in-sync replicas."""
        options = {
            "kafka.bootstrap.servers": self.broker,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }
        values = messages.select(col("msg_value").alias("value"))
        return values.writeStream.format("kafka").options(topic=self.name, **options)

    @property
    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.broker,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files."""

    path: str

    def stream(
        self,
        spark: SparkSession,
        batch_limit: int | None = None,
        start_offsets: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Stream at most ``batch_limit`` files per batch. The scan skips messages before ``start_offsets``."""
        return stream_input(spark, "topic_messages", self.path, batch_limit).filter(
            is_unread(start_offsets or {})
        )

    def extents(self, spark: SparkSession) -> DataFrame:
        return get_offset_ranges(self.retained(spark))

    def retained(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(INPUT_TABLES["topic_messages"]).parquet(self.path)

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return an exactly-once writer that puts all messages in partition 0, preserving their ``msg_offset``."""
        records = messages.select(
            lit(0).cast("bigint").alias("topic_partition"),
            "msg_offset",
            utc_now().alias("broker_ts"),
            "msg_value",
        )
        return records.writeStream.format("parquet").option("path", self.path)


Topic = KafkaTopic | FolderTopic


def input_topic(warehouse: Warehouse) -> FolderTopic:
    """Return the default topic for consumers, backed by the ``topic_messages`` input table."""
    return FolderTopic(str(warehouse.input_path("topic_messages")))


def get_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return the ``first_offset`` (inclusive) and ``end_offset`` (exclusive) of each non-empty partition."""
    return messages.groupBy("topic_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def is_unread(start_offsets: Mapping[int, int]) -> Column:
    """Match messages at or after their partition's start offset. Partitions without one are read in full."""
    partition = col("topic_partition")
    offset = col("msg_offset")
    return ~any_of(
        (partition == part_id) & (offset < start)
        for part_id, start in start_offsets.items()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("msg_offset"),
        to_utc_ntz(col("timestamp")).alias("broker_ts"),
        col("value").alias("msg_value"),
    )
