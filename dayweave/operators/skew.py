"""Hot key detection and skew mitigation through salting and range splitting."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from dayweave.operators.rows import join_null_safe
from dayweave.sources.frames import create_local_df

HOT_KEY_ROWS_SETTING = "spark.dayweave.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_MAX_HOT_KEYS = 10_000
# Sampling about this many rows per split estimates key sizes to within a few percent.
_SAMPLE_ROWS_PER_SPLIT = 1_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count a key must exceed before it can be split."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys with the number of splits (``_pieces``) each needs, or None if there are none.

    A key is hot if its row count exceeds both ``spark.dayweave.hotKeyRows`` and 1/10,000 of the total.
    This caps the result at roughly 10,000 keys, so it is safe to broadcast. Estimated counts are enough,
    because they affect only how work is distributed, not the output.
    """
    sample = _sample_for_key_sizes(df)
    return sample and sample.hot_keys(keys)


class _KeySample(NamedTuple):
    rows: DataFrame
    rows_per_piece: float

    def hot_keys(self, keys: Sequence[str]) -> DataFrame | None:
        split_counts = self.rows.groupBy(*keys).agg(
            ceil(count("*") / self.rows_per_piece).alias("_pieces")
        )
        hot_key_rows = split_counts.filter(col("_pieces") > 1).collect()
        return (
            broadcast(
                create_local_df(
                    split_counts.sparkSession, hot_key_rows, split_counts.schema
                )
            )
            if hot_key_rows
            else None
        )


def _sample_for_key_sizes(df: DataFrame) -> _KeySample | None:
    """Sample ``df`` to estimate key sizes, or return None if all rows fit in a single split."""
    total_rows = df.count()
    threshold = max(get_hot_key_threshold(df.sparkSession), total_rows // _MAX_HOT_KEYS)
    fraction = min(1.0, _SAMPLE_ROWS_PER_SPLIT / threshold)
    return (
        _KeySample(df.sample(fraction, seed=0), threshold * fraction)
        if total_rows > threshold
        else None
    )


def left_join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    crowded: Literal["left", "right"],
) -> DataFrame:
    """Left join on ``keys``, salting hot keys on the skewed side named by ``crowded``.

    AQE cannot split skewed partitions on the right side of a left join, or in a join that reuses an
    aggregation's shuffle. Hot keys are therefore salted explicitly, and the few matching rows on the
    other side are replicated for every salt value.
    """
    hot_keys_df = hot_keys(left if crowded == "left" else right, keys)
    if hot_keys_df is None:
        return left.join(
            _disable_broadcast(right) if crowded == "right" else right,
            list(keys),
            "left",
        )
    num_salts = coalesce("_pieces", lit(1))

    def add_salt(df: DataFrame) -> DataFrame:
        # Unlike a random salt, this is stable across task retries. The partition ID spreads out duplicate rows.
        salt = pmod(xxhash64(*df.columns, spark_partition_id()), num_salts)
        return (
            join_null_safe(df, hot_keys_df, keys, "left")
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    def replicate_per_salt(df: DataFrame) -> DataFrame:
        salts = sequence(lit(0), num_salts - 1)
        return df.join(hot_keys_df, list(keys), "left").withColumn(
            "_salt", explode(salts)
        )

    if crowded == "left":
        return (
            add_salt(left)
            .join(replicate_per_salt(right), [*keys, "_salt"], "left")
            .drop("_salt", "_pieces")
        )
    salted_right = _disable_broadcast(add_salt(right).withColumn("_matched", lit(True)))
    joined = replicate_per_salt(left).join(salted_right, [*keys, "_salt"], "left")
    # A hot key always matches on at least one salt, so drop its unmatched replicas to avoid spurious null rows.
    return joined.filter(col("_matched") | col("_pieces").isNull()).drop(
        "_salt", "_pieces", "_matched"
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since highly compressed data can look small enough on disk to broadcast."""
    return df.hint("merge")


def split_hot_keys_by_range(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame | None:
    """Add a ``block`` column that splits hot keys into ranges of ``order_col``, or return None if no key is hot.

    Boundaries are quantiles, so blocks are balanced regardless of the value distribution. Other keys
    are not split and get a null ``block``.
    """
    sample = _sample_for_key_sizes(df.select(*keys, order_col))
    hot_keys_df = sample and sample.hot_keys(keys)
    if hot_keys_df is None:
        return None
    num_blocks = sum(row["_pieces"] for row in hot_keys_df.collect())

    def with_split_counts(input_df: DataFrame) -> DataFrame:
        return (
            join_null_safe(input_df, hot_keys_df, keys, "left")
            if keys
            else input_df.withColumn("_pieces", lit(num_blocks))
        )

    is_hot = col("_pieces").isNotNull()
    discretizer = QuantileDiscretizer(
        numBuckets=num_blocks,
        relativeError=0.1 / num_blocks,
        inputCol=order_col,
        outputCol="block",
    )
    split_df = discretizer.fit(with_split_counts(sample.rows).filter(is_hot)).transform(
        with_split_counts(df)
    )
    return split_df.withColumn("block", when(is_hot, col("block").cast("int"))).drop(
        "_pieces"
    )
