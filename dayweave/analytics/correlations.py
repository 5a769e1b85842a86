"""Correlations between sleep, readiness, activity, weather and commits."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from dayweave.functions.measures import (
    AIR_KELVIN_BOUNDS,
    NIGHT_SECONDS_BOUNDS,
    SCORE_BOUNDS,
)
from dayweave.functions.statistics import pearson
from dayweave.models import daily
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.models.staging import read_staging
from dayweave.operators.ranks import mean_rank, with_cumulative_counts
from dayweave.sources.frames import create_local_df
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse

_LAG_DAYS = [-1, 0, 1]
_TEMPERATURE_BIN_KELVIN = 5


def compute_lagged_correlations(
    scores: DataFrame, commit_counts: DataFrame
) -> DataFrame:
    """Correlate daily ``sleep_score`` with the commit count ``lag_days`` later, per subject and lag."""
    lagged_scores = scores.withColumn("lag_days", explode(lit(_LAG_DAYS)))
    pairs = lagged_scores.withColumn("day", date_add("day", "lag_days")).join(
        commit_counts, SUBJECT_DAY_KEY, "left"
    )
    return pairs.groupBy("subject_id", "lag_days").agg(
        count("*").alias("days"),
        pearson(col("sleep_score"), zeroifnull("commit_count")).alias("correlation"),
    )


def compute_correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman coefficients for every column pair, over rows where both are non-null.

    Ranks differ from pair to pair, because each pair has its own complete rows. They are computed from
    distinct value counts and joined back, which avoids sorting the full dataset by value.
    """
    df = materialize(df.select(*(col(name).cast("double") for name in measures)))
    ranks = materialize(_compute_pairwise_ranks(df, measures))
    ranked_df = df
    for name in measures:
        measure_ranks = ranks.filter(col("measure") == name)
        rank_lookup = measure_ranks.select(
            col("value").alias(name), struct(*measures).alias(f"{name}_ranks")
        )
        ranked_df = ranked_df.join(rank_lookup, name, "left")

    pairs = [
        (pair_id, a, b)
        for pair_id, (a, b) in enumerate(combinations(sorted(measures), 2))
    ]

    def build_pair_struct(pair_id: int, a: str, b: str) -> Column:
        columns = {
            "a": a,
            "b": b,
            "rank_a": f"{a}_ranks.{b}",
            "rank_b": f"{b}_ranks.{a}",
        }
        return struct(
            lit(pair_id).alias("pair"),
            *(col(column).alias(field) for field, column in columns.items()),
        )

    stacked_df = ranked_df.select(
        inline(array(*(build_pair_struct(*pair) for pair in pairs)))
    )
    coefficients = stacked_df.groupBy("pair").agg(
        count_if(isnotnull("a") & isnotnull("b")).alias("days"),
        pearson(col("a"), col("b")).alias("pearson"),
        pearson(col("rank_a"), col("rank_b")).alias("spearman"),
    )
    pair_names = create_local_df(
        df.sparkSession, pairs, "pair int, metric_a string, metric_b string"
    )
    return pair_names.join(coefficients, "pair", "left").drop("pair").fillna(0, "days")


def _compute_pairwise_ranks(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Rank each ``value`` of each ``measure`` over pairwise-complete rows, with one column per paired measure."""
    flagged_df = df.withColumn(
        "has", struct(*(isnotnull(name).alias(name) for name in measures))
    )
    value_counts = (
        flagged_df.unpivot("has", list(measures), "measure", "value")
        .filter(isnotnull("value"))
        .groupBy("measure", "value")
        .agg(*(count_if(col("has")[name]).alias(name) for name in measures))
        .unpivot(["measure", "value"], list(measures), "partner", "count")
    )
    cumulative_counts = with_cumulative_counts(
        value_counts.filter(col("measure") != col("partner")), ["measure", "partner"]
    )
    return cumulative_counts.groupBy("measure", "value").agg(
        *(
            F.max(when(col("partner") == name, mean_rank())).alias(name)
            for name in measures
        )
    )


def aggregate_by_weather(
    steps: DataFrame, readiness: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate steps and readiness by the condition and temperature bin of each day's latest valid observation."""
    observations = daily.filter_valid_observations(weather)
    conditions = daily.get_latest_observations(observations).select(
        *SUBJECT_DAY_KEY,
        col("weather_main").alias("weather_condition"),
        (floor(col("temp_kelvin") / _TEMPERATURE_BIN_KELVIN) * _TEMPERATURE_BIN_KELVIN)
        .cast("int")
        .alias("band_kelvin"),
    )
    # The step baseline is the mean over all of a subject's days, so drop days without weather only afterwards.
    daily_df = steps.join(conditions, SUBJECT_DAY_KEY, "left").join(
        readiness, SUBJECT_DAY_KEY, "left"
    )
    lift = col("steps") - avg("steps").over(Window.partitionBy("subject_id"))
    return (
        daily_df.withColumn("lift", lift)
        .filter(isnotnull("band_kelvin"))
        .groupBy("weather_condition", "band_kelvin")
        .agg(
            count("*").alias("days"),
            count_distinct("subject_id").alias("subjects"),
            avg("steps").alias("avg_steps"),
            avg("lift").alias("step_lift"),
            avg("readiness").alias("avg_readiness"),
        )
    )


def sleep_commit_correlation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correlate each subject's sleep score with their commit count on the previous, same and next day."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    main_sleep = daily.select_main_sleep(read_staging(warehouse, "sleep"))
    scores = main_sleep.filter(isnotnull("day") & SCORE_BOUNDS.contain("sleep_score"))
    return compute_lagged_correlations(
        scores, daily.commit_counts(read_staging(warehouse, "commits"))
    )


def cross_domain_correlations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Correlate sleep, readiness, steps, temperature and commits over all subject-days with sleep data."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    daily_sleep = daily.aggregate_daily(
        read_staging(warehouse, "sleep"),
        sessions=count("*"),
        sleep=F.max(NIGHT_SECONDS_BOUNDS.keep("total_sleep_duration")),
        readiness=F.max(SCORE_BOUNDS.keep("readiness_score")),
    )
    temperatures = daily.aggregate_daily(
        read_staging(warehouse, "weather"),
        temp=F.max(AIR_KELVIN_BOUNDS.keep("temp_kelvin")),
    )
    daily_df = (
        daily_sleep.join(
            daily.steps(read_staging(warehouse, "activity")), SUBJECT_DAY_KEY, "left"
        )
        .join(temperatures, SUBJECT_DAY_KEY, "left")
        .join(
            daily.commit_counts(read_staging(warehouse, "commits")),
            SUBJECT_DAY_KEY,
            "left",
        )
        .withColumn("commits", zeroifnull("commit_count"))
    )
    return compute_correlation_matrix(
        daily_df, ["commits", "readiness", "sleep", "steps", "temp"]
    )


def weather_impact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report steps and readiness by weather, including step lift over each subject's baseline."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return aggregate_by_weather(
        daily.steps(read_staging(warehouse, "activity")),
        daily.readiness(read_staging(warehouse, "sleep")),
        read_staging(warehouse, "weather"),
    )
