"""K-means clustering of subjects by their mean sleep measures."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
)

from dayweave.models import daily
from dayweave.models.staging import read_staging
from dayweave.parallel import parallel_map
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse

MEASURES = ["avg_hours", "avg_efficiency", "avg_lowest_rate"]

# k-means converges to a local optimum that depends on initialization, so keep the best of several runs.
_NUM_INITIALIZATIONS = 6
_MAX_ITERATIONS = 1_000
# A standard deviation below this is floating-point noise from averaging equal values.
_STDDEV_TOLERANCE = 1e-12


def build_sleep_profiles(sleep: DataFrame) -> DataFrame:
    source_columns = ["sleep_hours", "efficiency", "resting_rate"]
    means = [avg(column).alias(name) for column, name in zip(source_columns, MEASURES)]
    return daily.complete_sessions(sleep).groupBy("subject_id").agg(*means)


def compute_scaling_stats(profiles: DataFrame) -> DataFrame:
    """Compute the ``mean`` and population standard ``deviation`` of each measure."""
    unpivoted = profiles.unpivot([], MEASURES, "measure", "value")
    return unpivoted.groupBy("measure").agg(
        avg("value").alias("mean"), stddev_pop("value").alias("deviation")
    )


def assign_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means on the numeric array column ``point`` and add a ``cluster`` column."""
    if points.isEmpty():
        return points.withColumn("cluster", lit(0))
    vectors = points.withColumn("features", array_to_vector(col("point"))).persist()

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=num_clusters - 1,
            maxIter=_MAX_ITERATIONS,
            tol=2e-3,
        )
        model = kmeans.setPredictionCol("cluster").fit(vectors)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"k-means did not settle within {_MAX_ITERATIONS} passes"
            )
        return model

    try:
        models = parallel_map(points.sparkSession, fit, range(_NUM_INITIALIZATIONS))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return materialize(best_model.transform(vectors).drop("features"))
    finally:
        vectors.unpersist()


def _standardize_features(scaling_stats: DataFrame) -> Column:
    nonconstant = {
        row.measure: row
        for row in scaling_stats.collect()
        if row.deviation > _STDDEV_TOLERANCE
    }
    return array(
        *(
            (
                (col(name) - nonconstant[name].mean) / nonconstant[name].deviation
                if name in nonconstant
                else lit(0.0)
            )
            for name in MEASURES
        )
    )


def sleep_profile_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, clusters: int = 4
) -> DataFrame:
    """Cluster subjects by sleep duration, efficiency and resting heart rate.

    ``distance`` is the distance to the subject's cluster centroid, in standard deviations. Scaling statistics
    are written to ``models.sleeper_scaling`` and centroids to ``models.sleeper_centres``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    profiles = materialize(build_sleep_profiles(read_staging(warehouse, "sleep")))
    scaling_stats = warehouse.store(
        "models.sleeper_scaling", compute_scaling_stats(profiles)
    )
    clustered = assign_clusters(
        profiles.withColumn("point", _standardize_features(scaling_stats)), clusters
    )

    dimensions = range(len(MEASURES))
    cluster_means = clustered.groupBy("cluster").agg(
        array(*(avg(col("point")[dim]) for dim in dimensions)).alias("centre"),
        count("*").alias("subjects"),
    )
    centroids = warehouse.store("models.sleeper_centres", cluster_means)
    distance = sqrt(
        sum(F.pow(col("point")[dim] - col("centre")[dim], 2) for dim in dimensions)
    )
    # There is one centroid per cluster, so the table is small enough to broadcast.
    return clustered.join(broadcast(centroids), "cluster").select(
        "subject_id", *MEASURES, "cluster", distance.alias("distance")
    )
