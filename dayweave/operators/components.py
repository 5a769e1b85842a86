"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from dayweave.operators.skew import get_hot_key_threshold, left_join_salted
from dayweave.sources.scratch import materialize

LeftJoin = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` has two columns of the same sortable type. The large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), reduce every component to a star graph.
    Path lengths shrink geometrically, and the number of edges never grows.
    """
    src_col, dst_col = edges.columns
    # Direct every edge from the larger node to the smaller one.
    directed_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    directed_edges = materialize(
        directed_edges.filter(col("node") != col("root")).distinct()
    )
    while True:
        needs_iteration, max_degree = _get_convergence_stats(directed_edges)
        if not needs_iteration:
            return directed_edges
        # Neither step increases a node's out-degree, so the current degrees are enough to detect join skew.
        is_skewed = max_degree > get_hot_key_threshold(edges.sparkSession)
        join_fn = partial(left_join_salted, crowded="left") if is_skewed else _left_join
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges, join_fn)), join_fn)
        )


def _left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return left.join(right, keys, "left")


def _large_star(edges: DataFrame, join_fn: LeftJoin) -> DataFrame:
    """Redirect each edge to its target's smallest out-neighbour, if it has one."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = join_fn(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame, join_fn: LeftJoin) -> DataFrame:
    """Connect each node and its other out-neighbours to its smallest out-neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = join_fn(edges, min_neighbours, ["node"])
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source.alias("node"), col("lowest").alias("root")).distinct()


def _get_convergence_stats(edges: DataFrame) -> tuple[bool | None, int | None]:
    """Return whether any non-root node still has multiple edges (not converged), and the maximum degree."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "vertex")
    degrees = endpoints.groupBy("vertex").agg(
        count_if(col("end") == "node").alias("outgoing"), count("*").alias("links")
    )
    return degrees.agg(
        bool_or((col("outgoing") > 0) & (col("links") > 1)), F.max("links")
    ).first()
