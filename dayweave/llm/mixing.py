"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual finish time is the
cumulative size of its queue up to and including it, divided by the source's target. Sorting by that time
keeps the sources in their target proportions throughout the stream, which is truncated at the budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from dayweave.llm.rows import (
    DOCUMENT_KEY,
    join_on_document_key,
    broadcast_if_small,
    keyed,
    add_running_total,
)
from dayweave.llm.words import word_count
from dayweave.operators.rows import join_null_safe
from dayweave.sources.scratch import materialize

_CONTENT_COLUMNS = ("text", "source")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``positions`` and ``taken`` to each document.

    The budget is ``budget_share`` times the total size. Sizes are word counts unless ``size`` provides
    another expression over the text. The budget is allocated by ``weights`` (``source``, ``weight``), with
    each target capped at ``max_epochs`` times its source's size; the excess is redistributed to the other
    sources. ``positions`` lists the start offset in the stream of each sample of the document, and ``taken``
    is its size times its sample count. Documents are never split, so a source can miss its target by about
    one document. The result depends only on the rows and ``seed``.

    Null is treated as a regular source. A source without a positive weight is not sampled, and multiple
    weights for one source are summed. Null and empty texts have size 0. Rows with the same id, text and
    source all count, and are sampled together at the same positions. Empty input produces no rows.
    """
    size = word_count("text") if size is None else coalesce(size.cast("long"), lit(0))
    grouped_docs = keyed(
        docs, "source", size.alias("size"), content=_CONTENT_COLUMNS
    ).groupBy(*DOCUMENT_KEY, "source")
    doc_sizes = materialize(
        grouped_docs.agg(F.max("size").alias("size"), F.sum("size").alias("amount"))
    )
    sources = materialize(_join_source_weights(doc_sizes, weights))
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size").cast("double") * max_epochs
    target = when(
        col("weight") > 0,
        least(cap, col("weight") * _solve_target_per_weight(sources, cap, budget)),
    )
    targets = broadcast_if_small(
        sources.select("source", "source_size", target.otherwise(0.0).alias("target"))
    )
    docs_with_targets = join_null_safe(doc_sizes, targets, ["source"])

    schedule = _build_sampling_schedule(
        docs_with_targets.filter(col("target") > 0), max_epochs, seed
    ).filter(col("total") <= budget)
    start_offsets = sort_array(collect_list(col("total") - col("amount")))
    docs_with_positions = join_null_safe(
        docs_with_targets,
        schedule.groupBy(*DOCUMENT_KEY).agg(start_offsets.alias("positions")),
        DOCUMENT_KEY,
        "left",
    )
    positions = coalesce("positions", array().cast("array<long>"))
    plan = docs_with_positions.select(
        *DOCUMENT_KEY, "size", "source_size", "target", positions.alias("positions")
    )
    return join_on_document_key(
        docs,
        plan.withColumn("taken", col("size") * F.size("positions")),
        _CONTENT_COLUMNS,
    )


def explode_mix(mix: DataFrame) -> DataFrame:
    """Explode the result of :func:`mix_sources` into one row per sample. Sort by ``position`` for training."""
    return mix.withColumn("position", explode("positions")).drop("positions", "taken")


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("amount").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return join_null_safe(source_sizes, source_weights, ["source"], "left")


def _solve_target_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the target per unit weight at which the capped targets sum to the budget, or infinity if none exists."""
    target_per_weight = 0.0
    weighted_sources = sources.filter(col("weight") > 0)
    while True:
        is_capped = cap <= col("weight") * target_per_weight
        capped_total, uncapped_weight = weighted_sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if uncapped_weight is None:
            return math.inf
        next_target_per_weight = (budget - (capped_total or 0)) / uncapped_weight
        if next_target_per_weight <= target_per_weight:
            return target_per_weight
        target_per_weight = next_target_per_weight


def _build_sampling_schedule(
    docs_with_targets: DataFrame, epochs: int, seed: int
) -> DataFrame:
    """Return one row per document and epoch, with the cumulative stream size through that row as ``total``."""
    epoch = explode(sequence(lit(1), lit(epochs))).alias("epoch")
    samples = docs_with_targets.select(
        *DOCUMENT_KEY, "source", "amount", "target", epoch
    )
    shuffled = samples.withColumn("lot", xxhash64(lit(seed), "epoch", *DOCUMENT_KEY))
    queue_order = ["epoch", "lot", *DOCUMENT_KEY]
    queues = add_running_total(shuffled, "amount", queue_order, within=["source"])
    finish_times = queues.select(
        *queue_order, "amount", (col("total") / col("target")).alias("finish")
    )
    return add_running_total(finish_times, "amount", ["finish", *queue_order])
