"""Deduplicate chat logs and render complete conversations as training texts.

Services often log the full history with every request. Training on these snapshots would repeat the
early turns many times, so conversations that are a prefix of a longer one are dropped.

Logs can be arbitrarily skewed by ``conv_id``, so conversations are processed in parts of bounded size. Part
boundaries depend only on preceding turns, so a snapshot is split at the same points as the full conversation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bit_xor,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    isnull,
    lead,
    length,
    lit,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from dayweave.llm.rows import add_running_total
from dayweave.operators.rows import join_null_safe
from dayweave.operators.sieve import BloomFilter
from dayweave.sources.scratch import materialize

PART_CHARS = 1 << 22

# Overhead added to each turn's role and text length, which bounds the number of turns in a part.
_TURN_OVERHEAD_CHARS = 32
_PART_KEY = ["thread", "part"]
_TURN_KEY = ["thread", "turn", "digest"]


class ChatTemplate(NamedTuple):
    """Delimiters around each turn's role and content. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Deduplicate and render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``. The spans are
    zero-based, half-open code point ranges covering the content and end marker of each ``trained_role`` turn.
    Each conversation produces one row with ``part`` 0 unless it exceeds about ``part_chars`` code points.
    Longer ones are split at turn boundaries into parts 0, 1, 2 and so on, each with its own turn count and
    spans. Concatenating the parts gives the full text.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among exact duplicates, the
    smallest ``conv_id`` is kept and ``n_copies`` holds the count. Turn numbers only determine order: nulls sort
    last and ties are broken by content hash. Duplicate rows count once. A null role becomes ``unknown``, a
    null text becomes empty, and a turn with a null ``conv_id`` is its own conversation. Texts are rendered
    verbatim, without truncation. Other columns are ignored, and empty input produces empty output.
    """
    long_threads, short_threads = _split_by_size(_prepare_turns(turns), part_chars)
    long_threads = long_threads.withColumn("digest", _hash_turn())
    part_assignments = materialize(_cuts(long_threads, part_chars))
    single_part_turns = short_threads.withColumns(
        {
            "digest": _hash_turn(),
            "part": lit(0),
            "seed": lit(0),
            "has_sequel": lit(False),
        }
    )
    deduped_threads = _deduplicate_threads(
        single_part_turns.select(part_assignments.columns).union(part_assignments)
    )

    deduped_parts = deduped_threads.join(
        part_assignments.select(_PART_KEY).distinct(), "thread", "left"
    ).fillna(0, "part")
    content_cols = [*_PART_KEY, "turn", "role", "text"]
    all_turns = single_part_turns.select(content_cols).union(
        join_null_safe(long_threads.distinct(), part_assignments, _TURN_KEY).select(
            content_cols
        )
    )
    return _render_conversations(
        all_turns.repartition(*_PART_KEY).join(deduped_parts, _PART_KEY).distinct(),
        template,
        trained_role,
    )


def _prepare_turns(turns: DataFrame) -> DataFrame:
    """Fill null roles and texts, and add the ``thread`` key that identifies each turn's conversation."""
    filled_turns = turns.select("conv_id", "turn", "role", "text").fillna(
        {"role": "unknown", "text": ""}
    )
    thread_key = struct(when(isnull("conv_id"), _hash_turn()).alias("stray"), "conv_id")
    return filled_turns.select(thread_key.alias("thread"), "turn", "role", "text")


def _split_by_size(turns: DataFrame, part_chars: int) -> tuple[DataFrame, DataFrame]:
    """Split turns into those of threads that may need multiple parts and those guaranteed to fit in one."""
    thread_sizes = turns.groupBy(xxhash64("thread").alias("key")).agg(
        F.sum(_estimate_turn_chars()).alias("size")
    )
    oversized_threads = materialize(thread_sizes.filter(col("size") > part_chars))
    return BloomFilter.of(oversized_threads, col("key")).split(
        turns, xxhash64("thread")
    )


def _cuts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Assign each distinct turn a ``part``, ``seed`` (hash of all earlier parts) and ``has_sequel`` (more parts follow)."""
    turn_sizes = turns.select(
        *_TURN_KEY,
        isnull("turn").alias("unnumbered"),
        _estimate_turn_chars().alias("weight"),
    ).distinct()
    running_totals = add_running_total(
        turn_sizes, "weight", ["unnumbered", "turn", "digest"], within=["thread"]
    )
    bucketed_turns = running_totals.withColumn(
        "stretch", floor((col("total") - col("weight")) / part_chars)
    )
    bucket_hashes = bucketed_turns.groupBy("thread", "stretch").agg(
        bit_xor(xxhash64("total", "digest")).alias("hash")
    )
    thread_window = Window.partitionBy("thread").orderBy("stretch")
    parts = bucket_hashes.select(
        "thread",
        "stretch",
        (row_number().over(thread_window) - 1).alias("part"),
        zeroifnull(
            bit_xor("hash").over(
                thread_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("seed"),
        lead("stretch").over(thread_window).isNotNull().alias("has_sequel"),
    )
    return bucketed_turns.join(parts, ["thread", "stretch"]).select(
        *_TURN_KEY, "part", "seed", "has_sequel"
    )


def _deduplicate_threads(turns: DataFrame) -> DataFrame:
    """Return one ``thread`` per distinct conversation, dropping prefixes of longer ones. No text is shuffled."""
    numbered_turns = (
        turns.repartition(*_PART_KEY)
        .distinct()
        .withColumn("depth", row_number().over(_turn_order_window()))
    )
    # Fingerprint each prefix with two independent cumulative 64-bit hashes. Including depth makes them order-sensitive.
    prefixes = numbered_turns.select(
        "thread",
        bit_xor(xxhash64("seed", "depth", "digest"))
        .over(_cumulative_turn_window())
        .alias("high"),
        bit_xor(xxhash64("digest", "depth", "seed"))
        .over(_cumulative_turn_window())
        .alias("low"),
        (
            col("has_sequel") | lead("depth").over(_turn_order_window()).isNotNull()
        ).alias("continues"),
    )
    prefix_key = ["high", "low"]
    duplicate_groups = prefixes.filter(~col("continues")).groupBy(*prefix_key)
    distinct_threads = duplicate_groups.agg(
        F.min("thread").alias("thread"), count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter("continues").select(*prefix_key).distinct()
    return distinct_threads.join(proper_prefixes, prefix_key, "anti").select(
        "thread", "n_copies"
    )


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, trained_role: str
) -> DataFrame:
    header = concat(lit(template.before_role), "role", lit(template.after_role))
    content = concat("text", lit(template.after_text))
    end_offset = F.sum(length(header) + length(content)).over(_cumulative_turn_window())
    span = struct(
        (end_offset - length(content)).alias("start"), end_offset.alias("end")
    )
    # Digests do not compress, so recompute them instead of shuffling them with the texts.
    rendered_turns = turns.withColumn("digest", _hash_turn()).select(
        *_PART_KEY,
        "n_copies",
        struct(
            row_number().over(_turn_order_window()),
            concat(header, content).alias("text"),
        ).alias("piece"),
        when(col("role") == trained_role, span).alias("span"),
    )
    rendered_parts = rendered_turns.groupBy(*_PART_KEY, "n_copies").agg(
        count("*").alias("n_turns"),
        array_join(sort_array(collect_list("piece"))["text"], "").alias("text"),
        sort_array(collect_list("span")).alias("trained_spans"),
    )
    return rendered_parts.select(
        "thread.conv_id", "part", "n_turns", "n_copies", "text", "trained_spans"
    )


def _hash_turn() -> Column:
    return unhex(
        substring(sha2(concat_ws(":", length("role"), "role", "text"), 256), 1, 32)
    )


def _estimate_turn_chars() -> Column:
    return length("role").cast("long") + length("text") + _TURN_OVERHEAD_CHARS


def _turn_order_window() -> WindowSpec:
    return Window.partitionBy(*_PART_KEY).orderBy(asc_nulls_last("turn"), "digest")


def _cumulative_turn_window() -> WindowSpec:
    return _turn_order_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
