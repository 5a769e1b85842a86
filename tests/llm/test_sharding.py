import random
from collections import defaultdict
from functools import cache
from itertools import pairwise
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, xxhash64

from dayweave.llm.arrays import sizes_to_offsets
from dayweave.llm.sharding import SizeHistogram, assign_shards, write_shards
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def make_outline(sizes):
    return SizeHistogram(
        sizes_to_offsets(sizes), np.arange(len(sizes) + 1), np.array(sizes)
    )


def compute_shard_sizes(sizes, num_shards):
    return np.diff([0, *make_outline(sizes).cuts(num_shards), sum(sizes)]).tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 7, 50]), min_size=1, max_size=14),
    st.integers(1, 16),
)
def test_minimizes_max_shard_size_and_empty_shard_count(sizes, num_shards):
    @cache
    def compute_min_capacity(start, remaining_shards):
        if remaining_shards == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), compute_min_capacity(end, remaining_shards - 1))
            for end in range(start, len(sizes) + 1)
        )

    shard_sizes = compute_shard_sizes(sizes, num_shards)
    assert max(shard_sizes) == compute_min_capacity(0, num_shards)
    assert np.count_nonzero(shard_sizes) == min(num_shards, len(sizes))
    assert set(np.cumsum(shard_sizes)) <= set(np.cumsum(sizes))


def test_oversized_group_does_not_skew_other_shards():
    assert compute_shard_sizes([1] * 90 + [500], 4) == [30, 30, 30, 500]


def test_histogram_boundaries_achieve_optimal_max_shard_size(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, f"{doc_id % 5_000}", rng.choice([1, 5, 400]))
        for doc_id in range(6_000)
    ]
    sharded_df = assign_shards(
        create_df(spark, rows, "doc_id long, text string, weight long"),
        7,
        col("weight"),
    )
    groups = (
        sharded_df.groupBy(xxhash64("text").alias("key"), "shard")
        .sum("size")
        .orderBy("key")
        .collect()
    )
    assert len(groups) == 5_000 and all(
        previous.shard <= current.shard for previous, current in pairwise(groups)
    )
    shard_sizes = np.bincount(
        [group.shard for group in groups], [group[2] for group in groups]
    )
    assert (len(shard_sizes), shard_sizes.max()) == (
        7,
        make_outline([group[2] for group in groups]).capacity(7),
    )


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_assigns_slots_to_edge_case_rows_and_colocates_duplicates(spark, shards):
    rows = make_edge_case_documents() + [(doc_id, "hot") for doc_id in range(300)]
    sharded_rows = assign_shards(
        with_conflicting_columns(create_df(spark, rows)), shards
    ).collect()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
        assert (row.size, row.lane, row.group_key) == (
            max(len((row.text or "").encode()), 1),
            "mine",
            "mine",
        )
    assert len(sharded_rows) == len(rows) and set(slots_by_shard) == set(
        range(min(shards, len(shards_by_text)))
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())


def test_writes_all_rows_in_slot_order_and_splits_skewed_shard_across_files(
    spark, tmp_path
):
    rows = make_edge_case_documents() + [(doc_id, "hot") for doc_id in range(300)]
    path = str(tmp_path / "shards")
    sharded_df = assign_shards(
        with_conflicting_columns(create_df(spark, rows)).withColumn(
            "_metadata", lit("mine")
        ),
        4,
    )
    manifest = write_shards(sharded_df, path).orderBy("shard", "first_slot").collect()
    written_rows = []
    row_counts = defaultdict(int)
    for entry in manifest:
        file_data = (
            pq.ParquetFile(unquote(urlparse(entry.file).path)).read().to_pydict()
        )
        assert file_data["slot"] == list(
            range(row_counts[entry.shard], row_counts[entry.shard] + entry.n_rows)
        )
        assert (entry.first_slot, entry.size) == (
            file_data["slot"][0],
            sum(file_data["size"]),
        )
        row_counts[entry.shard] += entry.n_rows
        written_rows += zip(file_data["doc_id"], file_data["text"])
    assert_rows_equal(written_rows, rows)
    assert len(manifest) > len(row_counts) == 4
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(sharded_df, path)


def test_empty_input_returns_no_rows(spark, tmp_path):
    sharded_df = assign_shards(create_df(spark, []), 40)
    assert (
        sharded_df.collect()
        == write_shards(sharded_df, str(tmp_path / "shards")).collect()
        == []
    )
