"""Tests that operators with a shuffle return the same rows after shuffle data is lost."""

import pytest

from dayweave.llm import queries
from tests.failures import assert_recovers

QUERIES = [
    queries.source_mix,
    queries.shard_assignments,
    queries.chat_texts,
    queries.near_duplicate_groups,
    queries.contamination_report,
    queries.repeat_removal_report,
]


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_shuffle_data_loss(spark, data_root, query):
    def collect_sorted_rows() -> list:
        return sorted(query(spark, str(data_root / "sf0.001")).collect())

    def run_and_check() -> None:
        assert collect_sorted_rows() == expected

    expected = collect_sorted_rows()
    assert_recovers(
        spark, run_and_check, partitions=2 * spark.sparkContext.defaultParallelism
    )
