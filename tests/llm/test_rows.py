import pytest

from dayweave.llm import rows
from tests.llm.corpus import create_df
from tests.support import get_query_plan


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1_000, False)])
def test_broadcast_respects_byte_threshold(spark, monkeypatch, length, is_broadcast):
    monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", 1_000)
    right_df = rows.broadcast_if_small(create_df(spark, [(1, "x" * length)]))
    assert (
        "Broadcast"
        in get_query_plan(spark.range(9).toDF("doc_id").join(right_df, "doc_id"))
    ) == is_broadcast
