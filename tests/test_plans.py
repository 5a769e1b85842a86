"""Check that physical plans scale to large tables: pruned scans, no cross joins, no row-at-a-time Python UDFs."""

import re

import pytest

from dayweave.jobs import all_jobs
from dayweave.models import daily
from dayweave.models.staging import read_staging
from dayweave.streaming import messages
from tests.support import get_query_plan, settings

REPORTS = [
    name
    for name, job in all_jobs().items()
    if job.__module__.startswith("dayweave.analytics")
]
ONE_ROW_REPORTS = {"heart_log_totals"}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_single_partition_shuffles(
    spark, odd_inputs, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(odd_inputs.run(all_jobs()[name]))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert ("SinglePartition" in plan) == (name in ONE_ROW_REPORTS)


def test_scan_prunes_unused_nested_fields(inputs):
    plan = get_query_plan(
        read_staging(inputs.warehouse, "weather").select("day", "temp_f")
    )
    assert "ReadSchema: struct<dt:string,main:struct<temp:string>>" in plan


def test_bpm_range_filter_is_pushed_down(inputs):
    plan = get_query_plan(inputs.run(all_jobs()["daily_rhythm_fit"]))
    assert "GreaterThanOrEqual(bpm,30)" in plan and "LessThanOrEqual(bpm,120)" in plan


def test_select_main_sleep_applies_group_limit_before_single_shuffle(inputs):
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_query_plan(
            daily.select_main_sleep(read_staging(inputs.warehouse, "sleep"))
        ),
        re.MULTILINE,
    )
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_filtering_messages_does_not_decode_them_again(inputs):
    entries_df = messages.build_log_entries(
        messages.decode(inputs.warehouse.input("topic_messages"))
    )
    assert get_query_plan(entries_df).count("split(") == 1
