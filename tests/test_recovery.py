"""Check that jobs return the same rows when shuffle data is lost mid-run, as on executor failure."""

import pytest

from dayweave.jobs import all_jobs
from tests.failures import assert_recovers
from tests.support import assert_matches_sql

JOBS = [
    "ingest_sleep",
    "daily_wellness_mart",
    "dashboard_daily_vitals",
    "heart_rolling_summary",
    "sensor_summary_runs",
    "stream_dedup_events",
    "stream_extend_heart_log",
]


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("name", JOBS)
def test_job_recomputes_same_result_after_shuffle_loss(spark, odd_inputs, name):
    job = all_jobs()[name]
    data_dir = odd_inputs.data_dir
    assert_recovers(
        spark, lambda: assert_matches_sql(job(spark, str(data_dir)), data_dir, name)
    )
