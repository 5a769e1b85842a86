"""Parity tests between Spark jobs and their reference SQL statements."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import Row

from dayweave.jobs import all_jobs
from dayweave.plain_sql import has_statement
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name in all_jobs() if has_statement(name)]
EMPTY_INPUT_ROW_COUNTS = {
    "robust_sleep_fit": 2,
    "commit_rate_model": 3,
    "stream_live_progress": 1,
    "suite_rule_results": 19,
}
JOBS_THAT_SPLIT_HOT_KEYS = [
    "daily_wellness_mart",
    "range_violations",
    "author_identity_groups",
    "late_event_report",
    "heart_rolling_summary",
    "sensor_summary_runs",
]


class JobResult(NamedTuple):
    columns: list[str]
    rows: list[Row]
    data_dir: Path


class ConcurrentJobRunner:
    """Runs a test class's selected jobs concurrently, since a single job on small tables leaves most cores idle."""

    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(
        cls, request, spark, tmp_path_factory, data_dir
    ) -> Iterator[dict[str, Future[JobResult]]]:
        def run_job(name: str, out_dir: Path) -> JobResult:
            result_df = all_jobs()[name](
                spark, str(data_dir), str(out_dir) if cls.keeps_tables else None
            )
            return JobResult(result_df.columns, result_df.collect(), data_dir)

        job_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        with ThreadPoolExecutor(6) as pool:
            yield {
                name: pool.submit(run_job, name, tmp_path_factory.mktemp("out"))
                for name in job_names
            }
            pool.shutdown(cancel_futures=True)

    @pytest.fixture
    def outcome(self, outcomes, name) -> JobResult:
        return outcomes[name].result()


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("name", JOBS_THAT_SPLIT_HOT_KEYS)
def test_matches_sql_when_hot_keys_are_split(odd_inputs, name):
    assert_matches_sql(odd_inputs.run(all_jobs()[name]), odd_inputs.data_dir, name)
