"""Fault injection helpers that simulate executor loss by dropping shuffle data during a job."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from tests.support import settings


@contextmanager
def losing_shuffles(spark) -> Iterator[set[int]]:
    """Drop all shuffle outputs once per Spark job that reads shuffle data, and yield the affected job ids."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    affected_job_ids, stop_event = set(), Event()

    def drop_shuffle_outputs() -> None:
        while not stop_event.is_set():
            for job_id in set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                if len(status_tracker.getJobInfo(job_id).stageIds) > 1:
                    map_output_tracker.removeOutputsOnExecutor(
                        spark._jsc.sc().env().executorId()
                    )
                    affected_job_ids.add(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


def assert_recovers(
    spark, run_and_check: Callable[[], None], partitions: int = 100
) -> None:
    """Assert that a self-checking job recovers from shuffle loss. Retry if the loss is too late to fail a stage."""
    # Use more tasks than cores so that the shuffle loss occurs partway through a stage.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    def run_and_count_failed_stages() -> int:
        with settings(spark, shuffle_conf), losing_shuffles(spark) as affected_job_ids:
            run_and_check()
        return sum(
            spark._jsc.sc().statusStore().job(job_id).numFailedStages()
            for job_id in affected_job_ids
        )

    assert any(run_and_count_failed_stages() for _ in range(5))
