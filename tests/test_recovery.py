"""Test that jobs recover from executor data loss and are idempotent on rerun."""

from __future__ import annotations

from threading import Event, Thread

import pytest

from cohortwatch.jobs.catalogue import JOBS
from tests.support import assert_matches_sql, get_reference_sql


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by periodically dropping all shuffle output and cached blocks."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_executor_data() -> None:
        while not stop_event.wait(1.5):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = Thread(target=drop_executor_data)
    thread.start()
    yield
    stop_event.set()
    thread.join()


@pytest.mark.parametrize(
    "name",
    [
        "monitoring_export",
        "event_store_merge",
        "stream_item_participation",
        "concurrent_visits",
    ],
)
def test_lost_shuffle_output_is_recomputed(
    spark, odd_course, as_if_huge, losing_executors, name
):
    assert_matches_sql(
        JOBS[name](spark, odd_course), get_reference_sql(name), odd_course
    )


@pytest.mark.parametrize(
    "name",
    [
        "roster_csv_ingest",
        "roster_upsert",
        "stream_sliding_activity",
        "stream_daily_close",
    ],
)
def test_rerun_in_same_folder_is_idempotent(spark, odd_course, tmp_path, name):
    JOBS[name](spark, odd_course, str(tmp_path))
    assert_matches_sql(
        JOBS[name](spark, odd_course, str(tmp_path)),
        get_reference_sql(name),
        odd_course,
    )
