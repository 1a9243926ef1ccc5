"""Test that each job with reference SQL returns the same column names, types and rows as that query.

On the edge-case dataset (`odd_course`), jobs also exercise the large-scale code paths.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortwatch.jobs import steps
from cohortwatch.jobs.catalogue import JOBS
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    get_data_dir,
    get_reference_sql,
)

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]
# Jobs that must return rows, divide by a total or write files even when the input is empty.
EMPTY_INPUT_JOBS = [
    "monitoring_base",
    "monitoring_by_scenario",
    "monitoring_export",
    "exported_base_preview",
    "expected_participation",
    "table_profile",
    "log_quality_audit",
    "linked_accounts",
    "monitoring_incremental_refresh",
    "retention_funnel",
    "item_correlation",
    "submission_delay_percentiles",
    "stream_inactivity_alerts",
    "attendance_forecast",
    "frequent_pending_sets",
    "scenario_log_export",
    "stream_daily_close",
    "concurrent_visits",
    "outreach_audiences",
    "withdrawal_review",
    "event_store_merge",
]
CASES = [
    *(("shared", name) for name in JOBS_WITH_REFERENCE_SQL),
    *(("odd", name) for name in JOBS_WITH_REFERENCE_SQL),
    *(("empty", name) for name in EMPTY_INPUT_JOBS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_course, empty_course):
    """Run the selected cases concurrently in separate Spark sessions, since query planning dominates small jobs."""
    data_dirs = {
        "shared": get_data_dir("sf0.001"),
        "odd": odd_course,
        "empty": empty_course,
    }

    def run_comparison(course: str, name: str) -> None:
        session = spark.newSession()
        for key, value in (LARGE_SCALE_CONF if course == "odd" else {}).items():
            session.conf.set(key, value)
        assert_matches_sql(
            JOBS[name](session, data_dirs[course]),
            get_reference_sql(name),
            data_dirs[course],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["course"], case["name"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("course", "name"), CASES)
def test_job_matches_reference_sql(comparisons, course, name):
    comparisons[course, name].result()


@pytest.mark.parametrize(
    "wrong",
    [
        "SELECT id + 1 AS id FROM estudiantes",
        "SELECT id::DOUBLE AS id FROM estudiantes",
        "SELECT id AS other FROM estudiantes",
        "SELECT id FROM estudiantes UNION ALL SELECT max(id) FROM estudiantes",
    ],
)
def test_sql_comparison_detects_mismatches(spark, wrong):
    data_dir = get_data_dir("sf0.001")
    with pytest.raises(AssertionError):
        assert_matches_sql(
            steps.drop_by_prefix(spark, data_dir).select("id"), wrong, data_dir
        )
