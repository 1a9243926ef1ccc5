"""Jobs that estimate distinct counts, quantiles and heavy hitters from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.jobs.common import resolve_output_dir
from cohortwatch.reports import sketches
from cohortwatch.sources.folders import write_table
from cohortwatch.sources.tables import CourseTables


def approx_active_students(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate active accounts per day, per week and overall."""
    daily = sketches.daily_student_sketches(CourseTables(spark, data_dir).logs())
    return sketches.active_students_from_sketches(
        write_table(daily, resolve_output_dir(spark, out_dir, "daily-sketches"))
    )


def approx_receipt_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of event arrival delay, which indicate when a cutoff is safe to publish."""
    return sketches.receipt_delay_quantiles(CourseTables(spark, data_dir).logs())


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shared or abnormally active accounts with at least 1% of a log's events."""
    return sketches.find_heavy_hitter_accounts(CourseTables(spark, data_dir).logs())


def approx_session_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the attendee intersection and union sizes for each pair of sessions."""
    return sketches.session_overlap(CourseTables(spark, data_dir).sessions())
