"""Streaming jobs that process all available log events and return the persisted results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import STANDARD_PROGRAMME, Programme
from cohortwatch.jobs.common import (
    base_overview,
    resolve_output_dir,
    cast_scores_to_integer,
)
from cohortwatch.sources.tables import CourseTables
from cohortwatch.streaming.daily_close import ALLOWED_LATENESS, DailyClose
from cohortwatch.streaming.feeds import EventFeed, ParticipationBoard, SlidingActivity
from cohortwatch.streaming.presence import InactivityAlerts, StudyVisits
from cohortwatch.streaming.progress import (
    AttendanceToSubmission,
    LiveBase,
    ScoreMilestones,
)


def stream_monitoring_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    programme: Programme = STANDARD_PROGRAMME,
) -> DataFrame:
    """Incrementally update the monitoring base and return its key metrics."""
    tables = CourseTables(spark, data_dir)
    job = LiveBase(
        resolve_output_dir(spark, out_dir, "live-base"), tables.roster(), programme
    )
    return base_overview(job.catch_up(tables.log_streams()))


def stream_event_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the logs into one deduplicated event feed, enriched from the roster."""
    tables = CourseTables(spark, data_dir)
    job = EventFeed(resolve_output_dir(spark, out_dir, "feed"), tables.roster())
    return job.catch_up(tables.log_streams())


def stream_item_participation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the row count, participation percentage and distinct student count per item."""
    tables = CourseTables(spark, data_dir)
    job = ParticipationBoard(
        resolve_output_dir(spark, out_dir, "board"), tables.roster()
    )
    return job.catch_up(tables.log_streams())


def stream_sliding_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count attendance events and submissions in 24-hour windows that slide every six hours."""
    job = SlidingActivity(spark, resolve_output_dir(spark, out_dir, "windows"))
    return job.catch_up(CourseTables(spark, data_dir).log_streams())


def stream_study_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionise each account's events into study visits, splitting on gaps of more than 30 minutes."""
    job = StudyVisits(spark, resolve_output_dir(spark, out_dir, "visits"))
    return job.catch_up(CourseTables(spark, data_dir).log_streams())


def stream_attendance_to_submission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    programme: Programme = STANDARD_PROGRAMME,
) -> DataFrame:
    """Match attendance to submissions by student and item number, and classify the submission timing."""
    job = AttendanceToSubmission(
        spark, resolve_output_dir(spark, out_dir, "matches"), programme
    )
    return job.catch_up(CourseTables(spark, data_dir).log_streams())


def stream_inactivity_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return open and closed alerts for students who were inactive for over a week."""
    tables = CourseTables(spark, data_dir)
    job = InactivityAlerts(
        resolve_output_dir(spark, out_dir, "alerts"), tables.roster()
    )
    return job.catch_up(tables.log_streams())


def stream_score_milestones(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    programme: Programme = STANDARD_PROGRAMME,
) -> DataFrame:
    """Return the times at which each student's cumulative points first reached 25, 50 and 75."""
    tables = CourseTables(spark, data_dir)
    job = ScoreMilestones(
        resolve_output_dir(spark, out_dir, "milestones"), tables.roster(), programme
    )
    milestones = job.catch_up(tables.log_streams())
    return (
        cast_scores_to_integer(milestones, "points", data_type="int")
        if programme == STANDARD_PROGRAMME
        else milestones
    )


def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    wait: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Finalise each day's participation metrics `wait` after it ends (a week by default), and count late events."""
    job = DailyClose(spark, resolve_output_dir(spark, out_dir, "daily-close"), wait)
    return job.catch_up(CourseTables(spark, data_dir).log_streams())
