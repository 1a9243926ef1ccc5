"""Jobs that measure participation against the roster, targets and course schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import ASSIGNMENTS, STANDARD_PROGRAMME, Programme
from cohortwatch.jobs.common import roster_and_logs
from cohortwatch.operators import grids
from cohortwatch.operators.logs import Logs, union_all
from cohortwatch.operators.summaries import summarise_students
from cohortwatch.reports import participation, targets, timing
from cohortwatch.sources.tables import CourseTables


def participation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attendance rate per session and submission rate per assignment, with a text bar chart."""
    return participation.participation_report(*roster_and_logs(spark, data_dir))


def participation_report_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the participation report for every scenario and legacy stage."""
    tables = CourseTables(spark, data_dir)
    combined_logs = Logs(
        *map(
            union_all,
            zip(tables.scenario_logs(), tables.stage_logs().typed(legacy=True)),
        )
    )
    return participation.participation_report(
        tables.roster(), combined_logs, by=["escenario"]
    )


def survey_segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean attendance and submission rates by sign-up answers and email domain, with all subtotals."""
    return participation.segment_means(*roster_and_logs(spark, data_dir))


def student_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, rates and first and last activity timestamps for every account in the logs."""
    return summarise_students(CourseTables(spark, data_dir).logs())


def attendance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance for every student-session pair in long format, including absences."""
    tables = CourseTables(spark, data_dir)
    return grids.attendance_grid(tables.roster(), tables.sessions())


def delivery_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every student-assignment pair in long format, with a submission flag."""
    tables = CourseTables(spark, data_dir)
    return grids.delivery_grid(tables.roster(), tables.assignments())


def expected_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's participation with the base, optimistic and pessimistic target curves."""
    return targets.expected_participation(*roster_and_logs(spark, data_dir))


def expected_participation_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each legacy stage's participation with the predefined target rates."""
    return targets.expected_participation_by_stage(
        CourseTables(spark, data_dir).stage_logs()
    )


def sample_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of submissions, with one sampling fraction per assignment."""
    sample = targets.sample_by_item(
        CourseTables(spark, data_dir).assignments(), ASSIGNMENTS
    )
    return sample.withColumnRenamed("timestamp", "event_time")


def schedule_adherence(
    spark: SparkSession, data_dir: str, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Compare each attendance event with its session's scheduled time and window."""
    return timing.schedule_adherence(
        CourseTables(spark, data_dir).sessions(), programme
    )


def assignment_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each legacy assignment event to its session and flag whether the student attended it."""
    return timing.assignment_slots(CourseTables(spark, data_dir).stage_logs())


def submission_last_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each submission to the session the student had most recently attended (as-of join)."""
    return timing.submission_last_session(CourseTables(spark, data_dir).logs())


def submission_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of first-submission delay per assignment; early submissions have negative delays."""
    return timing.submission_delay_percentiles(
        CourseTables(spark, data_dir).assignments()
    )
