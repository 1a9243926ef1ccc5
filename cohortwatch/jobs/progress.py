"""Student progress jobs: outreach lists, scores, attendance patterns and activity over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.jobs.common import MID_COURSE, roster_and_logs, cast_scores_to_integer
from cohortwatch.reports import activity, attendance, items, scores, tutoring
from cohortwatch.sources.tables import CourseTables

DEFAULT_PASS_MARK = 70


def pending_reminders(
    spark: SparkSession, data_dir: str, cutoff: date | str = MID_COURSE
) -> DataFrame:
    """Return one row per student and overdue item, with the student's contact details."""
    return tutoring.pending_reminders(*roster_and_logs(spark, data_dir), cutoff)


def at_risk_students(
    spark: SparkSession, data_dir: str, cutoff: date | str = MID_COURSE
) -> DataFrame:
    """Return students who have not started or have been inactive for two weeks."""
    return tutoring.at_risk_students(*roster_and_logs(spark, data_dir), cutoff)


def completion_outlook(
    spark: SparkSession,
    data_dir: str,
    cutoff: date | str = MID_COURSE,
    pass_mark: float = DEFAULT_PASS_MARK,
) -> DataFrame:
    """Classify students by whether they have passed, can pass by keeping up, must also catch up, or cannot pass."""
    return tutoring.completion_outlook(
        *roster_and_logs(spark, data_dir), cutoff, pass_mark
    )


def score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank roster students by completion score, with percentiles."""
    return cast_scores_to_integer(
        scores.score_ranking(*roster_and_logs(spark, data_dir)), "score"
    )


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of completion scores in ten-point bands."""
    return scores.score_distribution(*roster_and_logs(spark, data_dir))


def scenario_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each student's score in the base scenario with their score in each alternative scenario."""
    tables = CourseTables(spark, data_dir)
    comparison_df = scores.scenario_comparison(tables.roster(), tables.scenario_logs())
    return cast_scores_to_integer(comparison_df, "base_score", "scenario_score")


def attendance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each student's streaks of attended and missed sessions, and how often they resumed attending."""
    tables = CourseTables(spark, data_dir)
    return attendance.attendance_streaks(tables.roster(), tables.sessions())


def attendance_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between the live, recorded and absent states across consecutive sessions."""
    tables = CourseTables(spark, data_dir)
    return attendance.attendance_transitions(tables.roster(), tables.sessions())


def attendance_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students by their full sequence of attendance states."""
    return attendance.attendance_patterns(*roster_and_logs(spark, data_dir))


def delivery_by_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each assignment's delivery rate by attendance state in the corresponding session."""
    return attendance.delivery_by_attendance(*roster_and_logs(spark, data_dir))


def retention_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count continuously retained, first-time and last-time participants for each item."""
    return items.retention_funnel(*roster_and_logs(spark, data_dir))


def item_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of item completion."""
    return items.item_correlation(*roster_and_logs(spark, data_dir))


def frequent_pending_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets among engaged students' pending items."""
    return items.frequent_pending_sets(*roster_and_logs(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for student cohorts defined by their first active week."""
    return activity.weekly_cohort_retention(*roster_and_logs(spark, data_dir))


def rolling_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, rolling seven-day, new and cumulative active accounts."""
    return activity.rolling_active_students(CourseTables(spark, data_dir).logs())


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live attendance, recording views and submissions by day of week and hour."""
    return activity.activity_heatmap(CourseTables(spark, data_dir).logs())


def concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study visit's overlap count and peak concurrency, to plan capacity and tutor staffing."""
    return activity.concurrent_visits(CourseTables(spark, data_dir).logs())
