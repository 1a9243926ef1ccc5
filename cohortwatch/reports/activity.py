"""Exact counts of active students over time.

Events are first deduplicated to distinct days or weeks per student, so window partitions are bounded
by the date range, regardless of log volume or per-account skew.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs, literal
from cohortwatch.functions.times import micros_between, truncate_to_week
from cohortwatch.operators.logs import IS_SUBMISSION, IS_VALID, Logs
from cohortwatch.operators.overlaps import with_concurrency
from cohortwatch.operators.spans import (
    VISIT_INACTIVITY_GAP,
    merge_spans,
    aggregate_spans_by_slot,
)
from cohortwatch.operators.tallies import roster_ids

DAYS_PER_WEEK = 7


def weekly_cohort_retention(roster: DataFrame, logs: Logs) -> DataFrame:
    """Group roster students into cohorts by first active week and compute each cohort's weekly retention."""
    active_weeks_df = (
        logs.activity()
        .selectExpr("estudiante_id", f"{truncate_to_week('timestamp')} AS week")
        .distinct()
    )
    return (
        active_weeks_df.join(roster_ids(roster), "estudiante_id", "inner")
        .selectExpr(
            "week", "min(week) OVER (PARTITION BY estudiante_id) AS cohort_week"
        )
        .groupBy(
            "cohort_week",
            *exprs(
                f"INT(datediff(week, cohort_week) DIV {DAYS_PER_WEEK}) AS week_offset"
            ),
        )
        .agg(*exprs("count(*) AS n_active"))
        .selectExpr("*", "max(n_active) OVER (PARTITION BY cohort_week) AS cohort_size")
        .selectExpr("*", "n_active / cohort_size AS retention")
    )


def rolling_active_students(logs: Logs) -> DataFrame:
    """Count daily active, rolling 7-day active, new and cumulative distinct accounts for each day with activity.

    Each active day starts an interval that ends after a week or at the student's next active day, if sooner.
    A student's intervals don't overlap, so summing them counts each student once.
    """
    active_days_df = (
        logs.activity()
        .selectExpr("estudiante_id", "CAST(timestamp AS DATE) AS day")
        .distinct()
    )
    student_window = "OVER (PARTITION BY estudiante_id ORDER BY day)"
    intervals_df = (
        active_days_df.selectExpr(
            "day",
            f"least(datediff(lead(day) {student_window}, day), {DAYS_PER_WEEK}) AS length",
            f"lag(day) {student_window} IS NULL AS is_first",
        )
        .groupBy("day", "length", "is_first")
        .agg(*exprs("count(*) AS n"))
    )
    return (
        intervals_df.selectExpr("*", "explode(sequence(0, length - 1)) AS ahead")
        .groupBy(*exprs("date_add(day, ahead) AS activity_date"))
        .agg(
            *exprs(
                "sum(IF(ahead = 0, n, 0)) AS active_1d",
                "sum(n) AS active_7d",
                "sum(IF(ahead = 0 AND is_first, n, 0)) AS n_new",
            )
        )
        .where("active_1d > 0")
        .selectExpr("*", "sum(n_new) OVER (ORDER BY activity_date) AS n_so_far")
    )


def activity_heatmap(logs: Logs) -> DataFrame:
    """Count distinct events and accounts by channel (live, recorded, submission), weekday (1 is Monday) and hour."""
    group_keys = exprs(
        "coalesce(tipo_asistencia, kind) AS channel",
        "weekday(timestamp) + 1 AS day_of_week",
        "hour(timestamp) AS hour_of_day",
    )
    return (
        logs.stacked()
        .where(f"timestamp IS NOT NULL AND ({IS_SUBMISSION} OR {IS_VALID})")
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "count(DISTINCT evento_id) AS n_events",
                "count(DISTINCT estudiante_id) AS n_students",
            )
        )
        .selectExpr(
            "*", "n_events / sum(n_events) OVER (PARTITION BY channel) AS channel_share"
        )
    )


def concurrent_visits(
    logs: Logs, inactivity_gap: timedelta = VISIT_INACTIVITY_GAP
) -> DataFrame:
    """Sessionize each account's events into study visits, with each visit's overlap count and peak concurrency.

    A visit spans its first to its last event, inclusive, and ends after more than `inactivity_gap` without an event.
    """
    visits_df = merge_spans(
        aggregate_spans_by_slot(logs.activity(), inactivity_gap), inactivity_gap
    )
    bound_exprs = (
        micros_between(literal(datetime.min), bound_col)
        for bound_col in ("span_start", "span_end")
    )
    column_renames = {
        "span_start": "visit_start",
        "span_end": "visit_end",
        "peak": "peak_visits",
    }
    return with_concurrency(visits_df, *bound_exprs).withColumnsRenamed(column_renames)
