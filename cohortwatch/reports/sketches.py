"""Approximate reports based on mergeable sketches, for when exact distinct counts and quantiles are too expensive.

Only the sketches are shuffled, never the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwatch.course import SESSIONS
from cohortwatch.functions.sql import exprs, literal_list
from cohortwatch.functions.times import micros_between, truncate_to_week
from cohortwatch.operators.logs import Logs, union_all
from cohortwatch.operators.skew import approx_frequent_values
from cohortwatch.runtime import materialize

# The HyperLogLog and theta sketches both keep 2^14 entries, for a standard error of about 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
DELAY_PERCENTS = (50, 95, 99)


def daily_student_sketches(logs: Logs) -> DataFrame:
    """Build one HyperLogLog `sketch` of the active accounts per `day`."""
    activity_by_day = logs.activity().groupBy(*exprs("CAST(timestamp AS DATE) AS day"))
    return activity_by_day.agg(
        *exprs(f"hll_sketch_agg(estudiante_id, {SKETCH_BITS}) AS sketch")
    )


def active_students_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall active accounts using only the output of `daily_student_sketches`."""
    periods = f"stack(3, 'day', day, 'week', {truncate_to_week('day')}, 'all', NULL) AS (grain, period)"
    return (
        sketches.selectExpr("day", "sketch", periods)
        .groupBy("grain", "period")
        .agg(
            *exprs(
                "min(day) AS first_day",
                "hll_sketch_estimate(hll_union_agg(sketch)) AS n_students",
            )
        )
        .selectExpr(
            "grain", "coalesce(period, first_day) AS period_start", "n_students"
        )
    )


def receipt_delay_quantiles(logs: Logs) -> DataFrame:
    """Estimate ingestion delay quantiles, in microseconds, per log and event date."""
    probabilities = literal_list(percent / 100 for percent in DELAY_PERCENTS)
    quantile_exprs = [
        f"least(greatest(found[{index}], low), high) AS p{percent}_micros"
        for index, percent in enumerate(DELAY_PERCENTS)
    ]
    delay = micros_between("timestamp", "recibido")
    return (
        logs.stacked()
        .where("timestamp IS NOT NULL")
        .selectExpr(
            "kind", "CAST(timestamp AS DATE) AS event_date", f"{delay} AS delay"
        )
        .groupBy("kind", "event_date")
        .agg(
            *exprs("count(*) AS n_rows", "min(delay) AS low", "max(delay) AS high"),
            *exprs(
                f"approx_percentile(delay, array({probabilities}), {QUANTILE_ACCURACY}) AS found"
            ),
        )
        .selectExpr(
            "kind", "event_date", "n_rows", *quantile_exprs, "high AS max_micros"
        )
    )


def find_heavy_hitter_accounts(logs: Logs, share_denominator: int = 100) -> DataFrame:
    """Find accounts with at least 1 / `share_denominator` of a log's rows, ignoring null student ids.

    Counts are estimates. There are no false negatives, and every returned account has at least 75% of that share.
    """
    return union_all(
        approx_frequent_values(log, "estudiante_id", top=4 * share_denominator)
        .where(f"n_rows * {share_denominator} >= total_rows")
        .selectExpr(f"'{track.kind}' AS kind", "*")
        for log, track in logs.by_track()
    )


def session_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate attendee union and intersection sizes for each session pair, using one theta sketch per session."""
    attended = sessions.where(
        f"estudiante_id IS NOT NULL AND sesion_num IS NOT NULL AND {SESSIONS.valid}"
    )
    sketches = attended.groupBy("sesion_num").agg(
        *exprs(f"theta_sketch_agg(estudiante_id, {SKETCH_BITS}) AS sketch")
    )
    attendee_sketches = materialize(sketches, "audiences")
    session_numbers = attendee_sketches.selectExpr("collect_list(sesion_num)").scalar()
    union_size = (
        f"theta_sketch_estimate(theta_union(audience_a, audience_b, {SKETCH_BITS}))"
    )
    intersection_size = (
        "theta_sketch_estimate(theta_intersection(audience_a, audience_b))"
    )
    return (
        attendee_sketches.toDF("session_a", "audience_a")
        .withColumn("numbers", session_numbers)
        .selectExpr("session_a", "audience_a", "explode(numbers) AS session_b")
        .where("session_a < session_b")
        .join(attendee_sketches.toDF("session_b", "audience_b"), "session_b")
        .selectExpr(
            "session_a",
            "session_b",
            f"{union_size} AS n_either",
            f"least({intersection_size}, {union_size}) AS n_both",
        )
    )
