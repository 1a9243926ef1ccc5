"""Timing reports that compare events with the programme schedule and match submissions to sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwatch.course import (
    ASSIGNMENTS,
    LEGACY_PROGRAMME,
    SESSIONS,
    STANDARD_PROGRAMME,
    Programme,
)
from cohortwatch.functions.calendar import (
    paired_session,
    scheduled_time,
    spread_session,
    session_window_margin,
)
from cohortwatch.functions.itemsets import has, coalesce_itemset
from cohortwatch.functions.sql import MICROSECOND, exprs, literal
from cohortwatch.functions.times import micros_between
from cohortwatch.operators.asof import asof_join
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.percentiles import exact_percentiles
from cohortwatch.operators.progress import (
    filter_to_programme,
    aggregate_item_sets,
    logged_items_expr,
)
from cohortwatch.operators.skew import find_hot_keys, salted_join
from cohortwatch.runtime import materialize


def schedule_adherence(
    sessions: DataFrame, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Return each distinct attendance event with its session's scheduled time, its offset and an on-time flag.

    Session windows are clamped to the programme's start and end, and both bounds are inclusive.
    """
    margin = literal(session_window_margin(programme))
    window_start = f"greatest(scheduled_at - {margin}, {literal(programme.start)})"
    window_end = f"least(scheduled_at + {margin}, {literal(programme.end)})"
    return (
        sessions.select("evento_id", "estudiante_id", "sesion_num", "timestamp")
        .distinct()
        .selectExpr(
            "*", f"{scheduled_time(SESSIONS, 'sesion_num', programme)} AS scheduled_at"
        )
        .selectExpr(
            "*", f"IF(scheduled_at IS NULL, NULL, {window_start}) AS window_start"
        )
        .selectExpr("*", f"IF(scheduled_at IS NULL, NULL, {window_end}) AS window_end")
        .selectExpr(
            "* EXCEPT (timestamp)",
            f"{micros_between('scheduled_at', 'timestamp')} AS offset_micros",
            "timestamp BETWEEN window_start AND window_end AS in_window",
        )
    )


def assignment_slots(logs: Logs, programme: Programme = LEGACY_PROGRAMME) -> DataFrame:
    """Map each distinct assignment event in labelled logs to a session and flag whether the student attended it.

    Both mappings are returned: assignments spread evenly, and paired with every second session.
    """
    attended = logged_items_expr(SESSIONS, programme)
    attendance = aggregate_item_sets(
        logs.positive().sessions,
        SESSIONS,
        programme,
        by=["escenario"],
        attended=attended,
    )
    event_columns = [
        "evento_id",
        "escenario",
        "estudiante_id",
        "trabajo_num",
        "entregado",
    ]
    events = logs.assignments.select(*event_columns).distinct()
    rules = {
        "spread": spread_session("trabajo_num", programme),
        "paired": paired_session("trabajo_num", programme),
    }
    hot_keys = find_hot_keys(logs.assignments, "estudiante_id")
    return salted_join(
        events, attendance, ["estudiante_id", "escenario"], "left", hot_keys
    ).selectExpr(
        *event_columns,
        *(f"{session} AS {rule}_session" for rule, session in rules.items()),
        *(
            f"{has(coalesce_itemset('attended'), session)} AS attended_{rule}"
            for rule, session in rules.items()
        ),
    )


def submission_last_session(logs: Logs) -> DataFrame:
    """As-of join each distinct submission to the student's last attended session and compute the elapsed time."""
    submissions = logs.assignments.select(
        "evento_id", "estudiante_id", "trabajo_num", "timestamp"
    ).distinct()
    matched = asof_join(
        submissions,
        logs.sessions.where(SESSIONS.valid),
        key="estudiante_id",
        time="timestamp",
        payload=["evento_id", "sesion_num", "tipo_asistencia"],
        heavy=find_hot_keys(logs.stacked(), "estudiante_id"),
    )
    return matched.selectExpr(
        "evento_id",
        "estudiante_id",
        "trabajo_num",
        "match.evento_id AS session_event",
        "match.sesion_num",
        "match.tipo_asistencia",
        f"{micros_between('match.timestamp', 'timestamp')} AS gap_micros",
    )


def submission_delay_percentiles(
    assignments: DataFrame,
    programme: Programme = STANDARD_PROGRAMME,
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute exact percentiles, per assignment, of the delay from its scheduled time to each first submission.

    Delays are in microseconds. A student is late if the delay exceeds the programme's allowance.
    """
    delay = micros_between(
        scheduled_time(ASSIGNMENTS, "trabajo_num", programme), "min(timestamp)"
    )
    first_submissions = (
        filter_to_programme(assignments, ASSIGNMENTS, programme)
        .where("timestamp IS NOT NULL")
        .groupBy("estudiante_id", "trabajo_num")
        .agg(*exprs(f"{delay} AS delay"))
    )
    delays = materialize(first_submissions.select("trabajo_num", "delay"), "delays")
    counts = delays.groupBy("trabajo_num").agg(
        *exprs(
            "count(*) AS n_students",
            f"count_if(delay > {programme.allowance // MICROSECOND}) AS n_late",
        )
    )
    percentiles = exact_percentiles(delays, "trabajo_num", "delay", percents).groupBy(
        "trabajo_num"
    )
    pivot_exprs = [
        f"max(IF(percent = {percent}, delay, NULL)) AS p{percent}_micros"
        for percent in percents
    ]
    return counts.join(percentiles.agg(*exprs(*pivot_exprs)), "trabajo_num")
