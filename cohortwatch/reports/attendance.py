"""Reports on roster students' attendance status (live, recorded or absent) across sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwatch.course import (
    ABSENT,
    LIVE,
    RECORDED,
    SESSIONS,
    STANDARD_PROGRAMME,
    Programme,
)
from cohortwatch.functions.calendar import spread_session
from cohortwatch.functions.itemsets import has, session_state
from cohortwatch.functions.sql import exprs, sequence_to
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.progress import with_attendance, with_progress
from cohortwatch.operators.skew import lookup_join
from cohortwatch.runtime import materialize

STATUS_CODES = {LIVE: "V", RECORDED: "G", ABSENT: "S"}


def attendance_streaks(
    roster: DataFrame, sessions: DataFrame, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Compute each student's longest attended and missed streaks, current absence streak and reactivation count."""
    # `path` has one digit per session, 1 if attended. Among runs of one digit, the lexicographic max is the longest.
    flags_expr = f"transform({sequence_to(programme.sessions)}, session -> IF({has('attended', 'session')}, '1', '0'))"
    return (
        with_attendance(roster.select("id"), sessions, programme)
        .selectExpr("id", "attended", f"array_join({flags_expr}, '') AS path")
        .selectExpr("*", "array_max(split(path, '0')) AS best_run")
        .selectExpr(
            "id",
            "length(best_run) AS longest_done",
            "IF(size(attended) = 0, NULL, instr(path, best_run)) AS longest_done_start",
            "length(array_max(split(path, '1'))) AS longest_missed",
            "length(substring_index(path, '1', -1)) AS trailing_missed",
            "greatest(regexp_count(path, '1+') - 1, 0) AS comebacks",
        )
    )


def attendance_transitions(
    roster: DataFrame, sessions: DataFrame, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Count students per state transition between consecutive sessions, with their share of the source state."""
    return (
        with_attendance(roster.select("id"), sessions, programme)
        .selectExpr(
            "live",
            "recorded",
            f"explode({sequence_to(programme.sessions - 1)}) AS sesion_num",
        )
        .selectExpr(
            "sesion_num",
            f"{session_state('sesion_num')} AS from_state",
            f"{session_state('sesion_num + 1')} AS to_state",
        )
        .groupBy("sesion_num", "from_state", "to_state")
        .agg(*exprs("count(*) AS n_students"))
        .selectExpr(
            "*",
            "n_students / sum(n_students) OVER (PARTITION BY sesion_num, from_state) AS to_share",
        )
    )


def attendance_patterns(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Rank observed attendance patterns by student count, with the mean number of assignments submitted."""
    when_clauses = " ".join(
        f"WHEN '{state}' THEN '{code}'" for state, code in STATUS_CODES.items()
    )
    status_code_exprs = [
        f"CASE {session_state(session)} {when_clauses} END"
        for session in programme.items(SESSIONS)
    ]
    patterns_df = (
        with_progress(roster.select("id"), logs, programme)
        .groupBy("live", "recorded")
        .agg(
            *exprs(
                "count(*) AS n_students", "avg(done_assignments) AS mean_assignments"
            )
        )
    )
    patterns_df = materialize(patterns_df, "attendance-paths")
    # Rank only the distinct counts. They sum to at most the roster size n, so the window has fewer than sqrt(2n) rows.
    ranks_df = patterns_df.groupBy("n_students").count()
    ranks_df = ranks_df.selectExpr(
        "n_students",
        "sum(count) OVER (ORDER BY n_students DESC) - count + 1 AS path_rank",
    )
    return lookup_join(patterns_df, ranks_df, ["n_students"]).selectExpr(
        f"concat({', '.join(status_code_exprs)}) AS attendance_path",
        "n_students",
        "mean_assignments",
        "path_rank",
    )


def delivery_by_attendance(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Compute each assignment's submission rate by attendance at its session, and the `lift` over the roster rate."""
    overall_rate_expr = "sum(n_delivered) OVER (PARTITION BY item_num) / sum(n_students) OVER (PARTITION BY item_num)"
    return (
        with_progress(roster.select("id"), logs, programme)
        .selectExpr(
            "live",
            "recorded",
            "delivered",
            f"explode({sequence_to(programme.assignments)}) AS item_num",
        )
        .groupBy(
            "item_num",
            *exprs(
                f"{session_state(spread_session('item_num', programme))} AS session_state"
            ),
        )
        .agg(
            *exprs(
                "count(*) AS n_students",
                f"count_if({has('delivered', 'item_num')}) AS n_delivered",
            )
        )
        .selectExpr("*", "n_delivered / n_students AS delivery_rate")
        .selectExpr("*", f"try_divide(delivery_rate, {overall_rate_expr}) AS lift")
    )
