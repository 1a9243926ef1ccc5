"""Point-in-time progress snapshots, by cutoff date and by programme stage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame

from cohortwatch.course import (
    ASSIGNMENTS,
    SESSIONS,
    STANDARD_PROGRAMME,
    SURVEY_FLAGS,
    TRACKS,
    Programme,
    Track,
)
from cohortwatch.functions.scoring import completion_score
from cohortwatch.functions.sql import count_true, exprs, literal
from cohortwatch.operators.columns import with_exprs
from cohortwatch.operators.logs import (
    IS_SESSION,
    IS_SUBMISSION,
    Logs,
    before_cutoff_expr,
    union_all,
)
from cohortwatch.operators.progress import completion_measures, completion_time_exprs
from cohortwatch.operators.tallies import Measure, join_to_roster, tally
from cohortwatch.runtime import run_in_parallel
from cohortwatch.sources.folders import write_partitions, write_table

WEEK = timedelta(days=7)

# The percentage of the programme that each progress stage covers.
STAGE_PERCENT = {0: 20, 1: 50, 2: 100}


def weekly_cutoffs(programme: Programme) -> list[date]:
    """Return every Monday from the first after the programme starts to the first after it ends."""
    first_monday, last_monday = (
        day + WEEK - timedelta(day.weekday())
        for day in (programme.start.date(), programme.end.date())
    )
    return [
        first_monday + week * WEEK
        for week in range((last_monday - first_monday) // WEEK + 1)
    ]


def build_weekly_snapshots(
    roster: DataFrame,
    logs: Logs,
    programme: Programme = STANDARD_PROGRAMME,
    cutoffs: Sequence[date] | None = None,
) -> DataFrame:
    """Compute each student's progress and week-over-week score change at each cutoff.

    All snapshots come from a single pass that computes each item's completion time. The change is null
    on the programme's first Monday. `cutoffs` defaults to `weekly_cutoffs`.
    """
    mondays = weekly_cutoffs(programme)
    cutoffs = sorted(set(cutoffs or mondays))
    track_aggregates = [
        tally(
            log,
            [
                *completion_measures(track, programme),
                *(_last_activity_measure(track, cutoff) for cutoff in cutoffs),
            ],
        )
        for log, track in logs.before(cutoffs[-1]).by_track()
    ]
    joined_df = join_to_roster(roster.select("id", *SURVEY_FLAGS), *track_aggregates)
    time_exprs = [
        time_expr
        for track in TRACKS
        for time_expr in completion_time_exprs(track, programme)
    ]
    completions_df = with_exprs(
        joined_df, dict(zip(programme.item_names(), time_exprs))
    )

    def completed_count_exprs(cutoff_col: str) -> list[str]:
        return [
            count_true(
                f"{time_col} < {cutoff_col}" for time_col in programme.item_names(track)
            )
            for track in TRACKS
        ]

    def cutoff_struct_expr(cutoff: date) -> str:
        return f"struct({literal(cutoff)}, greatest({', '.join(_last_activity_measure(track, cutoff).name for track in TRACKS)}))"

    session_count_expr, assignment_count_expr = completed_count_exprs("moment")
    previous_score_expr = completion_score(
        *completed_count_exprs("week_before"), programme
    )
    return (
        completions_df.selectExpr(
            "*",
            f"inline(array({', '.join(map(cutoff_struct_expr, cutoffs))})) AS (moment, ultima_actividad)",
        )
        .selectExpr(
            "*",
            f"{session_count_expr} AS done_sessions",
            f"{assignment_count_expr} AS done_assignments",
        )
        .selectExpr(
            "*",
            f"{completion_score('done_sessions', 'done_assignments', programme)} AS score",
        )
        .selectExpr("*", f"moment - {literal(WEEK)} AS week_before")
        .selectExpr(
            "id",
            "CAST(moment AS DATE) AS cutoff",
            "done_sessions",
            "done_assignments",
            "score",
            f"IF(moment > {literal(mondays[0])}, score - {previous_score_expr}, NULL) AS score_change",
            "ultima_actividad",
        )
    )


def _last_activity_measure(track: Track, cutoff: date) -> Measure:
    return Measure(
        f"_last_{track.kind}_{cutoff:%Y%m%d}",
        "max",
        f"IF({before_cutoff_expr(cutoff)}, timestamp, NULL)",
    )


def write_snapshots(snapshots: DataFrame, folder: str) -> DataFrame:
    """Write one partition per cutoff, overwriting only the cutoffs in the input. Return all stored snapshots."""
    return write_partitions(snapshots, folder, "cutoff").selectExpr(*snapshots.columns)


def stage_limit(stage: int, total: int) -> int:
    """Return the highest item number, out of `total`, that a progress stage covers (at least 1)."""
    if stage not in STAGE_PERCENT:
        raise ValueError(
            f"The stage must be one of {', '.join(map(str, STAGE_PERCENT))}, not {stage!r}"
        )
    return max(1, total * STAGE_PERCENT[stage] // 100)


def filter_to_stage(
    logs: Logs, stage: int, programme: Programme = STANDARD_PROGRAMME
) -> Logs:
    """Filter the logs to rows whose item number is within the stage's limit."""
    limits = {
        track: stage_limit(stage, total) for track, total in programme.totals.items()
    }
    return logs.map(
        lambda log, track: log.where(f"{track.item_column} <= {limits[track]}")
    )


def write_stages(
    logs: Logs,
    out_dir: str,
    programme: Programme = STANDARD_PROGRAMME,
    stages: Sequence[int] = tuple(STAGE_PERCENT),
) -> dict[int, Logs]:
    """Write each stage's filtered logs to `<out_dir>/momento_<stage>/<log>` and return the stored logs."""
    logs_by_stage = {stage: filter_to_stage(logs, stage, programme) for stage in stages}

    def write_stage_log(stage_track: tuple[int, Track]) -> DataFrame:
        stage, track = stage_track
        return write_table(
            logs_by_stage[stage].of(track),
            f"{out_dir}/momento_{stage}/{track.log_name}",
        )

    stage_tracks = list(product(logs_by_stage, TRACKS))
    stored_logs = dict(
        zip(
            stage_tracks,
            run_in_parallel(logs.sessions.sparkSession, write_stage_log, stage_tracks),
        )
    )
    return {
        stage: Logs(stored_logs[stage, SESSIONS], stored_logs[stage, ASSIGNMENTS])
        for stage in logs_by_stage
    }


def summarise_stage_activity(stages: dict[int, Logs]) -> DataFrame:
    """Compute each account's row count in each log and latest timestamp, per stage (`momento`)."""
    events_df = union_all(
        logs.stacked().selectExpr(f"{stage} AS momento", "*")
        for stage, logs in stages.items()
    )
    return (
        events_df.where("estudiante_id IS NOT NULL")
        .groupBy("momento", "estudiante_id")
        .agg(
            *exprs(
                f"count_if({IS_SESSION}) AS session_rows",
                f"count_if({IS_SUBMISSION}) AS assignment_rows",
                "max(timestamp) AS ultima_actividad",
            )
        )
    )
