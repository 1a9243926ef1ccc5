"""Lists of students for tutors to contact, as of a cutoff date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from cohortwatch.course import (
    POINTS_PER_SURVEY,
    SESSIONS,
    STANDARD_PROGRAMME,
    SURVEY_FLAGS,
    TRACKS,
    Programme,
    Track,
)
from cohortwatch.functions.calendar import scheduled_time
from cohortwatch.functions.itemsets import count_only_in, has, build_itemset
from cohortwatch.functions.scoring import completion_score
from cohortwatch.functions.sql import count_true, literal, sequence_to
from cohortwatch.functions.times import parse_cutoff, whole_days_between
from cohortwatch.operators.logs import Logs, before_cutoff_expr
from cohortwatch.operators.progress import (
    all_done,
    join_item_sets,
    done_items_expr,
    aggregate_item_sets,
    logged_items_expr,
    with_deliveries,
    with_progress,
)
from cohortwatch.operators.tallies import Measure, join_to_roster, tally

INACTIVITY_PERIOD = timedelta(weeks=2)


def pending_reminders(
    roster: DataFrame,
    logs: Logs,
    cutoff: date | str,
    programme: Programme = STANDARD_PROGRAMME,
) -> DataFrame:
    """Return one row per student and item that was scheduled before the cutoff but not completed by then."""
    item_structs = [
        f"struct({position} AS place, '{name}' AS item_name, {time} AS scheduled_at)"
        for position, (name, time) in enumerate(
            zip(programme.item_names(), _scheduled_times(programme, *TRACKS)), start=1
        )
    ]
    due_items = _due_items_expr(cutoff, _scheduled_times(programme, *TRACKS))
    return (
        with_progress(
            roster.select("id", "name", "email"), logs.before(cutoff), programme
        )
        .selectExpr(
            "id",
            "name",
            "email",
            f"array_except({due_items}, {all_done(programme)}) AS pending",
        )
        .selectExpr("*", f"inline(array({', '.join(item_structs)}))")
        .where(has("pending", "place"))
        .selectExpr(
            "id",
            "item_name",
            "name",
            "email",
            "scheduled_at",
            f"{whole_days_between('scheduled_at', literal(parse_cutoff(cutoff)))} AS days_overdue",
            "size(pending) AS n_pending",
        )
    )


def at_risk_students(
    roster: DataFrame,
    logs: Logs,
    cutoff: date | str,
    inactivity_period: timedelta = INACTIVITY_PERIOD,
) -> DataFrame:
    """Find students with no activity before the cutoff, or none within `inactivity_period`, with their last event."""
    cutoff_time = literal(parse_cutoff(cutoff))
    latest_measure = Measure(
        "latest", "max", "struct(timestamp, kind, evento_id, item_num)"
    )
    latest_events = tally(logs.before(cutoff).stacked(), [latest_measure])
    return (
        join_to_roster(roster.select("id", "name", "email"), latest_events)
        .where(
            f"latest IS NULL OR latest.timestamp < {cutoff_time} - {literal(inactivity_period)}"
        )
        .selectExpr(
            "id",
            "name",
            "email",
            "IF(latest IS NULL, 'never_started', 'gone_quiet') AS reason",
            "latest.timestamp AS ultima_actividad",
            f"{whole_days_between('latest.timestamp', cutoff_time)} AS days_inactive",
            "latest.kind AS last_kind",
            "latest.item_num AS last_item_num",
        )
    )


def completion_outlook(
    roster: DataFrame,
    logs: Logs,
    cutoff: date | str,
    pass_mark: float,
    programme: Programme = STANDARD_PROGRAMME,
    open_surveys: Sequence[str] = ("encuesta_final",),
) -> DataFrame:
    """Project whether each scored student can still reach the pass mark, and whether that requires overdue items.

    `score_if_keeping_up` adds every item that is not yet due and the unanswered `open_surveys`;
    `score_if_catching_up` also adds overdue items. Neither adds sessions that are already logged: the
    earliest row determines a session's status, so an initial absence or unknown status is final.
    `outlook` identifies the first of the three scores to reach the pass mark (`passed`, `keep_up` or
    `catch_up`), or is `out_of_reach` if none does.
    """
    logs = logs.before(cutoff)
    item_set_exprs = {
        "attended": done_items_expr(SESSIONS, programme),
        "decided": logged_items_expr(SESSIONS, programme),
    }
    students = roster.select("id", *SURVEY_FLAGS).dropna()
    students = join_item_sets(
        students,
        aggregate_item_sets(logs.sessions, SESSIONS, programme, **item_set_exprs),
    )

    def projected_score_expr(sessions: str, assignments: str) -> str:
        done_sessions = f"size(attended) + {count_only_in(sessions, 'decided')}"
        score = completion_score(
            done_sessions, f"size(array_union(delivered, {assignments}))", programme
        )
        return f"{score} + {POINTS_PER_SURVEY} * {count_true(f'{flag} = 0' for flag in open_surveys)}"

    all_items = [sequence_to(programme.total(track)) for track in TRACKS]
    due_items = [
        _due_items_expr(cutoff, _scheduled_times(programme, track)) for track in TRACKS
    ]
    upcoming_items = [
        f"array_except({items}, {due})" for items, due in zip(all_items, due_items)
    ]
    outlook = f"""CASE WHEN score >= {pass_mark} THEN 'passed'
                       WHEN score_if_keeping_up >= {pass_mark} THEN 'keep_up'
                       WHEN score_if_catching_up >= {pass_mark} THEN 'catch_up'
                       ELSE 'out_of_reach' END"""
    return (
        with_deliveries(students, logs.assignments, programme)
        .selectExpr(
            "id",
            f"{completion_score('size(attended)', 'size(delivered)', programme)} AS score",
            f"{projected_score_expr(*upcoming_items)} AS score_if_keeping_up",
            f"{projected_score_expr(*all_items)} AS score_if_catching_up",
        )
        .selectExpr("*", f"{outlook} AS outlook")
    )


def _scheduled_times(programme: Programme, *tracks: Track) -> list[str]:
    """Return a SQL expression for the scheduled time of each item in `tracks`, in programme order."""
    return [
        scheduled_time(track, str(item), programme)
        for track in tracks
        for item in programme.items(track)
    ]


def _due_items_expr(cutoff: date | str, schedule: list[str]) -> str:
    """Build a SQL expression for the set of items scheduled before the cutoff."""
    return build_itemset(
        range(1, len(schedule) + 1),
        lambda position: before_cutoff_expr(cutoff, schedule[position - 1]),
    )
