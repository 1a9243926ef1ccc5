"""Compute each student's completed items as item sets (see `functions.itemsets`).

Completion rules match the monitoring base. A session is complete if the status of the student's earliest row for it
is exactly live or recorded, so a backdated absence invalidates it. An assignment is complete if it has any row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortwatch.course import (
    ASSIGNMENTS,
    LIVE,
    RECORDED,
    SESSIONS,
    TRACKS,
    Programme,
    Track,
)
from cohortwatch.functions.itemsets import coalesce_itemset, build_itemset
from cohortwatch.functions.scoring import completion_score
from cohortwatch.functions.sql import exprs, literal_list
from cohortwatch.operators.columns import with_exprs
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.tallies import (
    Measure,
    join_to_roster,
    item_measure_name,
    item_entry_expr,
    first_entry_measures,
)

# Maps each track to the `with_progress` column that holds its completed items.
DONE_SETS = {SESSIONS: "attended", ASSIGNMENTS: "delivered"}


def sessions_by_first_status_expr(
    statuses: Sequence[str], programme: Programme, condition: str = "true"
) -> str:
    """Build a SQL aggregate for the set of sessions whose earliest row matching `condition` has one of `statuses`."""
    return build_itemset(
        programme.items(SESSIONS),
        lambda item: f"min({item_entry_expr(SESSIONS, item, among=condition)}).value IN ({literal_list(statuses)})",
    )


def logged_items_expr(
    track: Track, programme: Programme, condition: str = "true"
) -> str:
    """Build a SQL aggregate for the set of programme items with at least one row matching `condition`."""
    return build_itemset(
        programme.items(track),
        lambda item: f"bool_or({track.item_column} = {item} AND {condition})",
    )


def done_items_expr(track: Track, programme: Programme, condition: str = "true") -> str:
    """Build a SQL aggregate for the set of a track's completed items, using only rows matching `condition`."""
    if track == SESSIONS:
        return sessions_by_first_status_expr((LIVE, RECORDED), programme, condition)
    return logged_items_expr(track, programme, condition)


def filter_to_programme(
    log: DataFrame, track: Track, programme: Programme
) -> DataFrame:
    """Keep rows with a non-null student ID and an item number within the programme."""
    return log.where(
        f"estudiante_id IS NOT NULL AND {track.item_column} BETWEEN 1 AND {programme.total(track)}"
    )


def aggregate_item_sets(
    log: DataFrame,
    track: Track,
    programme: Programme,
    by: Sequence[str] = (),
    **set_exprs: str,
) -> DataFrame:
    """Compute the named set aggregates, grouped by `estudiante_id` and any `by` columns."""
    agg_columns = exprs(*(f"{expr} AS {name}" for name, expr in set_exprs.items()))
    return (
        filter_to_programme(log, track, programme)
        .groupBy("estudiante_id", *by)
        .agg(*agg_columns)
    )


def join_item_sets(roster: DataFrame, item_sets: DataFrame) -> DataFrame:
    """Left-join the output of `aggregate_item_sets` to the roster. Students with no rows get empty sets."""
    return with_exprs(
        join_to_roster(roster, item_sets),
        {name: coalesce_itemset(name) for name in item_sets.columns[1:]},
    )


def with_attendance(
    roster: DataFrame, sessions: DataFrame, programme: Programme
) -> DataFrame:
    """Add the `live` and `recorded` session sets and their union, `attended`, to the roster."""
    item_sets = aggregate_item_sets(
        sessions,
        SESSIONS,
        programme,
        live=sessions_by_first_status_expr([LIVE], programme),
        recorded=sessions_by_first_status_expr([RECORDED], programme),
    )
    return join_item_sets(roster, item_sets).selectExpr(
        "*", "sort_array(concat(live, recorded)) AS attended"
    )


def with_deliveries(
    roster: DataFrame, assignments: DataFrame, programme: Programme
) -> DataFrame:
    """Add the `delivered` assignment set to the roster."""
    item_sets = aggregate_item_sets(
        assignments,
        ASSIGNMENTS,
        programme,
        delivered=done_items_expr(ASSIGNMENTS, programme),
    )
    return join_item_sets(roster, item_sets)


def with_progress(roster: DataFrame, logs: Logs, programme: Programme) -> DataFrame:
    """Add all four item sets and the `done_sessions` and `done_assignments` counts to the roster."""
    progress_df = with_deliveries(
        with_attendance(roster, logs.sessions, programme), logs.assignments, programme
    )
    return progress_df.selectExpr(
        "*", "size(attended) AS done_sessions", "size(delivered) AS done_assignments"
    )


def with_score(roster: DataFrame, logs: Logs, programme: Programme) -> DataFrame:
    """Add the `with_progress` columns and the completion `score` to the roster."""
    score_expr = completion_score("done_sessions", "done_assignments", programme)
    return with_progress(roster, logs, programme).selectExpr(
        "*", f"{score_expr} AS score"
    )


def view_columns(view: str) -> list[str]:
    """Return the column names for a view's completed sessions and assignments."""
    return [f"{view}_{track.kind}" for track in TRACKS]


def with_progress_views(
    roster: DataFrame, logs: Logs, programme: Programme, views: Mapping[str, str]
) -> DataFrame:
    """Add each view's `view_columns` to the roster in a single pass over the logs.

    A view is a filter condition on log rows. Completion is evaluated using only the rows that match it.
    """
    for log, track in logs.by_track():
        set_exprs = {
            f"{view}_{track.kind}": done_items_expr(track, programme, condition)
            for view, condition in views.items()
        }
        roster = join_item_sets(
            roster, aggregate_item_sets(log, track, programme, **set_exprs)
        )
    return roster


def all_done(
    programme: Programme,
    sessions_column: str = "attended",
    assignments_column: str = "delivered",
) -> str:
    """Build SQL that combines both tracks' completed items into one set, numbered as in `Programme.item_names()`."""
    return f"concat({sessions_column}, transform({assignments_column}, number -> number + {programme.sessions}))"


def count_progress_patterns(
    roster: DataFrame, logs: Logs, programme: Programme
) -> DataFrame:
    """Count students (`n_students`) per distinct set of `done` items. The programme's size bounds the output size."""
    patterns = with_progress(roster, logs, programme).selectExpr(
        f"{all_done(programme)} AS done"
    )
    return patterns.groupBy("done").agg(*exprs("count(*) AS n_students"))


def completion_measures(track: Track, programme: Programme) -> list[Measure]:
    """Return the measures to aggregate over timestamped rows to find each item's completion time."""
    if track == SESSIONS:
        return first_entry_measures(track, programme.items(track))
    return [
        Measure(
            item_measure_name(track, item),
            "min",
            f"IF({track.item_column} = {item}, timestamp, NULL)",
        )
        for item in programme.items(track)
    ]


def completion_time_exprs(track: Track, programme: Programme) -> list[str]:
    """Build SQL over the `completion_measures` columns for each item's completion time, or null if incomplete."""
    measure_names = [item_measure_name(track, item) for item in programme.items(track)]
    if track == SESSIONS:
        return [
            f"IF({name}.value IN ({literal_list((LIVE, RECORDED))}), {name}.timestamp, NULL)"
            for name in measure_names
        ]
    return measure_names
