"""Densify sparse logs into long-format tables that cover every student and item."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwatch.course import ABSENT, ASSIGNMENTS, SESSIONS, Track
from cohortwatch.functions.sql import exprs, sequence_to
from cohortwatch.operators.logs import union_all
from cohortwatch.operators.sizes import highest_item
from cohortwatch.operators.skew import lookup_join
from cohortwatch.operators.tallies import roster_ids


def build_item_grid(roster: DataFrame, track: Track, n_items: int) -> DataFrame:
    """Return one row per roster student and item 1..n_items, using explode to avoid a join."""
    return roster_ids(roster).selectExpr(
        "*", f"explode({sequence_to(n_items)}) AS {track.item_column}"
    )


def densify(
    roster: DataFrame, log: DataFrame, track: Track, n_items: int | None = None
) -> DataFrame:
    """Return the log rows for roster students and items 1..n_items, plus a null-filled row for each missing pair.

    Duplicates are preserved. The full grid is never shuffled: a student's missing items are derived from
    their set of logged items, which has at most `n_items` elements. `n_items` defaults to the log's
    highest item number.
    """
    item_column = track.item_column
    if n_items is None:
        n_items = highest_item(log, track).first().total
    students = roster_ids(roster)
    programme_rows = log.where(
        f"estudiante_id IS NOT NULL AND {item_column} BETWEEN 1 AND {n_items}"
    )
    logged_items = programme_rows.groupBy("estudiante_id").agg(
        *exprs(f"collect_set({item_column}) AS seen")
    )
    missing_items = students.join(logged_items, "estudiante_id", "left").selectExpr(
        "estudiante_id",
        f"explode(array_except({sequence_to(n_items)}, coalesce(seen, array()))) AS {item_column}",
    )
    return union_all(
        [
            lookup_join(programme_rows, students, ["estudiante_id"], "left_semi"),
            missing_items,
        ]
    )


def attendance_grid(
    roster: DataFrame, sessions: DataFrame, n_items: int | None = None
) -> DataFrame:
    """Return all logged statuses for every student and session, defaulting to absent."""
    return densify(roster, sessions, SESSIONS, n_items).selectExpr(
        "estudiante_id",
        "sesion_num",
        f"coalesce(tipo_asistencia, '{ABSENT}') AS tipo_asistencia",
        "evento_id",
    )


def delivery_grid(
    roster: DataFrame, assignments: DataFrame, n_items: int | None = None
) -> DataFrame:
    """Return every student and assignment, flagged 1 for each log row regardless of its value, or 0 if none exists."""
    flagged = assignments.selectExpr(
        "estudiante_id", "trabajo_num", "1Y AS entregado", "evento_id"
    )
    return densify(roster, flagged, ASSIGNMENTS, n_items).fillna({"entregado": 0})
