"""Pivot a long-format log to one column, or one pair of columns, per item.

Cells use conditional aggregates rather than `pivot` calls: they take one shuffle, need no
student × item grid, and share that shuffle with the summaries when a base table is built.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from cohortwatch.course import ABSENT, SESSIONS, Programme, Track
from cohortwatch.functions.sql import quoted
from cohortwatch.operators.sizes import ItemsByTrack
from cohortwatch.operators.tallies import (
    TIME_ORDER,
    Measure,
    join_to_roster,
    item_measure_name,
    first_entry_measures,
    presence_measures,
    tally,
)


def cell_measures(
    track: Track, items: Iterable[int], order_by: Sequence[str] = TIME_ORDER
) -> list[Measure]:
    """Return the measures for pivoting a sparse log: the first row per session, or a presence flag per assignment."""
    return (
        first_entry_measures(track, items, order_by)
        if track == SESSIONS
        else presence_measures(track, items)
    )


def cell_columns(
    aggregated: DataFrame, track: Track, programme: Programme
) -> list[str]:
    """Return an aliased SQL expression per item: a status that defaults to absent, or a 0/1 byte flag.

    Items with no measure column in `aggregated` get the default for every student.
    """
    available_columns = set(aggregated.columns)

    def build_cell_expr(measure: str) -> str:
        if track == SESSIONS:
            return (
                f"coalesce({measure}.value, '{ABSENT}')"
                if measure in available_columns
                else f"'{ABSENT}'"
            )
        return f"IF({measure}, 1Y, 0Y)" if measure in available_columns else "0Y"

    return [
        f"{build_cell_expr(item_measure_name(track, item))} AS {track.item_name(item)}"
        for item in programme.items(track)
    ]


def detail_columns(track: Track, items: Iterable[int]) -> dict[str, str]:
    """Return SQL expressions for each item's value and timestamp from `first_entry_measures`, null where missing."""
    return {
        f"{track.item_name(item)}_{suffix}": f"{quoted(item_measure_name(track, item))}.{field}"
        for item in items
        for suffix, field in (
            (track.detail_suffix, "value"),
            ("timestamp", "timestamp"),
        )
    }


def pivot_cells(
    roster: DataFrame,
    log: DataFrame,
    track: Track,
    programme: Programme,
    items: ItemsByTrack,
) -> DataFrame:
    """Pivot a track to one row per roster id and one column per programme item, per `resolve_programme_and_items`."""
    aggregated = join_to_roster(
        roster.select("id"), tally(log, cell_measures(track, items[track]))
    )
    return aggregated.selectExpr("id", *cell_columns(aggregated, track, programme))


def pivot_details(
    log: DataFrame, track: Track, items: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot a dense log to the value and timestamp of each item's first row, per student id and `by` columns."""
    columns = [
        f"{expression} AS {quoted(name)}"
        for name, expression in detail_columns(track, items).items()
    ]
    return tally(log, first_entry_measures(track, items), by).selectExpr(
        *by, "estudiante_id", *columns
    )
