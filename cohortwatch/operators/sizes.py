"""Inferring the size of a programme from its logs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from cohortwatch.course import TRACKS, Programme, Track
from cohortwatch.operators.logs import Logs, union_all

# The item numbers of each track, ascending. Each becomes a column, so a table's width bounds them.
ItemsByTrack = Mapping[Track, Sequence[int]]


def highest_item(log: DataFrame, track: Track) -> DataFrame:
    """One row with the `kind` and the highest item number as `total`, which is at least 0."""
    return log.selectExpr(
        f"'{track.kind}' AS kind", f"greatest(max({track.item_column}), 0) AS total"
    )


def distinct_items(logs: Logs, by: Sequence[str] = ()) -> DataFrame:
    """The `kind` and `item_num` of every item that occurs, per `by` columns if given."""
    return (
        logs.stacked()
        .where("item_num IS NOT NULL")
        .select(*by, "kind", "item_num")
        .distinct()
    )


def infer_programme(
    logs: Logs, sessions: int | None = None, assignments: int | None = None
) -> Programme:
    """A programme whose undeclared totals are the highest item numbers in the logs. No job runs for a declared one."""
    totals = {
        track.kind: total for track, total in zip(TRACKS, (sessions, assignments))
    }
    unknown = [
        highest_item(log, track)
        for log, track in logs.by_track()
        if totals[track.kind] is None
    ]
    totals.update(union_all(unknown).collect() if unknown else ())
    return Programme(*totals.values())


def collect_items(logs: Logs) -> ItemsByTrack:
    """The item numbers that occur in each log."""
    return _group_items_by_track(distinct_items(logs).collect())


def collect_items_by_label(
    logs: Logs, labels: Iterable[str]
) -> dict[str, ItemsByTrack]:
    """The item numbers that occur under each label, from one pass."""
    found = distinct_items(logs, by=["escenario"]).collect()
    return {
        label: _group_items_by_track([row for row in found if row.escenario == label])
        for label in labels
    }


def programme_from_items(items: ItemsByTrack) -> Programme:
    """The programme that ends with the highest of the items."""
    return Programme(*(max(items[track], default=0) for track in TRACKS))


def filter_valid_item_numbers(logs: Logs) -> Logs:
    """The rows whose item can be part of a programme."""
    return logs.map(lambda log, track: log.where(f"{track.item_column} >= 1"))


def resolve_programme_and_items(
    logs: Logs,
    sessions: int | None = None,
    assignments: int | None = None,
    max_items: int | None = None,
) -> tuple[Programme, ItemsByTrack]:
    """A base's programme, as `infer_programme` gives it, and the items that are worth tallying.

    Of an undeclared track those are only the ones that occur, so a stray high number costs constant
    columns rather than aggregates. With `max_items`, a higher number is refused.
    """
    declared = {
        track: total
        for track, total in zip(TRACKS, (sessions, assignments))
        if total is not None
    }
    items = Programme(sessions or 0, assignments or 0).all_items
    if len(declared) < len(TRACKS):
        undeclared = filter_valid_item_numbers(logs).map(
            lambda log, track: log.limit(0) if track in declared else log
        )
        for track, found in collect_items(undeclared).items():
            if found and max_items is not None and found[-1] > max_items:
                raise ValueError(
                    f"The logs name {track.kind} {found[-1]}; clean them or declare the programme's size"
                )
            items[track] = found or items[track]
    return programme_from_items(items), items


def _group_items_by_track(found: Sequence[Row]) -> ItemsByTrack:
    return {
        track: sorted(row.item_num for row in found if row.kind == track.kind)
        for track in TRACKS
    }
