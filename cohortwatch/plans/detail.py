"""Build the detailed base from legacy dense logs, with a value and a timestamp for every item.

Dense logs also record absences, so only positive rows count and totals are the number of distinct
items. A missing row means missing data, so its cells stay null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from cohortwatch.course import (
    ANSWER_COLUMNS,
    ASSIGNMENTS,
    PERSONAL_COLUMNS,
    SESSIONS,
    SURVEY_FLAGS,
    TRACKS,
    Programme,
    Track,
)
from cohortwatch.functions.sql import map_lookup, quoted, without_whole_stage_codegen
from cohortwatch.operators.columns import reorder_columns, require_columns
from cohortwatch.operators.labels import (
    LabelledLogs,
    join_per_label,
    count_distinct_items,
    aggregate_by_label,
)
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.pivots import detail_columns
from cohortwatch.operators.sizes import ItemsByTrack, collect_items
from cohortwatch.operators.summaries import (
    COUNTS_AND_RATES,
    summary_exprs,
    summary_measures,
)
from cohortwatch.operators.tallies import (
    Measure,
    join_to_roster,
    first_entry_measures,
    tally,
)

SUMMARY_COLUMNS = (*COUNTS_AND_RATES, "primera_actividad", "ultima_actividad")


def build_detail_base(roster: DataFrame, logs: Logs) -> DataFrame:
    """Build the detailed base for one pair of dense logs, with a column pair for each item present in them."""
    students = _select_roster_columns(roster)
    logs = logs.typed(legacy=True)
    items = collect_items(logs)
    aggregates = logs.map(lambda log, track: tally(log, _measures(items)[track]))
    return _build_label_base(
        students.columns, join_to_roster(students, *aggregates), items
    )


def build_details_by_label(
    roster: DataFrame, logs: LabelledLogs
) -> dict[str, DataFrame]:
    """Return the `build_detail_base` result for each label. All labels are sized and aggregated in one pass."""
    students = _select_roster_columns(roster)
    if not logs:
        return {}
    combined_logs = logs.pooled.typed(legacy=True)
    return aggregate_by_label(
        students,
        combined_logs,
        logs,
        logs.outline or combined_logs,
        _measures,
        partial(_build_label_base, students.columns),
    )


def build_detail_bases(
    roster: DataFrame, logs: Logs, programme: Programme
) -> DataFrame:
    """Build the detailed bases for all labels present in both logs, as one table with the programme's columns.

    Totals are computed per label, and all labels are aggregated in the same pass over each log.
    """
    students = _select_roster_columns(roster)
    logs = logs.typed(legacy=True)
    items = programme.all_items
    counts = count_distinct_items(logs)
    labels = sorted(counts[SESSIONS].keys() & counts[ASSIGNMENTS].keys())
    totals = {
        track: map_lookup("escenario", counts[track], default="0") for track in TRACKS
    }
    aggregates = logs.map(
        lambda log, track: tally(log, _measures(items)[track], by=["escenario"])
    )
    return _select_detail_columns(
        join_per_label(students, labels, *aggregates),
        ["escenario", *students.columns],
        items,
        totals,
    )


def _select_roster_columns(roster: DataFrame) -> DataFrame:
    require_columns(roster, ["id"], "roster")
    return reorder_columns(
        roster.drop(*SURVEY_FLAGS), (*PERSONAL_COLUMNS, *ANSWER_COLUMNS)
    )


def _measures(items: ItemsByTrack) -> dict[Track, list[Measure]]:
    return {
        track: [
            *first_entry_measures(track, items[track]),
            *summary_measures(track, dense=True),
        ]
        for track in TRACKS
    }


def _build_label_base(
    keep: Sequence[str], tallied: DataFrame, items: ItemsByTrack
) -> DataFrame:
    return _select_detail_columns(
        tallied, keep, items, {track: len(items[track]) for track in TRACKS}
    )


def _select_detail_columns(
    tallied: DataFrame,
    keep: Sequence[str],
    items: ItemsByTrack,
    totals: Mapping[Track, str | int],
) -> DataFrame:
    cell_exprs = {
        name: expr
        for track in TRACKS
        for name, expr in detail_columns(track, items[track]).items()
    }
    summaries = summary_exprs(totals)
    summaries["ultima_actividad"] = without_whole_stage_codegen(
        summaries["ultima_actividad"]
    )
    return tallied.selectExpr(
        *map(quoted, keep),
        *(f"{expr} AS {quoted(name)}" for name, expr in cell_exprs.items()),
        *(f"{summaries[name]} AS {name}" for name in SUMMARY_COLUMNS),
    )
