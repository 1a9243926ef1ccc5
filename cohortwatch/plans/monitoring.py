"""Build the monitoring base: a wide table with one row per student summarising their progress.

Each log is scanned once and shuffled once, as per-student aggregates. Both aggregates are then joined
to the roster on their existing grouping key, and everything else is a projection.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cohortwatch.course import (
    ANSWER_PREFIX,
    PERSONAL_COLUMNS,
    SURVEY_FLAGS,
    TRACKS,
    Programme,
    Track,
)
from cohortwatch.functions.scoring import (
    completion_score,
    count_done_cells,
    pending_items,
)
from cohortwatch.functions.sql import quoted
from cohortwatch.operators.columns import (
    reorder_columns,
    drop_prefixed,
    stringify_arrays,
    require_columns,
)
from cohortwatch.operators.labels import LabelledLogs, aggregate_by_label
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.pivots import cell_columns, cell_measures
from cohortwatch.operators.sizes import (
    ItemsByTrack,
    filter_valid_item_numbers,
    programme_from_items,
    resolve_programme_and_items,
)
from cohortwatch.operators.summaries import (
    COUNTS_AND_RATES,
    summary_exprs,
    summary_measures,
)
from cohortwatch.operators.tallies import TIME_ORDER, Measure, join_to_roster, tally

# The columns that follow the per-item columns, in output order.
SUMMARY_COLUMNS = ("primera_actividad", *COUNTS_AND_RATES, "ultima_actividad")
TRAILING_COLUMNS = (
    *SUMMARY_COLUMNS,
    "complecion_min",
    *(track.pending_column for track in TRACKS),
)

# Header names for the last three columns in exported files.
EXPORT_HEADERS = {
    "complecion_min": "complecion-min",
    "sesiones_no_vistas": "sesiones no vistas",
    "trabajos_no_avalados": "trabajos no avalados",
}


def build_monitoring_base(
    roster: DataFrame,
    logs: Logs,
    cutoff: date | str | None = None,
    sessions: int | None = None,
    assignments: int | None = None,
    order: Sequence[str] = TIME_ORDER,
    max_items: int | None = None,
) -> DataFrame:
    """Build the monitoring base from a roster and two sparse logs, where a missing row means no activity.

    Args:
        roster: One row per student, with `id` and both survey flags. Sign-up answers are dropped;
            other columns pass through, after the personal ones.
        logs: The attendance and submission logs. They are assumed valid: any submission row counts as submitted.
            Apply `Logs.positive()` to dense logs first. String timestamps are parsed as in `validate_and_cast_log`.
        cutoff: Count only events from before this day.
        sessions: The number of sessions. Defaults to the highest session number in the log once the cutoff
            is applied, so set it explicitly to compare bases across dates.
        assignments: The number of assignments, with the same default behaviour as `sessions`.
        order: Sort columns that select which of a student's rows sets a session's status; by default the earliest.
        max_items: Reject an inferred total above this limit, as one mistyped item number would widen the whole base.

    Returns:
        The roster's columns, `sesion_1..N`, `trabajo_1..M` and `TRAILING_COLUMNS`.

    Raises:
        ValueError: If an input lacks a required column or the cutoff is malformed.
    """
    students = select_base_roster_columns(roster)
    logs = logs.typed().before(cutoff)
    programme, items = resolve_programme_and_items(
        logs, sessions, assignments, max_items
    )
    measures = base_measures(items, order)
    aggregates = logs.map(lambda log, track: tally(log, measures[track]))
    return select_base_columns(
        join_to_roster(students, *aggregates), students.columns, programme
    )


def build_bases_by_label(
    roster: DataFrame, logs: LabelledLogs, cutoff: date | str | None = None
) -> dict[str, DataFrame]:
    """Build each label's monitoring base, sized from its own rows. All labels are sized and aggregated in one pass."""
    students = select_base_roster_columns(roster)
    if not logs:
        return {}

    def build_label_base(
        roster_with_measures: DataFrame, items: ItemsByTrack
    ) -> DataFrame:
        return select_base_columns(
            roster_with_measures, students.columns, programme_from_items(items)
        )

    combined_logs = logs.pooled.typed().before(cutoff)
    return aggregate_by_label(
        students,
        combined_logs,
        logs,
        filter_valid_item_numbers(combined_logs),
        base_measures,
        build_label_base,
    )


def select_base_roster_columns(roster: DataFrame) -> DataFrame:
    """Select the roster columns included in a base, in output order."""
    require_columns(roster, ("id", *SURVEY_FLAGS), "roster")
    conflicting_columns = [
        *(name for name in roster.columns if name in TRAILING_COLUMNS),
        *_cells(roster, *TRACKS),
    ]
    if conflicting_columns:
        raise ValueError(
            f"The roster's column(s) {', '.join(conflicting_columns)} would clash with the base's own"
        )
    return reorder_columns(drop_prefixed(roster, ANSWER_PREFIX), PERSONAL_COLUMNS)


def base_measures(
    items: Mapping[Track, Sequence[int]], order: Sequence[str] = TIME_ORDER
) -> dict[Track, list[Measure]]:
    """Return the measures to aggregate from each log to build a base."""
    return {
        track: [*cell_measures(track, items[track], order), *summary_measures(track)]
        for track in TRACKS
    }


def select_base_columns(
    roster_with_measures: DataFrame,
    leading_columns: Sequence[str],
    programme: Programme,
) -> DataFrame:
    """Project roster rows and their `base_measures` to the base schema, starting with `leading_columns`."""
    summaries = summary_exprs(programme.totals)
    with_cells = roster_with_measures.selectExpr(
        *map(quoted, leading_columns),
        *(
            expr
            for track in TRACKS
            for expr in cell_columns(roster_with_measures, track, programme)
        ),
        *(f"{summaries[name]} AS {name}" for name in SUMMARY_COLUMNS),
    )
    pending_exprs = [
        f"{pending_items(track, programme)} AS {track.pending_column}"
        for track in TRACKS
    ]
    score_expr = completion_score(
        *(count_done_cells(track, programme) for track in TRACKS), programme
    )
    scored = with_cells.selectExpr("*", *pending_exprs).selectExpr(
        "*", f"{score_expr} AS complecion_min"
    )
    return reorder_columns(scored, first=(), last=TRAILING_COLUMNS)


def compact_base(base: DataFrame) -> DataFrame:
    """A base in a shape that doesn't depend on the programme's size: all cells and lists as text."""
    item_columns = _cells(base, *TRACKS)
    leading_columns = [
        quoted(name)
        for name in base.columns
        if name not in (*item_columns, *TRAILING_COLUMNS)
    ]
    array_exprs = [
        f"array({', '.join(_cells(base, track))}) AS celdas_{track.kind}"
        for track in TRACKS
    ]
    return stringify_arrays(
        base.selectExpr(*leading_columns, *array_exprs, *TRAILING_COLUMNS)
    )


def _cells(df: DataFrame, *tracks: Track) -> list[str]:
    return [
        name
        for track in tracks
        for name in df.columns
        if re.fullmatch(rf"{track.kind}_\d+", name)
    ]
