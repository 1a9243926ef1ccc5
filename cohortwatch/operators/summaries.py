"""Per-student counts, rates and first and last activity timestamps.

Summaries count log rows, not distinct items: duplicates and items outside the programme inflate a rate,
possibly above 100. A student with no rows in a log has null, not 0, for that log's counts and rate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortwatch.course import LIVE, RECORDED, SESSIONS, TRACKS, Programme, Track
from cohortwatch.functions.rates import percent
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.sizes import infer_programme
from cohortwatch.operators.tallies import Measure, tally

STATUS_COUNTS = {"sesiones_en_vivo": LIVE, "sesiones_grabacion": RECORDED}


def count_columns(track: Track) -> list[str]:
    """Return the names of a track's count columns."""
    return [track.count_column, *(STATUS_COUNTS if track == SESSIONS else ())]


COUNTS_AND_RATES = (
    *(name for track in TRACKS for name in count_columns(track)),
    *(track.rate_column for track in TRACKS),
)


def summary_measures(track: Track, dense: bool = False) -> list[Measure]:
    """Return a track's summary measures. Sparse logs count every row; dense logs count only positive rows."""
    count_conditions = {track.count_column: track.positive if dense else "true"}
    if track == SESSIONS:
        count_conditions |= {
            name: f"tipo_asistencia = '{status}'"
            for name, status in STATUS_COUNTS.items()
        }
    return [
        *(
            Measure(f"_{name}", "sum", f"IF({condition}, 1L, 0L)")
            for name, condition in count_conditions.items()
        ),
        Measure(f"_first_{track.kind}", "min", "timestamp"),
        Measure(f"_last_{track.kind}", "max", "timestamp"),
    ]


def summary_exprs(totals: Mapping[Track, str | int]) -> dict[str, str]:
    """Map each summary column to a SQL expression over the `summary_measures` of the tracks in `totals`."""
    first_activity_columns = ", ".join(f"_first_{track.kind}" for track in totals)
    last_activity_columns = ", ".join(f"_last_{track.kind}" for track in totals)
    return {
        **{name: f"_{name}" for track in totals for name in count_columns(track)},
        **{
            track.rate_column: percent(f"_{track.count_column}", total)
            for track, total in totals.items()
        },
        "primera_actividad": f"least({first_activity_columns}, NULL)",
        "ultima_actividad": f"greatest({last_activity_columns}, NULL)",
    }


def summarise_log(
    log: DataFrame,
    track: Track,
    total: str | int,
    dense: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Summarise one log, grouped by account and any `by` columns. `total` may reference the `by` columns."""
    return _select_summary_columns(
        tally(log, summary_measures(track, dense), by),
        summary_exprs({track: total}),
        by,
    )


def summarise_students(logs: Logs, programme: Programme | None = None) -> DataFrame:
    """Summarise both logs for every account present in either. The programme is inferred if not provided."""
    sessions, assignments = logs.map(
        lambda log, track: tally(log, summary_measures(track))
    )
    column_exprs = summary_exprs((programme or infer_programme(logs)).totals)
    return _select_summary_columns(
        sessions.join(assignments, "estudiante_id", "full"), column_exprs
    )


def _select_summary_columns(
    aggregate_df: DataFrame, column_exprs: dict[str, str], by: Sequence[str] = ()
) -> DataFrame:
    return aggregate_df.selectExpr(
        *by,
        "estudiante_id",
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
    )
