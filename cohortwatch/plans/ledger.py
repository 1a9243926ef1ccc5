"""An audit trail of when each item was credited or revoked, as events reached the platform."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from cohortwatch.course import STANDARD_PROGRAMME, Programme
from cohortwatch.functions.scoring import scaled_completion_ratio
from cohortwatch.functions.sql import exprs
from cohortwatch.functions.times import time_bucket
from cohortwatch.operators.logs import IS_SUBMISSION, IS_VALID, Logs, per_track_expr
from cohortwatch.operators.progress import filter_to_programme
from cohortwatch.operators.tallies import TIME_ORDER, roster_ids

CELL_KEY = "estudiante_id, kind, item_num"
SLOT_WIDTH = timedelta(hours=1)


def build_credit_ledger(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Return one row per roster `id`, `item_name` and arrival time at which the item's completion status changed.

    The status is valid from `known_from` until `known_to`, and `evento_id` identifies the event that determined it:
    the earliest by event time of those received so far. `points_change` is the change in score, and
    `points_after` is the student's running total of item points, including all events received at that time.

    An event can change the status only if it predates all previously received events. This filter is applied within
    each hour first to limit skew, so only a few rows of a high-volume account are sorted together.
    """
    entry_expr = (
        f"struct({', '.join(TIME_ORDER)}, {IS_SUBMISSION} OR {IS_VALID} AS done)"
    )
    arrivals = (
        logs.map(lambda log, track: filter_to_programme(log, track, programme))
        .stacked()
        .groupBy("estudiante_id", "kind", "item_num", "recibido")
        .agg(*exprs(f"min({entry_expr}) AS entry"))
    )
    candidates = _filter_running_earliest(
        arrivals, f"{CELL_KEY}, {time_bucket('recibido', SLOT_WIDTH)}"
    )
    effective_events = _filter_running_earliest(
        candidates.join(roster_ids(roster), "estudiante_id", "left_semi"), CELL_KEY
    )

    cell_window = f"OVER (PARTITION BY {CELL_KEY} ORDER BY recibido)"
    points_change_expr = per_track_expr(
        lambda track: scaled_completion_ratio(
            "IF(entry.done, 1, -1)", programme.total(track), track.points
        )
    )
    return (
        effective_events.selectExpr(
            "*", f"lag(entry.done, 1, false) {cell_window} AS was_done"
        )
        .where("entry.done <> was_done")
        .selectExpr(
            "estudiante_id AS id",
            "concat(kind, '_', item_num) AS item_name",
            "recibido AS known_from",
            f"lead(recibido) {cell_window} AS known_to",
            "entry.evento_id",
            f"{points_change_expr} AS points_change",
        )
        .selectExpr(
            "*",
            "sum(points_change) OVER (PARTITION BY id ORDER BY known_from) AS points_after",
        )
    )


def _filter_running_earliest(arrivals: DataFrame, partition_by: str) -> DataFrame:
    with_running_min = arrivals.selectExpr(
        "*",
        f"min(entry) OVER (PARTITION BY {partition_by} ORDER BY recibido) AS earliest",
    )
    return with_running_min.where("entry <=> earliest").drop("earliest")
