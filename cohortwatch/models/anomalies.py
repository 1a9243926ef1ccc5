"""Score accounts for activity that is anomalous for a single student, so staff can review their credit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from cohortwatch.course import STANDARD_PROGRAMME, TRACKS, Programme
from cohortwatch.functions.calendar import scheduled_time
from cohortwatch.functions.sql import count_true, exprs, literal
from cohortwatch.functions.times import time_bucket
from cohortwatch.operators.columns import LIST_SEPARATOR
from cohortwatch.operators.logs import Logs, per_track_expr
from cohortwatch.operators.rules import clock_error_rules, build_roster_lookup
from cohortwatch.runtime import materialize

BURST_SLOT = timedelta(minutes=10)
# How far an event may precede its item's scheduled time, on top of the programme's allowance, before it is flagged.
EARLY_GRACE_PERIOD = timedelta(days=1)

# Maps each review reason to its signal column.
SIGNALS = {
    "shared_login": "surplus_events",
    "burst": "peak_burst",
    "implausible_timing": "implausible_events",
}
# A signal triggers a review when it exceeds the median by at least this multiple of (p99 - median).
REVIEW_EXCESS_THRESHOLD = 2


def account_signals(logs: Logs, programme: Programme = STANDARD_PROGRAMME) -> DataFrame:
    """Compute anomaly signals for each account from its deduplicated events.

    `surplus_events` counts events beyond one per programme item accessed, `peak_burst` is the maximum
    event count in a ten-minute bucket, and `implausible_events` counts events timestamped after they
    were received or well before their item was scheduled.
    """
    scheduled = per_track_expr(
        lambda track: scheduled_time(track, "item_num", programme)
    )
    too_early = (
        f"timestamp < {scheduled} - {literal(programme.allowance + EARLY_GRACE_PERIOD)}"
    )
    implausible = f"{too_early} OR {clock_error_rules(programme)['future_time']}"
    slot = time_bucket("timestamp", BURST_SLOT)
    item_flags = [
        f"bool_or(kind = '{track.kind}' AND item_num = {item}) AS {track.item_name(item)}"
        for track in TRACKS
        for item in programme.items(track)
    ]
    slot_counts = (
        logs.stacked()
        .where("estudiante_id IS NOT NULL")
        .selectExpr(
            "kind",
            "evento_id",
            "estudiante_id",
            "item_num",
            f"{slot} AS slot",
            f"{implausible} AS odd",
        )
        .distinct()
        .groupBy("estudiante_id", "slot")
        .agg(*exprs("count(*) AS n", "count_if(odd) AS n_odd", *item_flags))
    )
    n_items = count_true(f"bool_or({name})" for name in programme.item_names())
    return slot_counts.groupBy("estudiante_id").agg(
        *exprs(
            "sum(n) AS n_events",
            f"{n_items} AS n_items",
            f"sum(n) - ({n_items}) AS surplus_events",
            "max(IF(slot IS NULL, 0, n)) AS peak_burst",
            "sum(n_odd) AS implausible_events",
        )
    )


def unusual_accounts(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Return every active account with its signals, `anomaly_score` and any review `reasons`.

    A signal's excess is its distance above the median across accounts, scaled by (p99 - median).
    Both statistics are robust to outliers. The score is the sum of log2(1 + excess), so it is 0
    for a typical account and 1 for an account with one signal at the 99th percentile.
    """
    accounts = materialize(account_signals(logs, programme), "account-signals")
    # Counts that sum to n have fewer than sqrt(2n) distinct values, so exact percentiles need little memory.
    percentiles = accounts.selectExpr(
        *(f"percentile({signal}, array(0.5, 0.99))" for signal in SIGNALS.values())
    ).first()
    excess_exprs = {}
    for (reason, signal), signal_percentiles in zip(SIGNALS.items(), percentiles):
        median, p99 = signal_percentiles or (0.0, 0.0)
        excess_exprs[reason] = (
            f"greatest({signal} - {literal(median)}, 0) / {literal(max(p99 - median, 1.0))}"
        )

    reasons = ", ".join(
        f"IF({excess} >= {REVIEW_EXCESS_THRESHOLD}, '{reason}', NULL)"
        for reason, excess in excess_exprs.items()
    )
    return (
        accounts.join(build_roster_lookup(roster, "username"), "estudiante_id", "left")
        .fillna({"on_roster": False})
        .selectExpr(
            "estudiante_id",
            "username",
            "on_roster",
            *accounts.columns[1:],
            f"{' + '.join(f'log2(1 + {excess})' for excess in excess_exprs.values())} AS anomaly_score",
            f"concat_ws('{LIST_SEPARATOR}', {reasons}) AS reasons",
        )
    )
