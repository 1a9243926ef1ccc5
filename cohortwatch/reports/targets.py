"""Observed participation compared with planned targets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortwatch.course import (
    ASSIGNMENTS,
    SESSIONS,
    STANDARD_PROGRAMME,
    TRACKS,
    Programme,
    Track,
)
from cohortwatch.functions.draws import DEFAULT_SEED, uniform
from cohortwatch.functions.rates import decay_curve
from cohortwatch.functions.sql import literal_list, map_lookup
from cohortwatch.operators.columns import cross_join_constants
from cohortwatch.operators.logs import Logs, per_track_expr
from cohortwatch.reports.participation import item_counts
from cohortwatch.runtime import literal_table

# Parameters of the planned decay curve: each track's initial and asymptotic rates, and the decay constant.
CURVE_ENDPOINTS = {SESSIONS: (0.80, 0.27), ASSIGNMENTS: (0.60, 0.28)}
CURVE_DECAY = 3.0

# The planned rate of each item in the legacy programme.
LISTED_RATES = {
    SESSIONS: (0.80, 0.65, 0.55, 0.45, 0.32, 0.30, 0.30, 0.28),
    ASSIGNMENTS: (0.60, 0.40, 0.32, 0.30),
}

# The factor by which each plan scales the planned rates.
PLAN_FACTORS = {"base": 1.0, "optimista": 1.3, "pesimista": 0.7}
STAGE_FACTORS = {"momento_2_optimista": 1.3, "momento_2_pesimista": 0.7}

TARGET_EXPR = "greatest(0D, least(1D, rate * factor))"
ATTAINMENT_EXPR = "try_divide(observed, target) AS attainment"


def planned_rate_expr(track: Track, item: str, programme: Programme) -> str:
    """Build a SQL expression for an item's rate on the planned curve, rounded to four decimal places."""
    return f"round({decay_curve(item, programme.total(track), *CURVE_ENDPOINTS[track], CURVE_DECAY)}, 4)"


def expected_participation(
    roster: DataFrame,
    logs: Logs,
    programme: Programme = STANDARD_PROGRAMME,
    plans: Mapping[str, float] = PLAN_FACTORS,
) -> DataFrame:
    """Compare each item's positive rows per roster student with its target under every plan."""
    items = [(track.kind, item) for track in TRACKS for item in programme.items(track)]
    counts = (
        literal_table(roster.sparkSession, items, "kind string, item_num int")
        .join(item_counts(logs), ["kind", "item_num"], "left")
        .fillna({"cnt": 0})
        .selectExpr(
            "*",
            f"{per_track_expr(lambda track: planned_rate_expr(track, 'item_num', programme))} AS rate",
        )
    )
    return (
        cross_join_constants(counts, plans.items(), "escenario string, factor double")
        .selectExpr(
            "*",
            f"try_divide(cnt, {roster.count()}) AS observed",
            f"{TARGET_EXPR} AS target",
        )
        .selectExpr(
            "escenario",
            "kind",
            "item_num",
            "cnt",
            "observed",
            "target",
            ATTAINMENT_EXPR,
        )
    )


def expected_participation_by_stage(
    dense_logs: Logs,
    rates: Mapping[Track, Sequence[float]] = LISTED_RATES,
    factors: Mapping[str, float] = STAGE_FACTORS,
) -> DataFrame:
    """Compare the share of positive rows per label and item with `rates`, scaled by the label's factor.

    Dense logs include absences, so no roster is needed. Labels missing from `factors` default to 1.
    """
    rate = per_track_expr(
        lambda track: f"IF(item_num > 0, try_element_at(array({literal_list(rates[track])}), item_num), NULL)"
    )
    return (
        item_counts(dense_logs, by=["escenario"])
        .selectExpr(
            "*",
            f"{rate} AS rate",
            f"{map_lookup('escenario', factors, default='1D')} AS factor",
        )
        .where("rate IS NOT NULL")
        .selectExpr(
            "escenario",
            "kind",
            "item_num",
            "n_rows",
            "cnt",
            "cnt / n_rows AS observed",
            f"{TARGET_EXPR} AS target",
        )
        .selectExpr("*", ATTAINMENT_EXPR)
    )


def sample_by_item(
    log: DataFrame,
    track: Track,
    programme: Programme = STANDARD_PROGRAMME,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a stratified sample of distinct events, using each item's planned rate as its sampling fraction.

    Unlike `sampleBy`, each event's random draw depends only on its id and the seed.
    """
    rate_cases = " ".join(
        f"WHEN {item} THEN {planned_rate_expr(track, str(item), programme)}"
        for item in programme.items(track)
    )
    is_sampled = f"{uniform('evento_id', 'sample', seed)} < CASE {track.item_column} {rate_cases} END"
    return log.selectExpr(*track.log_types).where(is_sampled).distinct()
