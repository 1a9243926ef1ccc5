"""Estimate participation decay and item difficulty from this course to calibrate the next one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from cohortwatch.course import STANDARD_PROGRAMME, TRACKS, Programme, Track
from cohortwatch.functions.itemsets import has
from cohortwatch.functions.sql import exprs
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.progress import DONE_SETS, with_progress
from cohortwatch.runtime import collect_count_matrix, literal_table

# Decay rates for the grid search. Adjacent values differ by 0.05%, so any curve is within 0.0001 of a candidate.
DECAY_GRID = np.geomspace(0.1, 20.0, 10_001)
CURVE_SCHEMA = """kind string, pregunta_3 int, n_students bigint, start_rate double, end_rate double,
                  decay double, rmse double"""

NEWTON_STEPS = 200
NEWTON_TOLERANCE = 1e-12


def participation_decay_fit(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Fit an exponential decay curve to item completion rates for each track and sign-up answer (1 to 5)."""

    def completion_rates_expr(track: Track) -> str:
        rate_exprs = [
            f"avg(INT({has(DONE_SETS[track], item)}))"
            for item in programme.items(track)
        ]
        return f"array({', '.join(rate_exprs)}) AS {track.kind}"

    respondents = roster.where("pregunta_3 BETWEEN 1 AND 5").select("id", "pregunta_3")
    agg_exprs = exprs("count(*) AS n_students", *map(completion_rates_expr, TRACKS))
    curves = [
        (
            track.kind,
            row.pregunta_3,
            row.n_students,
            *fit_decay_curve(np.array(row[track.kind])),
        )
        for row in with_progress(respondents, logs, programme)
        .groupBy("pregunta_3")
        .agg(*agg_exprs)
        .collect()
        for track in TRACKS
    ]
    return literal_table(roster.sparkSession, sorted(curves), CURVE_SCHEMA)


def fit_decay_curve(rates: np.ndarray) -> tuple[float, float, float, float]:
    """Return the start rate, end rate, decay and RMSE of the best-fitting curve with both rates in [0, 1].

    For a fixed decay the curve is linear in the two rates, so the optimum is either the unconstrained
    least-squares solution or the best point on an edge of the unit square. Evaluating these candidates
    over a fine grid of decay values avoids local optima.
    """
    start_basis = np.exp(-DECAY_GRID[:, None] * np.linspace(0, 1, len(rates)))
    end_basis = 1 - start_basis

    def fit_coefficient(basis: np.ndarray, target: np.ndarray) -> np.ndarray:
        return (basis * target).sum(axis=1) / np.maximum(
            (basis**2).sum(axis=1), np.finfo(float).tiny
        )

    candidates = [
        (np.linalg.pinv(np.stack([start_basis, end_basis], axis=-1)) @ rates).T
    ]
    for bound in (0.0, 1.0):
        fixed = np.full(len(DECAY_GRID), bound)
        candidates += [
            (fixed, fit_coefficient(end_basis, rates - bound * start_basis)),
            (fit_coefficient(start_basis, rates - bound * end_basis), fixed),
        ]
    start_rates, end_rates = np.clip(candidates, 0, 1).transpose(1, 0, 2)

    rmse = np.sqrt(
        (
            (
                start_rates[..., None] * start_basis
                + end_rates[..., None] * end_basis
                - rates
            )
            ** 2
        ).mean(axis=-1)
    )
    best = np.unravel_index(rmse.argmin(), rmse.shape)
    return (
        float(start_rates[best]),
        float(end_rates[best]),
        float(DECAY_GRID[best[1]]),
        float(rmse[best]),
    )


def item_difficulty(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Estimate each item's odds of non-completion for a student with neutral commitment.

    Fits a Rasch model with standard normal priors on commitment (ability) and difficulty. Students who completed
    the same number of items get the same commitment, so counts by that total and by item are sufficient statistics.
    """
    item_names = programme.item_names()
    count_exprs = [
        f"count_if({has(DONE_SETS[track], item)})"
        for track in TRACKS
        for item in programme.items(track)
    ]
    by_total_done = with_progress(roster.select("id"), logs, programme).groupBy(
        *exprs("done_sessions + done_assignments")
    )
    counts = collect_count_matrix(by_total_done.agg(*exprs("count(*)", *count_exprs)))

    n_done = counts[:, 2:].sum(axis=0)
    odds = np.exp(
        _fit_difficulties(levels=counts[:, 0], students=counts[:, 1], n_done=n_done)
    )
    rows = zip(item_names, n_done.tolist(), odds.tolist())
    return literal_table(
        roster.sparkSession,
        rows,
        "item_name string, n_done bigint, odds_against double",
    )


def _fit_difficulties(
    levels: np.ndarray, students: np.ndarray, n_done: np.ndarray
) -> np.ndarray:
    """Compute MAP estimates of item difficulty using Newton's method, with steps capped at one unit."""
    commitment = np.zeros(len(levels))
    difficulty = np.zeros(len(n_done))
    for _ in range(NEWTON_STEPS):
        prob = 1 / (1 + np.exp(difficulty - commitment[:, None]))
        variance = prob * (1 - prob)
        gradient = np.concatenate(
            [
                levels - prob.sum(axis=1) - commitment,
                students @ prob - n_done - difficulty,
            ]
        )
        curvature = np.block(
            [
                [np.diag(variance.sum(axis=1) + 1), -variance],
                [-variance.T * students, np.diag(students @ variance + 1)],
            ]
        )
        step = np.linalg.solve(curvature, gradient)
        step_norm = np.abs(step).max()
        step /= max(step_norm, 1)
        commitment += step[: len(levels)]
        difficulty += step[len(levels) :]
        if step_norm < NEWTON_TOLERANCE:
            break
    return difficulty
