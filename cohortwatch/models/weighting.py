"""Survey weights that make the final survey's respondents representative of the roster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs, literal_list
from cohortwatch.operators.tallies import Measure, join_to_roster, tally

RAKING_PASSES = 20

# Per dimension: the number of categories and a SQL expression for a student's zero-based category.
RAKING_DIMENSIONS = (
    (3, "coalesce(INT(pregunta_1), 2)"),
    (6, "IF(pregunta_3 BETWEEN 1 AND 5, pregunta_3, 0)"),
    (2, "INT(submitted IS NOT NULL)"),
)


def final_survey_weights(
    roster: DataFrame, assignments: DataFrame, iterations: int = RAKING_PASSES
) -> DataFrame:
    """Return a weight per respondent, raked to the roster's marginals for two sign-up answers and submission status.

    Respondents in the same categories share a weight, so raking runs on the 36 cell counts.
    """
    shape = [size for size, _ in RAKING_DIMENSIONS]
    cell_expr = "0"
    for size, category_expr in RAKING_DIMENSIONS:
        cell_expr = f"({cell_expr}) * {size} + {category_expr}"
    students = join_to_roster(
        roster, tally(assignments, [Measure("submitted", "max", "true")])
    ).selectExpr("id", f"{cell_expr} AS cell", "encuesta_final = 1 AS responded")

    counts = np.zeros((2, np.prod(shape)))
    for cell_index, *cell_counts in (
        students.groupBy("cell")
        .agg(*exprs("count(*)", "count_if(responded)"))
        .collect()
    ):
        counts[:, cell_index] = cell_counts
    weights = rake(*counts.reshape(2, *shape), iterations)
    return students.where("responded").selectExpr(
        "id", f"array({literal_list(weights.ravel().tolist())})[cell] AS weight"
    )


def rake(
    population: np.ndarray, respondents: np.ndarray, iterations: int
) -> np.ndarray:
    """Compute cell weights by iterative proportional fitting. Categories without respondents are ignored."""
    weights = np.ones(population.shape)
    for _ in range(iterations):
        for axis in range(population.ndim):
            other_axes = tuple(
                other for other in range(population.ndim) if other != axis
            )
            target_marginal = population.sum(axis=other_axes, keepdims=True)
            marginal = (respondents * weights).sum(axis=other_axes, keepdims=True)
            weights *= np.divide(
                target_marginal,
                marginal,
                out=np.ones_like(marginal),
                where=marginal > 0,
            )
    return weights
