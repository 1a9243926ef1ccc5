"""Generate out-of-fold predictions for every student.

Students are assigned to folds by a hash of their id, and each fold is scored by a model trained on the
other folds. Metrics computed on these predictions therefore measure held-out performance.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.functions.sql import exprs, literal
from cohortwatch.runtime import run_in_parallel, literal_table, materialize
from cohortwatch.sources.folders import MODEL_FILES_GLOB, replacing, write_table

logger = logging.getLogger(__name__)

NUM_FOLDS = 4
FOLD_EXPR = f"INT(pmod(xxhash64(id), {NUM_FOLDS})) AS fold"

RIDGE_PENALTY = 1e-4
PRIOR_WEIGHT = 0.01
INVERSE_LINKS = {"gaussian": "{}", "binomial": "1 / (1 + exp(-({})))"}


class EvaluationResult(NamedTuple):
    """Out-of-fold predictions and their evaluation metrics."""

    predictions: DataFrame
    quality: dict


def cross_fit(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    family: str,
    model_dir: str,
) -> DataFrame:
    """Add an out-of-fold `prediction` from a generalised linear model, and save a model fitted on all folds.

    `examples` must be materialized and have a `fold` column. The features have low cardinality, so students with
    the same fold and features are aggregated into one weighted row to avoid iterating over the full roster.
    """
    spark = examples.sparkSession
    agg_exprs = exprs(
        f"avg(DOUBLE({label_col})) AS label", "DOUBLE(count(*)) AS weight"
    )
    weighted_examples = examples.groupBy("fold", *feature_cols).agg(*agg_exprs)
    # Two low-weight pseudo-observations keep every fit well defined, even for an empty or single-outcome fold.
    prior_rows = [
        (-1, *[0] * len(feature_cols), label, PRIOR_WEIGHT) for label in (0.0, 1.0)
    ]
    prior = literal_table(spark, prior_rows, weighted_examples.schema)
    training = _with_feature_vector(
        materialize(weighted_examples.unionByName(prior), "training"), feature_cols
    )

    def fit(held_out_fold: int | None) -> str:
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=RIDGE_PENALTY, tol=1e-4
        )
        model = estimator.fit(
            training
            if held_out_fold is None
            else training.where(f"fold <> {held_out_fold}")
        )
        if held_out_fold is None:
            with replacing(spark, model_dir, MODEL_FILES_GLOB) as path:
                model.save(path)
        terms = [
            f"{literal(coef)} * {name}"
            for coef, name in zip(model.coefficients.toArray().tolist(), feature_cols)
        ]
        return " + ".join([literal(model.intercept), *terms])

    _, *fold_exprs = run_in_parallel(spark, fit, [None, *range(NUM_FOLDS)])
    linear_predictor = (
        "CASE fold "
        + " ".join(f"WHEN {fold} THEN {expr}" for fold, expr in enumerate(fold_exprs))
        + " END"
    )
    return examples.selectExpr(
        "*", f"{INVERSE_LINKS[family].format(linear_predictor)} AS prediction"
    )


def predict(
    examples: DataFrame, feature_cols: Sequence[str], model_dir: str
) -> DataFrame:
    """Add a `prediction` column using a model saved by `cross_fit`."""
    return (
        GeneralizedLinearRegressionModel.load(model_dir)
        .transform(_with_feature_vector(examples, feature_cols))
        .drop("features")
    )


def report_metrics(metrics_df: DataFrame, out_dir: str) -> dict:
    """Write and log a single row of evaluation metrics, and return it as a dict."""
    metrics = write_table(metrics_df, out_dir).first().asDict()
    logger.info("Held-out quality, stored in %s: %s", out_dir, metrics)
    return metrics


def _with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features",
        array_to_vector(
            F.expr(f"CAST(array({', '.join(feature_cols)}) AS ARRAY<DOUBLE>)")
        ),
    )
