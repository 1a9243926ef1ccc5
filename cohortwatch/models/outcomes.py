"""Predict students' dropout risk and final points from mid-course data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from cohortwatch.course import STANDARD_PROGRAMME, TRACKS, Programme
from cohortwatch.functions.scoring import earned_points
from cohortwatch.functions.sql import exprs, literal
from cohortwatch.functions.times import parse_cutoff, whole_days_between
from cohortwatch.models.crossfit import (
    FOLD_EXPR,
    EvaluationResult,
    cross_fit,
    predict,
    report_metrics,
)
from cohortwatch.operators.logs import Logs, before_cutoff_expr
from cohortwatch.operators.progress import view_columns, with_progress_views
from cohortwatch.operators.tallies import Measure, join_to_roster, tally
from cohortwatch.runtime import materialize
from cohortwatch.sources.folders import write_table

MAX_POINTS = sum(track.points for track in TRACKS)
FORECAST_EXPR = f"least(greatest(prediction, points_now), {MAX_POINTS}D) AS forecast"
RISK_BINS = 10_000


@dataclass(frozen=True)
class FeatureCaps:
    """Upper bounds on count features, so that a shared account doesn't distort the fit.

    When scoring a later intake, use the same caps that the model was trained with.
    """

    events: int = 40
    last_fortnight: int = 20
    last_week: int = 10
    idle_weeks: int = 4

    @property
    def of_activity(self) -> dict[str, str]:
        """SQL expressions for the dropout model's features, keyed by feature name."""
        return {
            "x_events": f"log1p(least(n_events, {self.events}))",
            "x_last_fortnight": f"log1p(least(n_last_fortnight, {self.last_fortnight}))",
            "x_last_week": f"log1p(least(n_last_week, {self.last_week}))",
            "x_idle_weeks": f"least(idle_days DIV 7, {self.idle_weeks})",
            "x_answer_1": "INT(pregunta_1 IS TRUE)",
            "x_answer_3": "IF(pregunta_3 BETWEEN 1 AND 5, pregunta_3 - 3, 0)",
            "x_first_survey": "INT(encuesta_inicial <=> 1)",
        }

    @property
    def of_progress(self) -> dict[str, str]:
        """SQL expressions for the score model's features, keyed by feature name."""
        return self.of_activity | {
            f"x_{column}": f"size({column})" for column in view_columns("now")
        }


def dropout_prediction(
    roster: DataFrame,
    logs: Logs,
    cutoff: date | str,
    out_dir: str,
    features: FeatureCaps = FeatureCaps(),
) -> EvaluationResult:
    """Predict, for each student active before the cutoff, the `risk` of having no events from the cutoff onward.

    Trains a logistic regression on pre-cutoff events and sign-up answers. Writes the model to
    `<out_dir>/model` and its held-out AUC to `<out_dir>/quality`.
    """
    students = _with_activity(roster, logs, cutoff).where("n_events > 0")
    columns = [
        "id",
        FOLD_EXPR,
        "n_events",
        "NOT returned AS dropped",
        *_feature_exprs(features.of_activity),
    ]
    examples = materialize(students.selectExpr(*columns), "dropouts")
    scored = cross_fit(
        examples, list(features.of_activity), "dropped", "binomial", f"{out_dir}/model"
    )
    predictions = scored.selectExpr("id", "n_events", "dropped", "prediction AS risk")
    return EvaluationResult(
        predictions,
        report_metrics(_compute_ranking_metrics(predictions), f"{out_dir}/quality"),
    )


def score_dropout_risk(
    roster: DataFrame,
    logs: Logs,
    cutoff: date | str,
    model_dir: str,
    features: FeatureCaps = FeatureCaps(),
) -> DataFrame:
    """Predict `risk` for a later intake's active students using a model saved by `dropout_prediction`."""
    students = _with_activity(roster, logs.before(cutoff), cutoff).where("n_events > 0")
    examples = students.selectExpr(
        "id", "n_events", *_feature_exprs(features.of_activity)
    )
    return predict(examples, list(features.of_activity), model_dir).selectExpr(
        "id", "n_events", "prediction AS risk"
    )


def final_score_forecast(
    roster: DataFrame,
    logs: Logs,
    cutoff: date | str,
    out_dir: str,
    programme: Programme = STANDARD_PROGRAMME,
    features: FeatureCaps = FeatureCaps(),
) -> EvaluationResult:
    """Return each student's item points at the cutoff, their final points, and a `forecast` of the final points.

    Trains a linear regression on pre-cutoff events and sign-up answers. Writes the model to
    `<out_dir>/model` and its held-out RMSE to `<out_dir>/quality`.
    """
    students = _with_points(roster, logs, cutoff, programme)
    columns = [
        "id",
        FOLD_EXPR,
        "points_now",
        "points_final",
        *_feature_exprs(features.of_progress),
    ]
    examples = materialize(students.selectExpr(*columns), "points")
    scored = cross_fit(
        examples,
        list(features.of_progress),
        "points_final",
        "gaussian",
        f"{out_dir}/model",
    )
    predictions = scored.selectExpr("id", "points_now", "points_final", FORECAST_EXPR)
    return EvaluationResult(
        predictions,
        report_metrics(_compute_forecast_metrics(predictions), f"{out_dir}/quality"),
    )


def score_final_points(
    roster: DataFrame,
    logs: Logs,
    cutoff: date | str,
    model_dir: str,
    programme: Programme = STANDARD_PROGRAMME,
    features: FeatureCaps = FeatureCaps(),
) -> DataFrame:
    """Compute the `forecast` for a later intake's students using a model saved by `final_score_forecast`."""
    students = _with_points(roster, logs.before(cutoff), cutoff, programme)
    examples = students.selectExpr(
        "id", "points_now", *_feature_exprs(features.of_progress)
    )
    return predict(examples, list(features.of_progress), model_dir).selectExpr(
        "id", "points_now", FORECAST_EXPR
    )


def evaluate_on_intake(
    roster: DataFrame,
    logs: Logs,
    cutoff: date | str,
    dropout_model: str,
    score_model: str,
    out_dir: str,
) -> EvaluationResult:
    """Backtest both saved models by scoring a finished intake as of the cutoff and comparing with actual outcomes.

    `dropped` and `risk` are null for students with no events before the cutoff. Writes the scores to
    `<out_dir>/scores` and the metrics to `<out_dir>/dropout-quality` and `<out_dir>/forecast-quality`.
    """
    before_cutoff = before_cutoff_expr(cutoff)
    views = {"final": "true"}
    points = earned_points(
        *(f"size({column})" for column in view_columns("final")), STANDARD_PROGRAMME
    )
    activity_flags = tally(
        logs.activity(),
        [
            Measure("started", "max", before_cutoff),
            Measure("stopped", "min", before_cutoff),
        ],
    )
    scores = (
        with_progress_views(
            join_to_roster(roster.select("id"), activity_flags),
            logs,
            STANDARD_PROGRAMME,
            views,
        )
        .join(score_final_points(roster, logs, cutoff, score_model), "id")
        .join(score_dropout_risk(roster, logs, cutoff, dropout_model), "id", "left")
        .selectExpr(
            "id",
            "points_now",
            f"{points} AS points_final",
            "IF(started, stopped, NULL) AS dropped",
            "risk",
            "forecast",
        )
    )
    scores = write_table(scores, f"{out_dir}/scores")
    ranking_metrics = report_metrics(
        _compute_ranking_metrics(scores.where("risk IS NOT NULL")),
        f"{out_dir}/dropout-quality",
    )
    return EvaluationResult(
        scores,
        ranking_metrics
        | report_metrics(
            _compute_forecast_metrics(scores), f"{out_dir}/forecast-quality"
        ),
    )


def _feature_exprs(features: dict[str, str]) -> list[str]:
    return [f"DOUBLE({expr}) AS {name}" for name, expr in features.items()]


def _with_activity(roster: DataFrame, logs: Logs, cutoff: date | str) -> DataFrame:
    """Add distinct pre-cutoff event counts, `idle_days` and the `returned` flag to the roster."""
    before_cutoff = before_cutoff_expr(cutoff)
    age_days = whole_days_between("timestamp", literal(parse_cutoff(cutoff)))
    # Only the existence of post-cutoff events matters, so null their id and age to let distinct() deduplicate them.
    events = logs.activity().selectExpr(
        "estudiante_id",
        "kind",
        f"IF({before_cutoff}, evento_id, NULL) AS event",
        f"IF({before_cutoff}, {age_days}, NULL) AS age",
    )
    count_conditions = {
        "n_events": "age IS NOT NULL",
        "n_last_fortnight": "age < 14",
        "n_last_week": "age < 7",
    }
    measures = [
        *(
            Measure(name, "sum", f"IF({condition}, 1L, 0L)")
            for name, condition in count_conditions.items()
        ),
        Measure("idle_days", "min", "age"),
        Measure("returned", "max", "age IS NULL"),
    ]
    return join_to_roster(roster, tally(events.distinct(), measures)).fillna(
        0, list(count_conditions)
    )


def _with_points(
    roster: DataFrame, logs: Logs, cutoff: date | str, programme: Programme
) -> DataFrame:
    views = {"now": before_cutoff_expr(cutoff), "final": "true"}

    def points_expr(view: str) -> str:
        done_counts = [f"size({column})" for column in view_columns(view)]
        return f"{earned_points(*done_counts, programme)} AS points_{view}"

    students = _with_activity(roster, logs.before(cutoff), cutoff)
    return with_progress_views(students, logs, programme, views).selectExpr(
        "*", *map(points_expr, views)
    )


def _compute_forecast_metrics(predictions: DataFrame) -> DataFrame:
    return predictions.selectExpr(
        "count(*) AS n_students",
        "sqrt(avg(pow(forecast - points_final, 2))) AS rmse",
        f"sqrt(avg(pow(least(2 * points_now, {MAX_POINTS}) - points_final, 2))) AS rmse_of_doubling",
        "stddev_pop(points_final) AS rmse_of_mean",
    )


def _compute_ranking_metrics(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC from a fine-grained histogram of risk scores, along with calibration metrics."""
    return (
        predictions.groupBy(*exprs(f"floor(risk * {RISK_BINS}) AS bin"))
        .agg(
            *exprs(
                "sum(DOUBLE(dropped)) AS gone",
                "sum(DOUBLE(NOT dropped)) AS stayed",
                "sum(risk) AS risk",
            )
        )
        .selectExpr("*", "sum(stayed) OVER (ORDER BY bin) - stayed / 2 AS outranked")
        .selectExpr(
            "BIGINT(coalesce(sum(gone + stayed), 0)) AS n_students",
            "try_divide(sum(gone * outranked), sum(gone) * sum(stayed)) AS auc",
            "sum(risk) / sum(gone + stayed) AS mean_risk",
            "sum(gone) / sum(gone + stayed) AS dropped_share",
        )
    )
