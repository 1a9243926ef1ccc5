"""Modelling jobs: calibration, survey weighting, forecasting, segmentation, topic modelling and anomaly detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.jobs.common import (
    MID_COURSE,
    SESSIONS_HELD_BY_MID_COURSE,
    resolve_output_dir,
    roster_and_logs,
    cast_scores_to_integer,
)
from cohortwatch.models import (
    anomalies,
    calibration,
    outcomes,
    recommendation,
    segments,
    topics,
    transitions,
    weighting,
)
from cohortwatch.plans.intake import load_uploaded_course
from cohortwatch.runtime import run_in_parallel, temporary_steps
from cohortwatch.sources.folders import write_table
from cohortwatch.sources.tables import CourseTables


def participation_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a participation decay curve for each group of students with the same sign-up answer."""
    return calibration.participation_decay_fit(*roster_and_logs(spark, data_dir))


def item_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's difficulty, controlling for differences in student commitment."""
    return calibration.item_difficulty(*roster_and_logs(spark, data_dir))


def final_survey_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that make the final survey's respondents representative of the roster."""
    tables = CourseTables(spark, data_dir)
    return weighting.final_survey_weights(tables.roster(), tables.assignments())


def attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast live, recorded and absent counts for the sessions in the second half of the course."""
    tables = CourseTables(spark, data_dir)
    return transitions.attendance_forecast(
        tables.roster(), tables.sessions(), MID_COURSE, SESSIONS_HELD_BY_MID_COURSE
    )


def dropout_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date | str = MID_COURSE,
) -> DataFrame:
    """Train and save a dropout model with its holdout metrics, and return each active student's risk."""
    output_path = resolve_output_dir(spark, out_dir, "dropout")
    return outcomes.dropout_prediction(
        *roster_and_logs(spark, data_dir), cutoff, output_path
    ).predictions


def final_score_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date | str = MID_COURSE,
) -> DataFrame:
    """Train and save a final score model with its holdout error, and return each student's forecast."""
    output_path = resolve_output_dir(spark, out_dir, "final-score")
    forecast = outcomes.final_score_forecast(
        *roster_and_logs(spark, data_dir), cutoff, output_path
    )
    return cast_scores_to_integer(
        forecast.predictions, "points_now", "points_final", data_type="int"
    )


def later_intake_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date | str = MID_COURSE,
) -> DataFrame:
    """Train and save the course's dropout and score models, and evaluate them on the unseen uploaded intake."""
    output_path = resolve_output_dir(spark, out_dir, "later-intake")
    with temporary_steps():
        run_in_parallel(
            spark,
            lambda job: job(spark, data_dir, output_path, cutoff),
            (dropout_prediction, final_score_forecast),
        )
        intake = load_uploaded_course(
            CourseTables(spark, data_dir).uploaded_lines(), f"{output_path}/uploads"
        )
        model_paths = f"{output_path}/dropout/model", f"{output_path}/final-score/model"
        evaluation = outcomes.evaluate_on_intake(
            *intake, cutoff, *model_paths, output_path
        )
    return cast_scores_to_integer(
        evaluation.predictions, "points_now", "points_final", data_type="int"
    )


def engagement_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the centroids and sizes of four engagement clusters, and return each student's cluster."""
    segmentation = segments.engagement_segments(*roster_and_logs(spark, data_dir))
    write_table(segmentation.centres, resolve_output_dir(spark, out_dir, "segments"))
    return segmentation.students


def pending_item_recommendation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date | str = MID_COURSE,
) -> DataFrame:
    """Save item rankings with their holdout hit rate, and return each student's top three pending items."""
    output_path = resolve_output_dir(spark, out_dir, "recommendations")
    return recommendation.pending_item_recommendation(
        *roster_and_logs(spark, data_dir), cutoff, output_path
    ).predictions


def answer_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the free-text sign-up answers and report student completion per topic."""
    return topics.answer_topics(*roster_and_logs(spark, data_dir))


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active account for anomalies: shared logins, activity bursts and implausible timing."""
    return anomalies.unusual_accounts(*roster_and_logs(spark, data_dir))
