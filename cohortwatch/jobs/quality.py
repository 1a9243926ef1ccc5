"""Data quality jobs that validate the input tables used to build a base."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.jobs.common import (
    EARLY_REVIEW,
    roster_and_logs,
    cast_scores_to_integer,
)
from cohortwatch.operators.logs import union_all
from cohortwatch.reports import accounts, quality, scores, signups
from cohortwatch.sources.scenarios import STAGE_LABELS
from cohortwatch.sources.tables import CourseTables

CONSECUTIVE_STAGES = STAGE_LABELS[:3]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the roster and both logs: shape, data types, null counts and distinct counts."""
    tables = CourseTables(spark, data_dir)
    table_names = ("estudiantes", "sesiones", "trabajos")
    return union_all(
        quality.profile_table(tables.table(name), name) for name in table_names
    )


def programme_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the programme size for each log and label, and count gaps in the item numbers."""
    tables = CourseTables(spark, data_dir)
    logs_by_suffix = {
        "": tables.logs(),
        "_escenario": tables.scenario_logs(),
        "_momento": tables.stage_logs(),
    }
    return quality.programme_sizes(logs_by_suffix)


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows that violate each data quality rule the monitoring base relies on."""
    return quality.audit_logs(*roster_and_logs(spark, data_dir))


def unknown_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active accounts that are not on the roster."""
    tables = CourseTables(spark, data_dir)
    return quality.unknown_students(
        tables.roster(), tables.logs(), tables.survey_submissions(), tables.forms()
    )


def repeated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (student, item) keys in the logs, which inflate the rates."""
    return quality.repeated_cells(CourseTables(spark, data_dir).logs())


def rate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose rates are inflated by duplicate, invalid or out-of-range rows, broken down by cause."""
    return quality.rate_inflation(*roster_and_logs(spark, data_dir))


def misspelt_status_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose attendance is undercounted due to misspelt statuses, with logged and corrected scores."""
    return scores.misspelt_status_impact(*roster_and_logs(spark, data_dir))


def stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student-item cells that were changed or dropped between consecutive legacy exports."""
    return quality.reconcile_stages(
        CourseTables(spark, data_dir).stage_logs(), CONSECUTIVE_STAGES
    )


def late_event_restatement(
    spark: SparkSession, data_dir: str, cutoff: date | str = EARLY_REVIEW
) -> DataFrame:
    """Return students whose progress as published at the cutoff was changed by late-arriving events."""
    restated_df = scores.late_event_restatement(
        *roster_and_logs(spark, data_dir), cutoff
    )
    return cast_scores_to_integer(restated_df, "score_published", "score_restated")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared email or username, and count each group's delivered assignments."""
    tables = CourseTables(spark, data_dir)
    return accounts.linked_accounts(tables.roster(), tables.assignments())


def signup_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each sign-up form to the closest roster account by name, to detect duplicate sign-ups."""
    tables = CourseTables(spark, data_dir)
    return signups.match_signup_names(tables.roster(), tables.forms())
