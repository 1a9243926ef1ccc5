"""Default settings and shared helpers for the built-in jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import TRACKS
from cohortwatch.operators.columns import cast_columns, stringify_arrays
from cohortwatch.operators.logs import Logs
from cohortwatch.runtime import new_temp_path
from cohortwatch.sources.tables import CourseTables

# Student progress review dates.
EARLY_REVIEW = date(2024, 2, 20)
MID_COURSE = date(2024, 3, 4)
SESSIONS_HELD_BY_MID_COURSE = 5


def roster_and_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Logs]:
    """Load the roster and logs, the inputs to most jobs."""
    return CourseTables(spark, data_dir).roster_and_logs()


def resolve_output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path of a named output under `out_dir`, which defaults to a new shared temporary directory."""
    return f"{out_dir or new_temp_path(spark, 'output')}/{name}"


def cast_scores_to_integer(
    df: DataFrame, *columns: str, data_type: str = "bigint"
) -> DataFrame:
    """Cast score columns to integers. Lossless in the standard programme, where items are worth 4 or 5 points."""
    return cast_columns(df, dict.fromkeys(columns, data_type))


def base_overview(base: DataFrame) -> DataFrame:
    """Select a monitoring base's counts, activity, score and pending items, omitting PII and per-item columns."""
    counts = [track.count_column for track in TRACKS]
    pending = [track.pending_column for track in TRACKS]
    summary_columns = [
        *counts,
        "primera_actividad",
        "ultima_actividad",
        "complecion_min",
        *pending,
    ]
    return stringify_arrays(base.selectExpr("id", *summary_columns))
