"""Data quality rules: SQL predicates that flag log rows violating the monitoring base's assumptions.

The predicates apply to rows of `Logs.stacked()` and never evaluate to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwatch.course import Programme
from cohortwatch.functions.sql import literal
from cohortwatch.operators.logs import IS_VALID, per_track_expr

# These rules require a prior left join to the output of `build_roster_lookup`.
STUDENT_ERROR_RULES = {
    "null_student": "estudiante_id IS NULL",
    "unknown_student": "estudiante_id IS NOT NULL AND on_roster IS NULL",
}


def build_roster_lookup(roster: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each roster ID as `estudiante_id`, with `on_roster` set to true and any extra columns."""
    return roster.selectExpr("id AS estudiante_id", "true AS on_roster", *extra_columns)


def content_error_rules(programme: Programme) -> dict[str, str]:
    """Return rules that flag events with invalid or missing content, which makes them unusable."""
    return {
        "bad_item": f"(item_num BETWEEN 1 AND {per_track_expr(programme.total)}) IS NOT TRUE",
        "bad_value": f"NOT {IS_VALID}",
        "null_time": "timestamp IS NULL",
    }


def clock_error_rules(programme: Programme) -> dict[str, str]:
    """Return rules that flag timestamps suggesting an incorrect device clock."""
    return {
        "outside_programme": f"(timestamp BETWEEN {literal(programme.start)} AND {literal(programme.end)}) IS FALSE",
        "future_time": "(timestamp > recibido) IS TRUE",
    }
