"""Data quality reports that profile the input tables and find rows that would distort a monitoring base."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from cohortwatch.course import ROSTER_TYPES, STANDARD_PROGRAMME, TRACKS, Programme
from cohortwatch.functions.rates import percent
from cohortwatch.functions.scoring import cell_is_done
from cohortwatch.functions.sql import count_true, exprs, literal_list, literal, quoted
from cohortwatch.operators.columns import stringify_arrays
from cohortwatch.operators.logs import (
    IS_POSITIVE,
    IS_VALID,
    Logs,
    per_track_expr,
    union_all,
)
from cohortwatch.operators.rules import (
    STUDENT_ERROR_RULES,
    clock_error_rules,
    content_error_rules,
    build_roster_lookup,
)
from cohortwatch.operators.tallies import TIME_ORDER, roster_ids
from cohortwatch.plans.monitoring import TRAILING_COLUMNS
from cohortwatch.runtime import literal_table

CELL_KEY = ("kind", "estudiante_id", "item_num")
HAS_CELL_KEY = "estudiante_id IS NOT NULL AND item_num IS NOT NULL"


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Profile each column: ordinal, data type, table dimensions, and exact null and distinct counts."""
    profile_exprs = [
        f"struct({literal(column)} AS column_name, {ordinal} AS ordinal, {literal(data_type)} AS data_type, "
        f"count(*) AS n_rows, {len(df.columns)} AS n_columns, count_if({quoted(column)} IS NULL) AS n_null, "
        f"count(DISTINCT {quoted(column)}) AS n_distinct)"
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    profile = df.selectExpr(f"array({', '.join(profile_exprs)}) AS columns")
    return profile.selectExpr(f"{literal(table_name)} AS table_name", "inline(columns)")


def describe_columns(df: DataFrame) -> DataFrame:
    """List column names and types in schema order. Unlike `profile_table`, this does not scan the data."""
    columns = [
        (ordinal, name, data_type)
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return literal_table(
        df.sparkSession, columns, "ordinal int, column_name string, data_type string"
    )


def preview(base: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` students of a monitoring base, ordered by id."""
    return base.orderBy("id").limit(n_rows)


def programme_sizes(logs_by_suffix: Mapping[str, Logs]) -> DataFrame:
    """Infer the programme size per log and label, from both the maximum item number and the distinct item count.

    The two differ when item numbers are skipped or out of range. `logs_by_suffix` maps a table name
    suffix to its pair of logs. Unlabelled logs get the label ''.
    """
    items = union_all(
        log.selectExpr(
            f"{literal(track.log_name + suffix)} AS table_name",
            "escenario" if "escenario" in log.columns else "'' AS escenario",
            f"{track.item_column} AS item",
        )
        for suffix, logs in logs_by_suffix.items()
        for log, track in logs.by_track()
    )
    sizes = (
        items.distinct()
        .groupBy("table_name", "escenario")
        .agg(
            *exprs(
                "greatest(max(item), 0) AS total_by_max",
                "count(item) AS total_by_distinct",
                "sort_array(collect_list(item)) AS item_list",
                "greatest(max(item), 0) - count_if(item > 0) AS n_gaps",
            )
        )
    )
    return stringify_arrays(sizes)


def audit_logs(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Count violating rows, including duplicates, and affected students per log and rule.

    Rows are aggregated by event and then by student before the roster join, so high-volume accounts
    and heavily duplicated events do not skew the join.
    """
    row_rules = content_error_rules(programme) | clock_error_rules(programme)
    events = (
        logs.stacked()
        .selectExpr(
            "kind",
            "evento_id",
            "estudiante_id",
            *(f"{condition} AS {name}" for name, condition in row_rules.items()),
        )
        .groupBy("kind", "evento_id", "estudiante_id", *row_rules)
        .agg(*exprs("count(*) AS copies"))
    )
    student_violations = (
        events.groupBy("kind", "estudiante_id")
        .agg(
            *exprs("sum(copies) AS n_rows", "sum(copies - 1) AS repeated_row"),
            *exprs(*(f"sum(IF({name}, copies, 0)) AS {name}" for name in row_rules)),
        )
        .join(build_roster_lookup(roster), "estudiante_id", "left")
        .selectExpr(
            "*",
            *(
                f"IF({condition}, n_rows, 0) AS {name}"
                for name, condition in STUDENT_ERROR_RULES.items()
            ),
        )
    )
    summary_exprs = [
        f"struct('{track.kind}' AS kind, '{rule}' AS rule_name, "
        f"coalesce(sum({rule}) FILTER (WHERE kind = '{track.kind}'), 0) AS n_bad, "
        f"count_if(kind = '{track.kind}' AND {rule} > 0 AND estudiante_id IS NOT NULL) AS n_students, "
        f"coalesce(sum(n_rows) FILTER (WHERE kind = '{track.kind}'), 0) AS n_rows)"
        for track in TRACKS
        for rule in (*STUDENT_ERROR_RULES, *row_rules, "repeated_row")
    ]
    return (
        student_violations.selectExpr(f"array({', '.join(summary_exprs)}) AS findings")
        .selectExpr("inline(findings)")
        .selectExpr("*", "try_divide(n_bad, n_rows) AS bad_share")
    )


def unknown_students(
    roster: DataFrame, logs: Logs, surveys: DataFrame, forms: DataFrame
) -> DataFrame:
    """Find accounts that have activity but are missing from the roster, and so from every monitoring base.

    `has_form` flags accounts that submitted a sign-up form and may just be awaiting enrolment.
    """
    sources = {
        "session_rows": logs.sessions,
        "assignment_rows": logs.assignments,
        "survey_rows": surveys,
    }
    activity = union_all(
        df.selectExpr("estudiante_id", "timestamp", f"'{name}' AS source")
        for name, df in sources.items()
    )
    return (
        activity.where("estudiante_id IS NOT NULL")
        .groupBy("estudiante_id")
        .agg(
            *exprs(*(f"count_if(source = '{name}') AS {name}" for name in sources)),
            *exprs("min(timestamp) AS first_seen", "max(timestamp) AS last_seen"),
        )
        .join(roster_ids(roster), "estudiante_id", "left_anti")
        .join(
            forms.select("estudiante_id")
            .distinct()
            .selectExpr("*", "true AS has_form"),
            "estudiante_id",
            "left",
        )
        .fillna({"has_form": False})
    )


def repeated_cells(logs: Logs) -> DataFrame:
    """Find (student, item) cells with multiple rows, with their earliest and latest values and a conflict flag."""
    ordered_value = f"struct({', '.join(TIME_ORDER)}, value)"
    return (
        logs.stacked()
        .where(HAS_CELL_KEY)
        .selectExpr(
            *CELL_KEY,
            "evento_id",
            "timestamp",
            "coalesce(tipo_asistencia, CAST(entregado AS STRING)) AS value",
        )
        .groupBy(*CELL_KEY, "evento_id", "timestamp", "value")
        .agg(*exprs("count(*) AS copies"))
        .groupBy("estudiante_id", "item_num", "kind")
        .agg(
            *exprs(
                "sum(copies) AS n_rows",
                "count(*) AS n_events",
                f"min({ordered_value}).value AS earliest_value",
                f"max({ordered_value}).value AS latest_value",
                "(min(value) <> max(value)) IS TRUE AS conflicting",
            )
        )
        .where("n_rows > 1")
        .selectExpr(*CELL_KEY, f"* EXCEPT ({', '.join(CELL_KEY)})")
    )


def rate_inflation(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Find roster students whose monitoring base rate is inflated, with a breakdown by cause.

    That rate counts all `n_rows`, which split into `n_items` (distinct items with a valid row),
    `n_repeats` (additional valid rows for those items), `n_invalid` (rows with an invalid value) and
    `n_outside` (rows that reference no programme item).
    """
    items = max(programme.all_items.values(), key=len)
    total_items = per_track_expr(programme.total)
    is_bad_item = content_error_rules(programme)["bad_item"]
    count_exprs = exprs(
        "count(*) AS n_rows",
        f"BIGINT({count_true(f'bool_or(counted = {item})' for item in items)}) AS n_items",
        f"count_if(NOT ({is_bad_item} OR {IS_VALID})) AS n_invalid",
        f"count_if({is_bad_item}) AS n_outside",
    )
    return (
        logs.stacked()
        .selectExpr("*", f"IF({is_bad_item} OR NOT {IS_VALID}, 0, item_num) AS counted")
        .groupBy("estudiante_id", "kind")
        .agg(*count_exprs)
        .where("n_rows > n_items")
        .join(roster_ids(roster), "estudiante_id")
        .selectExpr(
            "*",
            "n_rows - n_items - n_invalid - n_outside AS n_repeats",
            f"{percent('n_rows', total_items)} AS pct_by_rows",
            f"{percent('n_items', total_items)} AS pct_by_items",
        )
    )


def reconcile_stages(dense_logs: Logs, labels: Sequence[str]) -> DataFrame:
    """Return the cells that changed between consecutive dense exports in `labels`.

    The outcome is `vanished` if the later export has no row for the cell, and `gained` or `lost` if it
    became or stopped being positive. All exports are compared in one aggregation, without a join.
    """
    is_positive = {
        label: f"bool_or(IF(escenario = {literal(label)}, {IS_POSITIVE}, NULL))"
        for label in labels
    }
    transitions = [
        f"struct({literal(from_label)} AS from_label, {literal(to_label)} AS to_label, "
        f"{is_positive[from_label]} AS was, {is_positive[to_label]} AS became)"
        for from_label, to_label in pairwise(labels)
    ]
    outcome = "CASE WHEN became IS NULL THEN 'vanished' WHEN became THEN 'gained' ELSE 'lost' END"
    return (
        dense_logs.stacked()
        .where(f"escenario IN ({literal_list(labels)}) AND {HAS_CELL_KEY}")
        .groupBy(*CELL_KEY)
        .agg(*exprs(f"array({', '.join(transitions)}) AS steps"))
        .selectExpr(*CELL_KEY, "inline(steps)")
        .where("was IS NOT NULL AND NOT (was <=> became)")
        .selectExpr("from_label", "to_label", *CELL_KEY, f"{outcome} AS outcome")
    )


def column_coverage(base: DataFrame) -> DataFrame:
    """Report the data type and number of students covered for each input-dependent column of a monitoring base.

    These are the extra roster columns, the item cells, and `ultima_actividad`, which also reports
    `latest_time`. Item cells count when completed; other values count when not null.
    """
    fixed_columns = {*ROSTER_TYPES, *TRAILING_COLUMNS} - {"ultima_actividad"}

    def coverage_expr(name: str, data_type: str) -> str:
        tracks = [track for track in TRACKS if re.fullmatch(rf"{track.kind}_\d+", name)]
        is_covered = (
            cell_is_done(tracks[0], name) if tracks else f"{quoted(name)} IS NOT NULL"
        )
        return f"struct({literal(name)}, {literal(data_type)}, count_if({is_covered}))"

    columns = ", ".join(
        coverage_expr(name, data_type)
        for name, data_type in base.dtypes
        if name not in fixed_columns
    )
    return (
        base.selectExpr(
            f"array({columns}) AS columns", "max(ultima_actividad) AS latest"
        )
        .selectExpr("inline(columns) AS (column_name, data_type, n_students)", "latest")
        .selectExpr(
            "* EXCEPT (latest)",
            "IF(column_name = 'ultima_actividad', latest, NULL) AS latest_time",
        )
    )
