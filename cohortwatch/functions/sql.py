"""Helpers for building Spark SQL strings from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROSECOND = timedelta(microseconds=1)


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as `agg` that don't accept SQL strings."""
    return [expr(expression) for expression in expressions]


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or hyphens."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date | timedelta) -> str:
    """Render a value as a SQL literal. Datetimes become TIMESTAMP_NTZ, as do dates (at midnight)."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat()}'"
    if isinstance(value, date):
        return literal(datetime.combine(value, time.min))
    if isinstance(value, timedelta):
        return f"INTERVAL {value // MICROSECOND} MICROSECONDS"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def literal_list(values: Iterable) -> str:
    """Render comma-separated literals for `IN (...)` or `array(...)`."""
    return ", ".join(literal(value) for value in values)


def is_in(column: str, values: Sequence) -> str:
    """Build an `IN` predicate, or `false` if `values` is empty."""
    return f"{column} IN ({literal_list(values)})" if values else "false"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for a row."""
    flags = ", ".join(
        ["false", *(f"({condition}) IS TRUE" for condition in conditions)]
    )
    return f"size(array_remove(array({flags}), false))"


def map_lookup(key_expr: str, mapping: Mapping, default: str = "NULL") -> str:
    """Build a `CASE` expression that looks up `key_expr` in a small mapping of constants."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {key_expr} {cases} ELSE {default} END" if mapping else default


def sequence_to(last: int) -> str:
    """Build the array 1..last; empty if `last` is below 1 (where `sequence` would count down)."""
    return f"sequence(1, {last})" if last >= 1 else "CAST(array() AS ARRAY<INT>)"


def without_whole_stage_codegen(expression: str) -> str:
    """Wrap an expression in a no-op that excludes its projection from whole-stage code generation.

    Spark then generates the projection as many small methods. Fusing dozens of computed columns with
    upstream joins produces one huge method, which the JVM is slow to compile. Any higher-order
    function has this effect.
    """
    return f"transform(array({expression}), same -> same)[0]"


def build_schema_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
