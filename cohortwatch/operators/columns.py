"""Helpers to validate, cast, drop and reorder columns by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwatch.functions.sql import literal_list, literal, quoted

LIST_SEPARATOR = ", "


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise a ValueError listing all required columns that are missing, if any."""
    present = set(df.columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise ValueError(f"The {table_name} lacks the column(s) {', '.join(missing)}")


def with_exprs(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of column name to SQL expression."""
    if not expressions:
        return df
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def cross_join_constants(
    df: DataFrame, constants: Iterable[Sequence], schema: str
) -> DataFrame:
    """Cross join with a short list of constant tuples, whose column names and types are given by `schema`."""
    structs = ", ".join(f"struct({literal_list(values)})" for values in constants)
    return df.selectExpr(
        "*", f"inline(CAST(array({structs}) AS ARRAY<STRUCT<{schema}>>))"
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, skipping those that already match."""
    mismatched = [
        name
        for name, actual_type in df.dtypes
        if types.get(name, actual_type) != actual_type
    ]
    return with_exprs(
        df, {name: f"CAST({quoted(name)} AS {types[name]})" for name in mismatched}
    )


def drop_prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Drop every column whose name starts with `prefix`."""
    return df.drop(*(name for name in df.columns if name.startswith(prefix)))


def reorder_columns(
    df: DataFrame, first: Sequence[str], last: Sequence[str] = ()
) -> DataFrame:
    """Move `first` to the front and `last` to the end, keeping the rest in order. Missing columns are ignored."""
    sort_keys = {name: index - len(first) for index, name in enumerate(first)}
    sort_keys.update({name: index + 1 for index, name in enumerate(last)})
    return df.selectExpr(
        *map(quoted, sorted(df.columns, key=lambda name: sort_keys.get(name, 0)))
    )


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Convert every array column to a string delimited by ', '. An empty array becomes ''."""
    array_columns = [
        name for name, data_type in df.dtypes if data_type.startswith("array")
    ]
    cast_exprs = {
        name: f"transform({quoted(name)}, item -> CAST(item AS STRING))"
        for name in array_columns
    }
    return with_exprs(
        df,
        {
            name: f"array_join({cast_expr}, {literal(LIST_SEPARATOR)})"
            for name, cast_expr in cast_exprs.items()
        },
    )
