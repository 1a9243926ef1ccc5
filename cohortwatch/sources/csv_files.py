"""Lossless reading and writing of well-formed CSV files with a header.

Embedded quotes are doubled, null is an empty field, an empty string is `""`, whitespace and line breaks
are preserved, and timestamps are ISO 8601 with microseconds and no time zone. Output is a directory of
part files written in parallel. Use `csv_lines` for uploads that may contain malformed lines.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from cohortwatch.functions.csv_fields import infer_type
from cohortwatch.functions.sql import quoted
from cohortwatch.functions.times import format_iso_time
from cohortwatch.operators.columns import cast_columns, stringify_arrays, with_exprs
from cohortwatch.sources.folders import literal_path, replacing

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
INFERRED_TYPES = ("bigint", "double", "boolean", "timestamp_ntz")


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV, replacing any previous output. Arrays are joined with a comma and a space."""
    timestamp_cols = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    formatted_df = with_exprs(
        stringify_arrays(df),
        {name: format_iso_time(quoted(name)) for name in timestamp_cols},
    )
    writer = formatted_df.write.options(
        **CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    with replacing(df.sparkSession, folder) as path:
        writer.csv(path, nullValue="", emptyValue='""')


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, casting columns to `types` by header name. Other columns remain strings.

    With `multiline`, fields may contain line breaks, but each file is read by a single task. Disable it
    for large files so that Spark can split them.
    """
    schema = _csv_reader(spark, multiline=False).csv(literal_path(path)).schema
    raw_df = _csv_reader(spark, multiline).schema(schema).csv(literal_path(path))
    casts = {
        name: dtype
        for name, dtype in (types or {}).items()
        if name in schema.names and dtype != "string"
    }
    return with_exprs(
        raw_df,
        {
            name: f"CAST(nullif({quoted(name)}, '') AS {dtype})"
            for name, dtype in casts.items()
        },
    )


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read `write_csv` output with the given schema, validating each part file's header."""
    return _csv_reader(spark, multiline=True).schema(schema).csv(literal_path(folder))


def infer_csv(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    declared: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file or directory, inferring the type of each column not in `declared` from all its values.

    Spark's `inferSchema` would parse timestamps in the session time zone, and infer an ID column as
    int or bigint depending on the file.
    """
    df = read_csv(spark, path, declared, multiline)
    undeclared = [name for name in df.columns if name not in (declared or ())]
    if not undeclared:
        return df
    types_df = df.selectExpr(
        *(
            f"collect_set({infer_type(quoted(name), INFERRED_TYPES)})"
            for name in undeclared
        )
    )
    return cast_columns(
        df,
        {
            name: _common_type(set(types))
            for name, types in zip(undeclared, types_df.first())
        },
    )


def _common_type(types: set[str]) -> str:
    if types == {"bigint", "double"}:
        return "double"
    return types.pop() if len(types) == 1 else "string"


def _csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    # An unquoted empty field is always null. Spark's default `nullValue`, '', would also match `""`,
    # so use a random sentinel that does not occur in any file.
    return spark.read.options(
        **CSV_OPTIONS,
        multiLine=multiline,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )
