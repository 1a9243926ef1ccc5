"""Line-by-line parsing and validation of uploaded CSV files against each file's own header.

A lines DataFrame has the columns `archivo` (file name), `linea` (line number; the header is 1) and `texto`.
Column order may differ between files. Multiline fields are not supported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.functions.csv_fields import (
    unquote_field,
    split_fields,
    try_cast_strict,
)
from cohortwatch.functions.sql import exprs, literal
from cohortwatch.operators.skew import lookup_join
from cohortwatch.runtime import materialize
from cohortwatch.sources.folders import literal_path

# Columns to select from a batch or streaming text source before calling `number_lines`.
RAW_LINE_COLUMNS = (
    "_metadata.file_path AS path",
    "_metadata.file_block_start AS block",
    "value AS texto",
)


def read_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read all CSV files in `folders` as numbered lines."""
    text_df = spark.read.text(
        [literal_path(folder) for folder in folders], pathGlobFilter="*.csv"
    )
    return number_lines(text_df.selectExpr(*RAW_LINE_COLUMNS))


def number_lines(raw_df: DataFrame) -> DataFrame:
    """Assign per-file line numbers without shuffling each file into a single partition.

    A task reads a file block in order, so a line's number is its position in the block plus the line
    counts of the preceding blocks. Positions are materialized first to keep them stable across reads.
    """
    indexed_df = materialize(
        raw_df.selectExpr("*", "monotonically_increasing_id() AS place"), "raw-lines"
    )
    block_offsets_df = (
        indexed_df.groupBy("path", "block")
        .agg(*exprs("min(place) AS first_place", "count(*) AS n_lines"))
        .selectExpr(
            "path",
            "block",
            "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS archivo",
            "sum(n_lines) OVER (PARTITION BY path ORDER BY block) - n_lines - first_place + 1 AS shift",
        )
    )
    joined_df = lookup_join(
        indexed_df,
        materialize(block_offsets_df, "file-blocks"),
        ["path", "block"],
        "inner",
    )
    return joined_df.selectExpr("path", "archivo", "place + shift AS linea", "texto")


def file_key_column(lines_df: DataFrame) -> str:
    """Return the column that identifies a file, preferring `path` because names can repeat across directories."""
    return "path" if "path" in lines_df.columns else "archivo"


def filter_by_family(lines_df: DataFrame, family: str) -> DataFrame:
    """Return the lines from files named `<family>_...`."""
    return lines_df.where(f"startswith(archivo, {literal(family + '_')})")


def headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with a parseable header, containing the raw `header` line and its column `names`."""
    names_expr = (
        f"transform({split_fields('texto')}, field -> {unquote_field('field')})"
    )
    keys = dict.fromkeys([file_key_column(lines_df), "archivo"])
    return (
        lines_df.where("linea = 1")
        .selectExpr(*keys, "texto AS header", f"{names_expr} AS names")
        .where("names IS NOT NULL")
    )


def parse_lines(lines_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse each data line into typed columns, or record why it was rejected.

    Each column maps to the first header field with exactly that name; other fields are ignored. The result
    has `archivo`, `linea`, `accepted` and the typed columns. For a rejected line, the typed columns are null,
    `texto` holds the raw line and `fault` holds the first validation error.
    """
    file_key = file_key_column(lines_df)
    layouts_df = headers(lines_df).selectExpr(
        file_key,
        "size(names) AS _width",
        *(
            f"CAST(array_position(names, {literal(name)}) AS INT) - 1 AS _at_{name}"
            for name in types
        ),
    )
    valid_layouts_df = materialize(
        layouts_df.where(" AND ".join(f"_at_{name} >= 0" for name in types)), "headers"
    )
    cast_error_cases = " ".join(
        f"WHEN _text_{name} IS NOT NULL AND {name} IS NULL THEN 'bad_{name}'"
        for name in types
    )
    error_expr = f"""CASE WHEN texto IS NULL OR texto = '' THEN 'blank_line'
                     WHEN _width IS NULL THEN 'bad_header'
                     WHEN _fields IS NULL THEN 'broken_quoting'
                     WHEN size(_fields) <> _width THEN 'field_count'
                     {cast_error_cases} END"""
    return (
        lookup_join(lines_df.where("linea <> 1"), valid_layouts_df, [file_key])
        .selectExpr("*", f"{split_fields('texto')} AS _fields")
        .selectExpr(
            "*",
            *(
                f"{unquote_field(f'get(_fields, _at_{name})')} AS _text_{name}"
                for name in types
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{try_cast_strict(f'_text_{name}', dtype)} AS {name}"
                for name, dtype in types.items()
            ),
        )
        .selectExpr("*", f"{error_expr} AS fault")
        .selectExpr(
            "archivo",
            "linea",
            "fault IS NULL AS accepted",
            *(f"IF(fault IS NULL, {name}, NULL) AS {name}" for name in types),
            "IF(fault IS NULL, NULL, texto) AS texto",
            "fault",
        )
    )
