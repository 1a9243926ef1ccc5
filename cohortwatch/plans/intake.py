"""Ingest the CSV files uploaded by teaching sites, quarantining invalid lines instead of dropping them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from cohortwatch.course import ROSTER_TYPES, TRACKS, Track
from cohortwatch.functions.csv_fields import unquote_field, infer_type, split_fields
from cohortwatch.functions.sql import exprs
from cohortwatch.functions.times import parse_cutoff
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.sizes import resolve_programme_and_items
from cohortwatch.operators.skew import find_hot_keys, lookup_join, salted_join
from cohortwatch.operators.tallies import FILE_ORDER, aggregate_combined_logs
from cohortwatch.plans.exports import export_base
from cohortwatch.plans.monitoring import (
    base_measures,
    select_base_roster_columns,
    select_base_columns,
)
from cohortwatch.runtime import run_in_parallel, materialize
from cohortwatch.sources.csv_lines import (
    file_key_column,
    headers,
    filter_by_family,
    parse_lines,
)
from cohortwatch.sources.folders import section, write_table

ROSTER_FAMILY = "estudiantes"
LOG_FAMILIES = tuple(track.log_name for track in TRACKS)
FAMILY_TYPES = {
    ROSTER_FAMILY: ROSTER_TYPES,
    **{track.log_name: track.log_types for track in TRACKS},
}

# The non-string types that inference detects, mapped to their names in the report.
VALUE_CLASSES = {"bigint": "bigint", "boolean": "boolean", "timestamp_ntz": "timestamp"}


@dataclass(frozen=True)
class IngestResult:
    """The stored result of ingesting one file family. `lines` has the columns returned by `parse_lines`."""

    lines: DataFrame
    types: Mapping[str, str]

    def accepted(self) -> DataFrame:
        """Return the typed table, with each row's source file and line number."""
        return self.lines.where("section = 'clean'").selectExpr(
            *self.types, "archivo", "linea"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source file, line number, raw text and error code."""
        return self.lines.where("section = 'quarantine'").select(
            "archivo", "linea", "texto", "fault"
        )


def ingest(
    lines: DataFrame, out_dir: str, families: Sequence[str] = tuple(FAMILY_TYPES)
) -> dict[str, IngestResult]:
    """Load the files of each family into `<out_dir>/<family>`.

    Lines are parsed once: a single write produces both the clean and quarantine partitions.
    """

    def load_family(family: str) -> IngestResult:
        types = FAMILY_TYPES[family]
        parsed = parse_lines(filter_by_family(lines, family), types).selectExpr(
            "*", section("NOT accepted")
        )
        return IngestResult(
            write_table(parsed, f"{out_dir}/{family}", ["section"]), types
        )

    return dict(
        zip(families, run_in_parallel(lines.sparkSession, load_family, families))
    )


def load_uploaded_course(lines: DataFrame, out_dir: str) -> tuple[DataFrame, Logs]:
    """Load uploaded files as a roster with unique ids and deduplicated logs, as reports and models expect.

    The first line in file order is kept for each student or event. Uploaded event ids are unreliable,
    so that line's source position becomes the `evento_id`, which also breaks timestamp ties.
    """
    ingested = ingest(lines, out_dir)
    student_groups = (
        ingested[ROSTER_FAMILY].accepted().where("id IS NOT NULL").groupBy("id")
    )
    first_lines = student_groups.agg(
        *exprs(f"min(struct({', '.join([*FILE_ORDER, *ROSTER_TYPES])})) AS line")
    )

    def deduplicate_events(track: Track) -> DataFrame:
        first_position_expr = (
            "min(concat(archivo, char(0), format_string('%019d', linea))) AS place"
        )
        deduplicated = (
            ingested[track.log_name]
            .accepted()
            .groupBy(*track.log_types)
            .agg(*exprs(first_position_expr))
        )
        return deduplicated.drop("evento_id").withColumnRenamed("place", "evento_id")

    return first_lines.select("line.*").drop(*FILE_ORDER), Logs(
        *map(deduplicate_events, TRACKS)
    )


def build_base_from_uploads(
    lines: DataFrame,
    out_dir: str,
    cutoff: date | str | None = None,
    sessions: int | None = None,
    assignments: int | None = None,
) -> DataFrame:
    """Load uploaded rosters and logs, store their monitoring base, and export it as CSV to `<out_dir>/bm`.

    A session's status comes from the student's first line for it in file order. Every accepted
    roster line produces a row, even if its id is null or duplicated. See `build_monitoring_base`
    for the other arguments.
    """
    cutoff = None if cutoff is None else parse_cutoff(cutoff)
    ingested = ingest(lines, out_dir)
    students = select_base_roster_columns(
        ingested[ROSTER_FAMILY].accepted().drop(*FILE_ORDER)
    )
    logs = Logs(*(ingested[family].accepted() for family in LOG_FAMILIES)).before(
        cutoff
    )
    programme, items = resolve_programme_and_items(logs, sessions, assignments)

    measures = base_measures(items, FILE_ORDER)
    aggregates = aggregate_combined_logs(logs, measures).withColumnRenamed(
        "estudiante_id", "id"
    )
    roster_with_measures = salted_join(
        students, aggregates, ["id"], "left", find_hot_keys(students, "id")
    )
    base = write_table(
        select_base_columns(roster_with_measures, students.columns, programme),
        f"{out_dir}/base",
    )
    export_base(base, f"{out_dir}/bm")
    return base


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return value counts by type, and the inferred type, for each file family and column name.

    All well-formed data lines are included. A type is inferred if all of the column's non-null values share it;
    otherwise the column falls back to string, and the counts show which types conflict.
    """
    file_key = file_key_column(lines)
    file_headers = materialize(headers(lines), "headers")
    counts = _type_counts(
        lines,
        file_headers.selectExpr(file_key, "header", "size(names) AS width"),
        file_key,
    )
    type_names = VALUE_CLASSES | {"string": "string"}
    non_null_count_expr = " + ".join(f"n_{name}" for name in type_names.values())
    type_cases = " ".join(
        f"WHEN n_{name} > 0 AND n_{name} = {non_null_count_expr} THEN '{name}'"
        for name in VALUE_CLASSES.values()
    )
    agg_exprs = exprs(
        f"count(DISTINCT {file_key}) AS n_files",
        "sum(IF(data_type IS NULL, coalesce(n, 0), 0)) AS n_null",
        *(
            f"sum(IF(data_type = '{data_type}', n, 0)) AS n_{name}"
            for data_type, name in type_names.items()
        ),
    )
    return (
        file_headers.selectExpr(
            file_key,
            "substring_index(archivo, '_', 1) AS family",
            "posexplode(names) AS (place, column_name)",
        )
        .where("column_name IS NOT NULL")
        .join(counts, [file_key, "place"], "left")
        .groupBy("family", "column_name")
        .agg(*agg_exprs)
        .selectExpr("*", f"CASE {type_cases} ELSE 'string' END AS inferred_type")
    )


def _type_counts(lines: DataFrame, file_headers: DataFrame, file_key: str) -> DataFrame:
    """Return the field count `n` per file, column position (`place`) and `data_type`."""
    return (
        lookup_join(lines, file_headers, [file_key], "inner")
        .where("texto <> header")
        .selectExpr(file_key, "width", f"{split_fields('texto')} AS fields")
        .selectExpr(
            file_key,
            "posexplode(IF(size(fields) = width, fields, NULL)) AS (place, field)",
        )
        .selectExpr(file_key, "place", f"{unquote_field('field')} AS text")
        .groupBy(
            file_key,
            "place",
            *exprs(f"{infer_type('text', VALUE_CLASSES)} AS data_type"),
        )
        .agg(*exprs("count(*) AS n"))
    )
