"""I/O jobs for rosters and logs: CSV ingestion and export, scenario lookup and migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import TRACKS
from cohortwatch.functions.sql import literal, build_schema_ddl
from cohortwatch.jobs.common import resolve_output_dir
from cohortwatch.operators.logs import union_all
from cohortwatch.plans.exports import export_labelled_logs
from cohortwatch.plans.intake import (
    LOG_FAMILIES,
    ROSTER_FAMILY,
    infer_column_types,
    ingest,
)
from cohortwatch.plans.migration import migrate_dense_logs
from cohortwatch.runtime import literal_table
from cohortwatch.sources.csv_files import read_export, write_csv
from cohortwatch.sources.scenarios import resolve_scenarios
from cohortwatch.sources.tables import CourseTables

EXPORTED_ROW = """folder string, evento_id string, estudiante_id bigint, item_num int,
                  value_text string, time_text string"""


def roster_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded roster files into a typed table, quarantine invalid lines and return each line's outcome."""
    lines = CourseTables(spark, data_dir).uploaded_lines()
    roster = ingest(
        lines, resolve_output_dir(spark, out_dir, "roster-intake"), [ROSTER_FAMILY]
    )[ROSTER_FAMILY]
    return roster.lines.selectExpr("archivo", "linea", "accepted", *roster.types)


def event_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded event files into typed logs, quarantine invalid lines and return each line's outcome."""
    lines = CourseTables(spark, data_dir).uploaded_lines()
    ingested = ingest(
        lines, resolve_output_dir(spark, out_dir, "event-intake"), LOG_FAMILIES
    )
    outcomes = union_all(
        ingested[track.log_name].lines.selectExpr(
            "*", f"'{track.kind}' AS kind", f"{track.item_column} AS item_num"
        )
        for track in TRACKS
    )
    event_cols = [
        "evento_id",
        "estudiante_id",
        "item_num",
        "tipo_asistencia",
        "entregado",
        "timestamp AS event_time",
    ]
    return outcomes.selectExpr("archivo", "linea", "kind", "accepted", *event_cols)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the uploaded files and report nonconforming values."""
    return infer_column_types(CourseTables(spark, data_dir).uploaded_lines())


def roster_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the roster as CSV and read it back."""
    roster = CourseTables(spark, data_dir).roster()
    export_dir = resolve_output_dir(spark, out_dir, "roster-csv")
    write_csv(roster, export_dir)
    return read_export(spark, export_dir, roster.schema)


def scenario_log_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each scenario's logs to CSV directories and read them back, with values and timestamps as strings."""
    export_dir = resolve_output_dir(spark, out_dir, "scenario-logs")
    exported_dfs = [literal_table(spark, [], EXPORTED_ROW)]
    for name, track in export_labelled_logs(
        CourseTables(spark, data_dir).scenario_logs(), export_dir
    ).items():
        schema = build_schema_ddl(
            track.log_types | {track.value_column: "string", "timestamp": "string"}
        )
        exported_dfs.append(
            read_export(spark, f"{export_dir}/{name}", schema).selectExpr(
                f"{literal(name)} AS folder",
                "nullif(evento_id, '') AS evento_id",
                "estudiante_id",
                f"{track.item_column} AS item_num",
                f"nullif({track.value_column}, '') AS value_text",
                "timestamp AS time_text",
            )
        )
    return union_all(exported_dfs)


def scenario_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the events of all scenarios, falling back to legacy logs where current ones are missing."""
    return resolve_scenarios(CourseTables(spark, data_dir)).events(spark)


def legacy_log_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate the dense legacy logs to the sparse layout and return the migrated events."""
    dense_logs = CourseTables(spark, data_dir).stage_logs()
    migration = migrate_dense_logs(
        dense_logs, resolve_output_dir(spark, out_dir, "migration")
    )
    return migration.logs.stacked().selectExpr(
        "escenario",
        "kind",
        "evento_id",
        "estudiante_id",
        "item_num",
        "tipo_asistencia",
        "timestamp AS event_time",
    )
