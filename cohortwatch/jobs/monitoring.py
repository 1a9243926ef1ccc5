"""Jobs that build and export monitoring bases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import LEGACY_PROGRAMME, STANDARD_PROGRAMME
from cohortwatch.functions.sql import literal, build_schema_ddl
from cohortwatch.jobs.common import EARLY_REVIEW, resolve_output_dir, roster_and_logs
from cohortwatch.operators.columns import cast_columns, stringify_arrays
from cohortwatch.operators.logs import union_all
from cohortwatch.plans.detail import build_detail_bases
from cohortwatch.plans.exports import (
    export_base,
    export_detail_bases,
    export_monitoring_bases,
    read_exported_base,
    write_scenario_bases,
)
from cohortwatch.plans.intake import build_base_from_uploads
from cohortwatch.plans.monitoring import build_monitoring_base, compact_base
from cohortwatch.plans.reimport import read_detail_cells
from cohortwatch.reports.quality import describe_columns, preview
from cohortwatch.runtime import literal_table
from cohortwatch.sources.folders import write_table
from cohortwatch.sources.scenarios import resolve_scenarios
from cohortwatch.sources.tables import CourseTables, load_roster_during_search

SCENARIO_FIGURES = {
    "id": "bigint",
    "pct_asistencia": "double",
    "pct_entrega": "double",
    "complecion_min": "double",
    "sesiones_no_vistas": "array<string>",
    "trabajos_no_avalados": "array<string>",
}
PREVIEW_FIGURES = {
    "id": "bigint",
    "sesiones_asistidas": "bigint",
    "trabajos_entregados": "bigint",
    "ultima_actividad": "timestamp_ntz",
    "complecion_min": "double",
    "sesiones_no_vistas": "string",
}


def monitoring_base(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date | str | None = None,
) -> DataFrame:
    """Write the wide base, inferring item counts from the logs, and return it with item columns concatenated."""
    base = build_monitoring_base(*roster_and_logs(spark, data_dir), cutoff)
    table_name = "base" if cutoff is None else f"base_{cutoff}"
    return compact_base(
        write_table(base, resolve_output_dir(spark, out_dir, table_name))
    )


def monitoring_base_cutoff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date | str = EARLY_REVIEW,
) -> DataFrame:
    """Build the monitoring base as of the start of the cutoff day, inferring item counts from earlier events."""
    return monitoring_base(spark, data_dir, out_dir, cutoff)


def monitoring_base_fixed_totals(
    spark: SparkSession,
    data_dir: str,
    sessions: int = STANDARD_PROGRAMME.sessions,
    assignments: int = STANDARD_PROGRAMME.assignments,
) -> DataFrame:
    """Build the wide monitoring base for a fixed number of sessions and assignments."""
    roster, logs = roster_and_logs(spark, data_dir)
    return stringify_arrays(
        build_monitoring_base(roster, logs, sessions=sessions, assignments=assignments)
    )


def monitoring_base_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detailed base for every legacy progress stage, with each item's value and timestamp."""
    tables = CourseTables(spark, data_dir)
    return build_detail_bases(tables.roster(), tables.stage_logs(), LEGACY_PROGRAMME)


def monitoring_by_scenario(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each scenario's wide base, and return the union of their rates, scores and pending items."""
    tables = CourseTables(spark, data_dir)
    output_path = resolve_output_dir(spark, out_dir, "scenario-bases")
    bases = write_scenario_bases(
        *load_roster_during_search(tables, lambda: resolve_scenarios(tables)),
        output_path,
    )
    metric_dfs = [
        base.selectExpr(f"{literal(label)} AS escenario", *SCENARIO_FIGURES)
        for label, base in bases.items()
    ]
    empty_df = literal_table(
        spark, [], build_schema_ddl({"escenario": "string"} | SCENARIO_FIGURES)
    )
    return stringify_arrays(union_all([empty_df, *metric_dfs]))


def monitoring_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date | str | None = EARLY_REVIEW,
) -> DataFrame:
    """Export each scenario's base as CSV as of the cutoff, and return an export summary."""
    return export_monitoring_bases(
        CourseTables(spark, data_dir),
        resolve_output_dir(spark, out_dir, "export"),
        cutoff,
    )


def monitoring_detail_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each legacy stage's detailed base as CSV, and return an export summary."""
    return export_detail_bases(
        CourseTables(spark, data_dir),
        resolve_output_dir(spark, out_dir, "detail-export"),
    )


def monitoring_base_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and export a base from the teaching sites' CSV uploads, and return its key metrics."""
    lines = CourseTables(spark, data_dir).uploaded_lines()
    output_path = resolve_output_dir(spark, out_dir, "uploads")
    sessions, assignments = STANDARD_PROGRAMME.totals.values()
    base = build_base_from_uploads(
        lines, output_path, sessions=sessions, assignments=assignments
    )
    return compact_base(base).selectExpr(
        "id",
        "name",
        "celdas_sesion",
        "celdas_trabajo",
        "sesiones_asistidas",
        "trabajos_entregados",
        "ultima_actividad",
        "complecion_min",
    )


def exported_base_preview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the base as CSV, read it back as a consumer would, save its schema and return the first five students."""
    output_path = resolve_output_dir(spark, out_dir, "preview")
    export_base(monitoring_base_fixed_totals(spark, data_dir), f"{output_path}/bm")
    exported_base = read_exported_base(spark, f"{output_path}/bm")
    write_table(describe_columns(exported_base), f"{output_path}/schema")
    return preview(
        cast_columns(exported_base.selectExpr(*PREVIEW_FIGURES), PREVIEW_FIGURES)
    )


def exported_base_reimport(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every legacy stage's detailed base as CSV, then reimport the files and write one long-format table."""
    tables = CourseTables(spark, data_dir)
    output_path = resolve_output_dir(spark, out_dir, "reimport")
    export_summary = export_detail_bases(tables, output_path, labels=None).collect()
    cells = read_detail_cells(
        spark, {row.escenario: f"{output_path}/{row.folder}" for row in export_summary}
    )
    return write_table(cells, f"{output_path}/cells")
