"""Export bases and logs to one folder per label.

Labels are written in parallel, and a rerun overwrites only the folders it writes to.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from cohortwatch.course import TRACKS, Track
from cohortwatch.functions.sql import exprs
from cohortwatch.functions.times import parse_cutoff
from cohortwatch.operators.labels import MAX_LABELS, LabelSearch, materialize_by_label
from cohortwatch.operators.logs import Logs
from cohortwatch.plans.detail import build_details_by_label
from cohortwatch.plans.monitoring import EXPORT_HEADERS, build_bases_by_label
from cohortwatch.reports.participation import COHORT_MEANS
from cohortwatch.runtime import (
    collect_at_most,
    run_in_parallel,
    literal_table,
    temporary_steps,
)
from cohortwatch.sources.csv_files import infer_csv, write_csv
from cohortwatch.sources.folders import encode_folder_name, write_table
from cohortwatch.sources.scenarios import (
    SCENARIO_LABELS,
    STAGE_LABELS,
    Scenarios,
    resolve_scenarios,
)
from cohortwatch.sources.tables import CourseData, load_roster_during_search

logger = logging.getLogger(__name__)

REPORT_SCHEMA = """escenario string, folder string, n_rows bigint, n_columns int,
                   mean_pct_asistencia double, mean_pct_entrega double"""


def export_monitoring_bases(
    course: CourseData,
    out_dir: str,
    cutoff: date | str | None = None,
    labels: Sequence[str] = SCENARIO_LABELS,
) -> DataFrame:
    """Write each scenario's monitoring base to `bm_<label>[_<cutoff>]` and return an export report.

    The report has one row per label, with nulls for skipped labels.
    """
    suffix = "" if cutoff is None else f"_{parse_cutoff(cutoff)}"
    roster, scenarios = load_roster_during_search(
        course, lambda: resolve_scenarios(course, labels)
    )
    with temporary_steps():
        bases = build_bases_by_label(roster, scenarios.logs, cutoff)
        return _export_bases_in_parallel(course.spark, labels, bases, out_dir, suffix)


def export_detail_bases(
    course: CourseData, out_dir: str, labels: Sequence[str] | None = STAGE_LABELS
) -> DataFrame:
    """Write each progress stage's detailed base to `bm_<label>` and return a report as in `export_monitoring_bases`.

    With `labels=None`, export every stage present in both of the course's Parquet logs.
    """
    roster, log_pairs = load_roster_during_search(
        course, lambda: course.dense_pairs(LabelSearch(labels, outlined=True))
    )
    labels = list(log_pairs) if labels is None else labels
    for label in labels:
        if label not in log_pairs:
            logger.warning(
                "Stage %s is skipped: it has no complete pair of logs", label
            )
    with temporary_steps():
        return _export_bases_in_parallel(
            course.spark, labels, build_details_by_label(roster, log_pairs), out_dir
        )


def write_scenario_bases(
    roster: DataFrame, scenarios: Scenarios, out_dir: str
) -> dict[str, DataFrame]:
    """Write each resolved scenario's base, with only its own item columns, to the Parquet table `bm_<label>`."""

    def write_base(label: str) -> DataFrame:
        return write_table(bases[label], f"{out_dir}/bm_{encode_folder_name(label)}")

    with temporary_steps():
        bases = build_bases_by_label(roster, scenarios.logs)
        return dict(zip(bases, run_in_parallel(roster.sparkSession, write_base, bases)))


def export_base(base: DataFrame, folder: str) -> dict:
    """Write one base as CSV and return its row count and mean rates, observed during the write."""
    observation = Observation()
    observed = base.observe(observation, *exprs("count(*) AS n_rows", *COHORT_MEANS))
    write_csv(observed.withColumnsRenamed(EXPORT_HEADERS), folder)
    return observation.get


def read_exported_base(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported base, log its inferred schema and restore the library's column names."""
    exported = infer_csv(spark, path)
    logger.info(
        "%s has the columns %s",
        path,
        ", ".join(f"{name}: {data_type}" for name, data_type in exported.dtypes),
    )
    return exported.withColumnsRenamed(
        {header: name for name, header in EXPORT_HEADERS.items()}
    )


def export_labelled_logs(logs: Logs, out_dir: str) -> dict[str, Track]:
    """Write each label's rows to `sesiones_<label>` and `trabajos_<label>`. Return a map of folder name to track."""
    kind_label_pairs = collect_at_most(
        logs.stacked().select("kind", "escenario").distinct(),
        MAX_LABELS,
        "labelled logs",
    )
    spark = logs.sessions.sparkSession

    def export_track(track: Track) -> dict[str, Track]:
        labels = sorted(label for kind, label in kind_label_pairs if kind == track.kind)
        tables = materialize_by_label(
            logs.of(track).selectExpr(*track.log_types, "escenario"),
            labels,
            "labelled-logs",
        )
        tables_by_folder = {
            f"{track.log_name}_{encode_folder_name(label)}": df
            for label, df in tables.items()
        }
        run_in_parallel(
            spark,
            lambda name: write_csv(tables_by_folder[name], f"{out_dir}/{name}"),
            tables_by_folder,
        )
        return dict.fromkeys(tables_by_folder, track)

    with temporary_steps():
        sessions, assignments = run_in_parallel(spark, export_track, TRACKS)
    return sessions | assignments


def _export_bases_in_parallel(
    spark: SparkSession,
    labels: Sequence[str],
    bases: Mapping[str, DataFrame],
    out_dir: str,
    suffix: str = "",
) -> DataFrame:
    def export_label(label: str) -> tuple:
        if label not in bases:
            return (label, None, None, None, None, None)
        folder_name = f"bm_{encode_folder_name(label)}{suffix}"
        base = bases[label]
        metrics = export_base(base, f"{out_dir}/{folder_name}")
        means = metrics["mean_pct_asistencia"], metrics["mean_pct_entrega"]
        return (label, folder_name, metrics["n_rows"], len(base.columns), *means)

    return literal_table(
        spark,
        run_in_parallel(spark, export_label, dict.fromkeys(labels)),
        REPORT_SCHEMA,
    )
