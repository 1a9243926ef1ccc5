"""Incrementally sync logs and progress with uploaded CSV files as they are added, rewritten or removed.

An upload is a full snapshot of the sites' event files and replaces the previous upload. A run parses only new or
modified files and stores their lines under its run id. The manifest maps each file to the run holding its
current lines, so a single manifest commit atomically adds the new lines and retracts the old ones.

Progress is merged from partial aggregates (`shares`), one per student and file. A changed file replaces its partial
aggregates, and only its students are recomputed, from their own buckets and without reading any other file's lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import (
    ASSIGNMENTS,
    LIVE,
    RECORDED,
    SESSIONS,
    STANDARD_PROGRAMME,
    TRACKS,
    Programme,
)
from cohortwatch.functions.scoring import earned_points
from cohortwatch.functions.sql import count_true, exprs, literal_list
from cohortwatch.operators.logs import Logs, union_all
from cohortwatch.operators.skew import lookup_join
from cohortwatch.operators.tallies import (
    FILE_ORDER,
    Measure,
    first_entry_measures,
    merge_aggregates,
    presence_measures,
    aggregate_combined_logs,
)
from cohortwatch.runtime import (
    collect_at_most,
    run_in_parallel,
    literal_table,
    materialize_with_metrics,
    temporary_steps,
)
from cohortwatch.sources.csv_lines import (
    RAW_LINE_COLUMNS,
    number_lines,
    filter_by_family,
    parse_lines,
)
from cohortwatch.sources.folders import literal_path
from cohortwatch.sources.manifest import (
    MAX_CHANGED_FILES,
    FileChange,
    FileManifest,
    list_files,
    new_run_id,
    filter_by_files,
)
from cohortwatch.sources.stores import KeyedTable

EVENT_FILE_GLOB = "{" + ",".join(track.log_name for track in TRACKS) + "}_*"
LINE_SCHEMA = """kind string, evento_id string, estudiante_id bigint, item_num int, tipo_asistencia string,
                 entregado boolean, timestamp timestamp_ntz, archivo string, linea bigint, texto string, fault string"""
PROGRESS_SCHEMA = """estudiante_id bigint, n_rows bigint, done_sessions int, done_assignments int, points double,
                     ultima_actividad timestamp_ntz"""
STUDENT_FILE_KEY = ["estudiante_id", "archivo"]
ACTIVITY_MEASURES = (
    Measure("n_rows", "sum", "1L"),
    Measure("ultima_actividad", "max", "timestamp"),
)


class SyncReport(NamedTuple):
    """The names of the files that an upload changed."""

    added: list[str]
    rewritten: list[str]
    withdrawn: list[str]


class UploadSync:
    """Maintain typed logs, rejected lines and student progress equivalent to a full reload of the latest upload.

    Lines are validated as in batch ingestion. A session is complete if the student's first valid line for it, by file
    name and line number, is live or recorded; any valid line completes an assignment. A run can be interrupted at any
    point and safely rerun with the same upload or a different one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        programme: Programme = STANDARD_PROGRAMME,
    ):
        self._spark = spark
        self._folder = folder
        self._programme = programme
        self._cells = {
            SESSIONS: first_entry_measures(
                SESSIONS, programme.items(SESSIONS), FILE_ORDER
            ),
            ASSIGNMENTS: presence_measures(ASSIGNMENTS, programme.items(ASSIGNMENTS)),
        }
        self._manifest = FileManifest(spark, f"{folder}/files")
        # Aggregates depend on the programme size, so each size gets its own tables, built from the stored lines.
        programme_dir = (
            f"{folder}/programme-{programme.sessions}x{programme.assignments}"
        )
        self._shares = KeyedTable(
            spark,
            f"{programme_dir}/shares",
            self._shares_of(self._loaded([])).schema,
            STUDENT_FILE_KEY,
        )
        self._progress = KeyedTable(
            spark, f"{programme_dir}/progress", PROGRESS_SCHEMA, ["estudiante_id"]
        )

    def sync_folder(self, upload_dir: str, verify: bool = False) -> SyncReport:
        """Ingest a folder of `sesiones_*` and `trabajos_*` files.

        Files whose path, size and modification time match the manifest are skipped; set `verify` if content can change
        without affecting those. All other files are read, but loaded only if their content differs.
        """
        files_df = list_files(self._spark, [upload_dir], EVENT_FILE_GLOB)
        file_metadata_df = files_df.selectExpr(
            "substring_index(path, '/', -1) AS name",
            "concat(path, ', ', stamp) AS stamp",
            "path",
        )
        changes = self._manifest.changes(file_metadata_df, doubt_all=verify)
        paths = [literal_path(change.path) for change in changes if change.path]
        with temporary_steps():
            if paths:
                lines_df = number_lines(
                    self._spark.read.text(paths).selectExpr(*RAW_LINE_COLUMNS)
                )
            else:
                lines_df = literal_table(
                    self._spark, [], "archivo string, linea bigint, texto string"
                )
            return self._take(
                changes,
                dict(
                    collect_at_most(
                        _compute_file_digests(lines_df), len(paths), "files"
                    )
                ),
                lines_df,
            )

    def sync_lines(self, upload_df: DataFrame) -> SyncReport:
        """Ingest files given as a DataFrame of lines (`archivo`, `linea`, `texto`), detecting changes by digest."""
        lines_df = union_all(
            filter_by_family(upload_df, track.log_name) for track in TRACKS
        )
        changes = self._manifest.changes(
            _compute_file_digests(lines_df)
            .toDF("name", "stamp")
            .selectExpr("*", "NULL AS path")
        )
        with temporary_steps():
            return self._take(
                changes, {change.name: change.stamp for change in changes}, upload_df
            )

    def progress(self) -> DataFrame:
        """Return the row count, completed item counts, points and latest timestamp per student with a valid line."""
        return self._progress.read()

    def logs(self) -> Logs:
        """Return the valid lines as typed logs, including each row's `archivo` and `linea`."""
        return Logs.unstacked(self._current_lines().where("fault IS NULL"), *FILE_ORDER)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file name, line number, raw text and rejection reason."""
        return (
            self._current_lines()
            .where("fault IS NOT NULL")
            .select(*FILE_ORDER, "texto", "fault")
        )

    def files(self) -> DataFrame:
        """Return the manifest of ingested files."""
        return self._manifest.read()

    def _take(
        self,
        changes: Sequence[FileChange],
        digests: Mapping[str, str],
        lines_df: DataFrame,
    ) -> SyncReport:
        self._settle()
        run_id = new_run_id()
        entries = []
        report = SyncReport([], [], [])
        for change in sorted(changes):
            digest = digests.get(change.name)
            previous_entry = change.before
            is_unchanged = (
                previous_entry is not None and previous_entry.digest == digest
            )
            entry = change.consumed_by(
                previous_entry.run if is_unchanged else run_id, digest
            )
            if entry != previous_entry:
                entries.append(entry)
            if not is_unchanged:
                (
                    report.added
                    if not previous_entry
                    else report.rewritten if digest else report.withdrawn
                ).append(change.name)
        if not entries:
            return report

        stale_files = {*report.rewritten, *report.withdrawn}
        old_lines_df = self._loaded(
            {change.before.run for change in changes if change.name in stale_files}
        )
        retracted_keys_df = (
            filter_by_files(old_lines_df, "archivo", stale_files)
            .select(*STUDENT_FILE_KEY)
            .dropna()
            .distinct()
        )
        new_lines_df = filter_by_files(
            lines_df, "archivo", report.added + report.rewritten
        )
        parsed_logs = Logs(
            *(
                parse_lines(
                    filter_by_family(new_lines_df, track.log_name), track.log_types
                )
                for track in TRACKS
            )
        )
        outputs = {
            "lines": parsed_logs.stacked(*FILE_ORDER, "texto", "fault"),
            "retracted": retracted_keys_df,
        }
        run_in_parallel(
            self._spark,
            lambda name: outputs[name].write.parquet(f"{self._folder}/{name}/{run_id}"),
            outputs,
        )
        self._manifest.commit(run_id, entries)
        self._settle()
        return report

    def _settle(self) -> None:
        """Update partial aggregates and progress to the manifest's latest run, using that run's stored output."""
        *_, previous_run_id, run_id = None, None, *self._manifest.runs()
        if run_id is None or self._progress.has_batch(run_id):
            return
        if previous_run_id is None or not self._progress.has_batch(previous_run_id):
            partial_aggs_df, metrics = materialize_with_metrics(
                self._shares_of(self._current_lines()), "shares", n="count(*)"
            )
            self._shares.replace(run_id, partial_aggs_df, metrics["n"])
            self._progress.replace(run_id, self._folded(partial_aggs_df), metrics["n"])
            return

        retracted_keys_df = self._spark.read.parquet(
            literal_path(f"{self._folder}/retracted/{run_id}")
        )
        changed_df = self._shares_of(self._loaded([run_id])).join(
            retracted_keys_df, STUDENT_FILE_KEY, "full"
        )
        changed_df, metrics = materialize_with_metrics(
            changed_df, "changed-shares", n="count(*)"
        )
        self._shares.upsert(run_id, changed_df, "n_rows IS NULL", metrics["n"])
        student_ids_df = changed_df.select("estudiante_id").distinct()
        recomputed_df = student_ids_df.join(
            self._folded(self._shares.read(student_ids_df)), "estudiante_id", "left"
        )
        self._progress.upsert(run_id, recomputed_df, "n_rows IS NULL", metrics["n"])

    def _loaded(self, run_ids: Iterable[str]) -> DataFrame:
        """Read all lines loaded by the given runs, including lines that were later retracted."""
        folders = [literal_path(f"{self._folder}/lines/{run_id}") for run_id in run_ids]
        if not folders:
            return literal_table(self._spark, [], LINE_SCHEMA)
        run_id_expr = "element_at(split(_metadata.file_path, '/'), -2) AS run"
        return (
            self._spark.read.schema(LINE_SCHEMA)
            .parquet(*folders)
            .selectExpr("*", run_id_expr)
        )

    def _current_lines(self) -> DataFrame:
        files_df = self.files().selectExpr("name AS archivo", "run")
        run_ids = [
            run_id
            for (run_id,) in collect_at_most(
                files_df.select("run").distinct(), MAX_CHANGED_FILES, "runs"
            )
        ]
        return (
            lookup_join(
                self._loaded(run_ids), files_df, ["archivo", "run"], "left_semi"
            )
            if run_ids
            else self._loaded([])
        )

    def _shares_of(self, lines_df: DataFrame) -> DataFrame:
        measures = {
            track: [*item_measures, *ACTIVITY_MEASURES]
            for track, item_measures in self._cells.items()
        }
        return aggregate_combined_logs(
            Logs.unstacked(lines_df, *FILE_ORDER), measures, by=["archivo"]
        )

    def _folded(self, partial_aggs_df: DataFrame) -> DataFrame:
        session_measures, assignment_measures = self._cells.values()
        attended_count_expr = count_true(
            f"{measure.name}.value IN ({literal_list((LIVE, RECORDED))})"
            for measure in session_measures
        )
        return merge_aggregates(
            [partial_aggs_df],
            [*session_measures, *assignment_measures, *ACTIVITY_MEASURES],
        ).selectExpr(
            "*",
            f"{attended_count_expr} AS done_sessions",
            f"{count_true(measure.name for measure in assignment_measures)} AS done_assignments",
            f"{earned_points('done_sessions', 'done_assignments', self._programme)} AS points",
        )


def _compute_file_digests(lines_df: DataFrame) -> DataFrame:
    """Compute a digest of each `archivo`'s numbered lines. Summing hashes avoids shuffling a whole file to one task."""
    digest_expr = "concat(count(*), ' lines, ', sum(CAST(xxhash64(linea, coalesce(texto, '')) AS DECIMAL(20))))"
    return lines_df.groupBy("archivo").agg(*exprs(digest_expr))
