"""Readers for a course's data folder, stored as Parquet tables or as one CSV file per log and label."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import ASSIGNMENTS, ROSTER_TYPES, SESSIONS, TRACKS, Track
from cohortwatch.functions.sql import literal, build_schema_ddl
from cohortwatch.operators.columns import with_exprs
from cohortwatch.operators.labels import LabelledLogs, split_by_label
from cohortwatch.operators.logs import Logs, validate_and_cast_log
from cohortwatch.runtime import Result, run_in_parallel, literal_table
from cohortwatch.sources.csv_files import infer_csv, read_csv
from cohortwatch.sources.folders import (
    exists,
    literal_path,
    resolve_hadoop_path,
    encode_folder_name,
)
from cohortwatch.sources.manifest import FileChange, list_files

ROSTER = "estudiantes"
LOGS = tuple(track.log_name for track in TRACKS)
BYTES_PER_MICRO_BATCH = 64 * 1024**3


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster from a well-formed CSV file or folder, inferring each extra column's type from all its values."""
    return infer_csv(spark, path, declared=ROSTER_TYPES)


def read_logs_csv(
    spark: SparkSession, sessions_path: str, assignments_path: str, legacy: bool = False
) -> Logs:
    """Read the session and assignment logs from well-formed CSV files or folders.

    An unparseable timestamp fails the job, except in `legacy` logs, where it becomes null.
    """

    def read_log(path: str, track: Track) -> DataFrame:
        return read_csv(
            spark, path, track.log_types | {"timestamp": "string"}, multiline=False
        )

    return Logs(
        read_log(sessions_path, SESSIONS), read_log(assignments_path, ASSIGNMENTS)
    ).typed(legacy)


def is_table_file(table_name: str, file: FileChange) -> bool:
    """Return whether a file listed by `CourseTables.files` belongs to the given table."""
    return f"/{table_name}.parquet/" in f"{file.name}/"


@dataclass(frozen=True)
class CourseTables:
    """A folder of Parquet tables, each a file or folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table by name, without transforming it."""
        return self.spark.read.parquet(f"{literal_path(self.folder)}/{name}.parquet")

    def tables(self, *names: str) -> list[DataFrame]:
        """Open several tables in parallel, since each needs a file listing and a Parquet footer read."""
        return run_in_parallel(self.spark, self.table, names)

    def roster(self) -> DataFrame:
        """Read the roster: one row per student, with a unique `id`."""
        return self.table(ROSTER)

    def sessions(self) -> DataFrame:
        """Read the course's sparse attendance log."""
        return self.table(SESSIONS.log_name)

    def assignments(self) -> DataFrame:
        """Read the course's sparse submission log."""
        return self.table(ASSIGNMENTS.log_name)

    def logs(self) -> Logs:
        """Read the course's attendance and submission logs."""
        return self._pair("")

    def roster_and_logs(self) -> tuple[DataFrame, Logs]:
        """Read the roster and both course logs."""
        roster, *logs = self.tables(ROSTER, *(track.log_name for track in TRACKS))
        return roster, Logs(*logs)

    def files(self, *names: str) -> DataFrame:
        """List the files of the given tables, in the format returned by `list_files`."""
        return list_files(
            self.spark, [f"{self.folder}/{name}.parquet" for name in names], nested=True
        )

    def rows_in(self, name: str, files: Sequence[FileChange]) -> DataFrame:
        """Read only the given `files` of a table."""
        # Partition discovery needs the table's folder as its base path.
        file_system, table_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/{name}.parquet"
        )
        options = (
            {"basePath": table_path.toString()}
            if file_system.isDirectory(table_path)
            else {}
        )
        return self.spark.read.options(**options).parquet(
            *(literal_path(file.path) for file in files)
        )

    def log_in(self, track: Track, files: Sequence[FileChange]) -> DataFrame:
        """Read a log's typed rows from `files`, skipping deleted files and adding the source path as `file`."""
        log_files = [
            file for file in files if file.path and is_table_file(track.log_name, file)
        ]
        if not log_files:
            column_types = track.log_types | {
                "recibido": "timestamp_ntz",
                "file": "string",
            }
            return literal_table(self.spark, [], build_schema_ddl(column_types))
        return validate_and_cast_log(
            self.rows_in(track.log_name, log_files).selectExpr(
                "*", "_metadata.file_path AS file"
            ),
            track,
        )

    def logs_in(self, files: Sequence[FileChange]) -> Logs:
        """Read both logs from `files` using `log_in`."""
        return Logs(
            *run_in_parallel(
                self.spark, lambda track: self.log_in(track, files), TRACKS
            )
        )

    def survey_submissions(self) -> DataFrame:
        """Read the initial and final survey responses, not yet merged into the roster's flags."""
        return self.table("encuestas")

    def forms(self) -> DataFrame:
        """Read the sign-up, correction and withdrawal forms, not yet applied to the roster."""
        return self.table("inscripciones")

    def uploaded_lines(self) -> DataFrame:
        """Read the CSV files uploaded by teaching sites, one row per line."""
        return self.table("lineas_csv")

    def scenario_logs(self) -> Logs:
        """Read the sparse logs of all scenarios, labelled in `escenario`."""
        return self._pair("_escenario")

    def stage_logs(self) -> Logs:
        """Read the dense legacy logs of all progress stages, labelled in `escenario` and with string timestamps."""
        return self._pair("_momento")

    def has_stage_logs(self) -> bool:
        """Return whether the folder contains the legacy logs, which newer courses do not have."""
        return all(
            exists(self.spark, f"{self.folder}/{log_name}_momento.parquet")
            for log_name in LOGS
        )

    def sparse_pairs(self, labels: Iterable[str]) -> LabelledLogs:
        """Return the sparse logs for each of the `labels` that has both logs."""
        return split_by_label(self.scenario_logs(), labels)

    def dense_pairs(self, labels: Iterable[str]) -> LabelledLogs:
        """Return the dense logs for each of the `labels` that has both logs; unparseable timestamps become null."""
        return split_by_label(self.stage_logs().typed(legacy=True), labels)

    def log_streams(self, bytes_per_batch: int = BYTES_PER_MICRO_BATCH) -> Logs:
        """Open the course logs as streams that process each file once."""

        def read_stream(log_df: DataFrame, track: Track) -> DataFrame:
            reader = self.spark.readStream.schema(log_df.schema).option(
                "maxBytesPerTrigger", bytes_per_batch
            )
            # A file stream needs a folder or a glob pattern; using a glob also supports single-file tables.
            return reader.parquet(
                f"{literal_path(self.folder)}/{{{track.log_name}}}.parquet"
            )

        return self.logs().map(read_stream)

    def _pair(self, suffix: str) -> Logs:
        return Logs(*self.tables(*(track.log_name + suffix for track in TRACKS)))


@dataclass(frozen=True)
class CourseFiles:
    """A folder with `estudiantes.csv`, and `sesiones_<label>.csv` and `trabajos_<label>.csv` per label.

    Any of these may instead be a folder of part files, named with or without `.csv`.
    """

    spark: SparkSession
    folder: str

    def roster(self) -> DataFrame:
        """Read the roster: one row per student, with a unique `id`."""
        return read_roster_csv(
            self.spark, self._find(ROSTER) or f"{self.folder}/{ROSTER}.csv"
        )

    def sparse_pairs(self, labels: Iterable[str]) -> LabelledLogs:
        """Return the sparse logs for each of the `labels` that has both files."""
        return self._pairs(labels, legacy=False)

    def dense_pairs(self, labels: Iterable[str]) -> LabelledLogs:
        """Return the dense logs for each of the `labels` that has both files; unparseable timestamps become null."""
        return self._pairs(labels, legacy=True)

    def _pairs(self, labels: Iterable[str], legacy: bool) -> LabelledLogs:
        paths = {
            label: [
                self._find(f"{track.log_name}_{encode_folder_name(label)}")
                for track in TRACKS
            ]
            for label in labels
        }
        complete_labels = [
            label for label, log_paths in paths.items() if all(log_paths)
        ]

        def read_labelled_logs(label: str) -> Logs:
            logs = read_logs_csv(self.spark, *paths[label], legacy)
            return Logs(
                *(with_exprs(log_df, {"escenario": literal(label)}) for log_df in logs)
            )

        return LabelledLogs(complete_labels, map(read_labelled_logs, complete_labels))

    def _find(self, name: str) -> str | None:
        candidates = (f"{self.folder}/{name}.csv", f"{self.folder}/{name}")
        return next((path for path in candidates if exists(self.spark, path)), None)


CourseData = CourseTables | CourseFiles


def load_roster_during_search(
    course: CourseData, search: Callable[[], Result]
) -> tuple[DataFrame, Result]:
    """Load the roster in parallel with a log search, and return the roster and the search result."""
    return tuple(run_in_parallel(course.spark, operator.call, (course.roster, search)))


def open_course(spark: SparkSession, folder: str) -> CourseData:
    """Open a course folder as Parquet tables if its roster is stored as Parquet, otherwise as CSV files."""
    is_parquet = exists(spark, f"{folder}/estudiantes.parquet")
    return CourseTables(spark, folder) if is_parquet else CourseFiles(spark, folder)
