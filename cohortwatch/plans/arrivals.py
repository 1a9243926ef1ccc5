"""Incremental log ingestion, with one batch per calendar month of `recibido`.

A manifest identifies new or rewritten log files, and only those are read. Months are never finalized: a duplicate
event can arrive at any time and keeps its original received timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cohortwatch.course import SESSIONS
from cohortwatch.functions.sql import exprs, is_in
from cohortwatch.operators.logs import Logs, union_all
from cohortwatch.operators.skew import LookupTable
from cohortwatch.runtime import (
    collect_at_most,
    run_in_parallel,
    materialize,
    materialize_with_metrics,
    temporary_steps,
)
from cohortwatch.sources.folders import literal_path, list_names
from cohortwatch.sources.manifest import (
    ManifestEntry,
    FileChange,
    FileManifest,
    new_run_id,
    filter_by_files,
)
from cohortwatch.sources.tables import LOGS, ROSTER, CourseTables, is_table_file

MAX_MONTHS = 12 * 10_000
MONTH_EXPR = (
    "coalesce(left(CAST(CAST(recibido AS DATE) AS STRING), 7), 'undated') AS month"
)
RESTATED = "restated"
ROW_HASH_EXPR = "xxhash64(kind, evento_id, estudiante_id, 0, item_num, tipo_asistencia, 0, entregado, timestamp) AS mark"
ROW_HASH_SCHEMA = "file string, estudiante_id bigint, mark bigint"


def monthly_batches(logs: Logs) -> dict[str, Logs]:
    """Split the logs into monthly batches in one pass, oldest first, each named by its month and content fingerprint."""
    partitioned_df = materialize(
        logs.typed().stacked().selectExpr("*", MONTH_EXPR), "arrivals", ["month"]
    )
    fingerprints = partitioned_df.groupBy("month").agg(
        *exprs("concat_ws('_', count(*), hex(sum(hash(kind, evento_id))))")
    )
    months = sorted(collect_at_most(fingerprints, MAX_MONTHS, "months of arrival"))
    return {
        f"{month}_{fingerprint}": Logs.unstacked(
            partitioned_df.where(f"month = '{month}'")
        )
        for month, fingerprint in months
    }


class AggregateBatch(NamedTuple):
    """Aggregates for a subset of students, covering their new rows, or their full history if `complete` is true."""

    name: str
    tallies: DataFrame
    n_students: int
    complete: bool = False


class BatchJournal:
    """A write-ahead log of aggregate batches that together reflect the current logs, including duplicate rows.

    Each batch is recorded before it is applied, so a restarted job replays the same batch even if the logs have
    grown. Source rows are stored only as hashes. These are read when a file is rewritten or deleted, so logs can be
    appended to in place, compacted or moved without double counting.

    A minimum cannot be retracted, so when rows are deleted from the logs, the affected students' aggregates are
    recomputed from every file containing their rows. This is the only case in which the journal rereads a file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._manifest = FileManifest(spark, f"{folder}/files")

    def changes(
        self, tables: CourseTables, doubt_all: bool = False
    ) -> list[FileChange]:
        """Return the log and roster files that changed since they were recorded, or all files if `doubt_all` is true."""
        return self._manifest.changes(tables.files(ROSTER, *LOGS), doubt_all)

    def record(
        self,
        changes: Sequence[FileChange],
        tables: CourseTables,
        aggregate: Callable[[Logs], DataFrame],
    ) -> None:
        """Record batches for the changed files. `aggregate` must group by student and `month`, weighting rows by `copies`."""
        if not changes:
            return
        run_id = new_run_id()
        has_modified_logs = any(map(_is_recorded_log, changes))
        hashed_df = (
            tables.logs_in(changes)
            .stacked(f"concat('{run_id}', file) AS file")
            .selectExpr("*", ROW_HASH_EXPR)
        )
        with temporary_steps():
            incoming_df = (
                self._net_of(changes, hashed_df, tables)
                if has_modified_logs
                else hashed_df.selectExpr("*", "1 AS copies", MONTH_EXPR)
            )
            writers = {
                "marks": hashed_df.select("file", "estudiante_id", "mark").write,
                "tallies": aggregate(
                    Logs.unstacked(incoming_df, "copies", "month")
                ).write.partitionBy("month"),
            }
            run_in_parallel(
                self._spark,
                lambda name: writers[name].parquet(f"{self._folder}/{name}/{run_id}"),
                writers,
            )
        self._manifest.commit(
            run_id, [change.consumed_by(run_id) for change in changes]
        )

    def after(
        self, is_applied: Callable[[str], bool], schema: StructType
    ) -> list[AggregateBatch]:
        """Return the pending batches after the last applied one, in order. Earlier batches are not read."""
        pending = []
        schema_with_month = StructType([*schema, StructField("month", StringType())])
        for run_id in reversed(self._manifest.runs()):
            folder = f"{self._folder}/tallies/{run_id}"
            months = [
                name.removeprefix("month=")
                for name in list_names(self._spark, folder, "month=*")
            ]
            pending_months = [
                month for month in months if not is_applied(f"{month}_{run_id}")
            ]
            if pending_months:
                aggregate_df = self._spark.read.schema(schema_with_month).parquet(
                    literal_path(folder)
                )
                student_counts = (
                    aggregate_df.where(is_in("month", pending_months))
                    .groupBy("month")
                    .count()
                    .collect()
                )
                pending[:0] = [
                    AggregateBatch(
                        f"{month}_{run_id}",
                        aggregate_df.where(f"month = '{month}'").drop("month"),
                        n_students,
                        month == RESTATED,
                    )
                    for month, n_students in sorted(student_counts)
                ]
            if pending_months != months:
                break
        return pending

    def _marks(self, entries: Sequence[ManifestEntry]) -> DataFrame:
        """Read the row hashes recorded for the given manifest entries."""
        folders = {
            literal_path(f"{self._folder}/marks/{entry.run}") for entry in entries
        }
        # Prefix file names with the run ID, since another of these runs may hold an older version of the same file.
        file_keys = [entry.run + entry.name for entry in entries]
        return filter_by_files(
            self._spark.read.schema(ROW_HASH_SCHEMA).parquet(*folders),
            "file",
            file_keys,
        )

    def _files_holding(
        self, students: LookupTable, changes: Sequence[FileChange], tables: CourseTables
    ) -> list[FileChange]:
        """Return the recorded files, excluding `changes`, that contain rows for any of `students`.

        Files that arrived after the run started are excluded, because the next run will process them.
        """
        changed_names = {change.name for change in changes}
        recorded_files = filter(_is_recorded_log, self.changes(tables, doubt_all=True))
        other_files = {
            file.before.run + file.name: file
            for file in recorded_files
            if file.name not in changed_names
        }
        if not other_files:
            return []
        row_hashes = students.onto(
            self._marks([file.before for file in other_files.values()]),
            "estudiante_id",
            "left_semi",
        )
        matching_files = [
            other_files[key]
            for (key,) in collect_at_most(
                row_hashes.select("file").distinct(), len(other_files), "files"
            )
        ]
        if modified_names := [
            file.name for file in matching_files if file.stamp != file.before.stamp
        ]:
            raise RuntimeError(
                f"{modified_names[0]} changed during the run. Nothing was recorded; run the job again"
            )
        return matching_files

    def _net_of(
        self, changes: Sequence[FileChange], hashed_df: DataFrame, tables: CourseTables
    ) -> DataFrame:
        """Return the rows added since the files were last recorded, plus the full history of students with deleted rows."""
        row_hashes = self._marks(
            [change.before for change in filter(_is_recorded_log, changes)]
        )
        previous_counts = row_hashes.groupBy("mark").agg(
            *exprs("min(estudiante_id) AS owner", "count(*) AS n_before")
        )
        current_counts = hashed_df.groupBy(*hashed_df.drop("file").columns).agg(
            *exprs("count(*) AS n_now")
        )
        diff_df = current_counts.join(previous_counts, "mark", "full").selectExpr(
            "*", "coalesce(n_now, 0) - coalesce(n_before, 0) AS copies"
        )
        diff_df, metrics = materialize_with_metrics(
            diff_df.where("copies <> 0"),
            "net-rows",
            lost="count_if(copies < 0 AND owner IS NOT NULL)",
        )
        added_df = diff_df.where("copies > 0").selectExpr("*", MONTH_EXPR)
        if not metrics["lost"]:
            return added_df

        affected_students = LookupTable.of(
            diff_df.where("copies < 0").selectExpr("owner AS estudiante_id").distinct(),
            "restated-students",
        )
        affected_logs = tables.logs_in(
            [*changes, *self._files_holding(affected_students, changes, tables)]
        )
        history_df = affected_students.onto(
            affected_logs.stacked(), "estudiante_id", "left_semi"
        )
        # A placeholder row with no values or `copies` gives an empty aggregate to students with no remaining rows.
        placeholder_df = affected_students.rows.selectExpr(
            "*", f"'{SESSIONS.kind}' AS kind"
        )
        restated_df = union_all(
            [history_df.selectExpr("*", "1 AS copies"), placeholder_df]
        ).selectExpr("*", f"'{RESTATED}' AS month")
        return union_all(
            [
                affected_students.onto(added_df, "estudiante_id", "left_anti"),
                restated_df,
            ]
        )


def _is_recorded_log(file: FileChange) -> bool:
    return file.before is not None and not is_table_file(ROSTER, file)
