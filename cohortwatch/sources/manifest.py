"""A persistent manifest of the input files a job has processed, used for change detection.

Files are tracked by name and stamp (size and modification time), so changes are detected without opening any
file. A run first writes its output for the changed files under its own run ID, then records those files in the
manifest. That update is the only commit point: output from a run interrupted before it is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.functions.sql import is_in
from cohortwatch.operators.skew import lookup_join
from cohortwatch.runtime import collect_at_most, literal_table
from cohortwatch.sources.folders import literal_path
from cohortwatch.sources.stores import KeyedTable

# Spark already holds a scan's file listing on the driver, so the driver can hold as many files as one scan can.
MAX_CHANGED_FILES = 5_000_000
MAX_PUSHED_NAMES = 1000


class ManifestEntry(NamedTuple):
    """A processed file, with the `run` whose output contains its rows and an optional `digest` of those rows."""

    name: str
    stamp: str | None = None
    digest: str | None = None
    run: str | None = None


class FileChange(NamedTuple):
    """An added, modified or deleted file. `before` is None if it was added, and `stamp` is None if it was deleted."""

    name: str
    stamp: str | None
    path: str | None
    before: ManifestEntry | None

    def consumed_by(self, run_id: str, digest: str | None = None) -> ManifestEntry:
        """Return the manifest entry that marks this change as processed by the given run."""
        return ManifestEntry(self.name, self.stamp, digest, run_id)


def list_files(
    spark: SparkSession, paths: Sequence[str], pattern: str = "*", nested: bool = False
) -> DataFrame:
    """Return the `name`, `stamp` and `path` of each matching non-empty file. `name` is `_metadata.file_path`."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=nested
    )
    return reader.load([literal_path(path) for path in paths]).selectExpr(
        "_metadata.file_path AS name",
        "concat(length, ' bytes at ', unix_micros(modificationTime)) AS stamp",
        "path",
    )


def filter_by_files(df: DataFrame, column: str, names: Collection[str]) -> DataFrame:
    """Filter rows by file name, using predicate pushdown for a short list and a semi join for a long one."""
    if len(names) <= MAX_PUSHED_NAMES:
        return df.where(is_in(column, sorted(names)))
    return lookup_join(
        df,
        literal_table(df.sparkSession, zip(names), f"{column} string"),
        [column],
        "left_semi",
    )


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid.uuid4().hex[:16]


class FileManifest:
    """A table with one `ManifestEntry` per input file reflected in a job's stored output."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark,
            folder,
            ", ".join(f"{name} string" for name in ManifestEntry._fields),
            key=["name"],
        )

    def read(self) -> DataFrame:
        """Return the current manifest entries."""
        return self._table.read()

    def runs(self) -> list[str]:
        """Return the committed run IDs, oldest first."""
        return self._table.batches()

    def changes(
        self,
        listing_df: DataFrame,
        doubt_all: bool = False,
        doubt_runs: Sequence[str] = (),
    ) -> list[FileChange]:
        """Diff a complete listing against the manifest. `doubt_all` and `doubt_runs` force files to count as changed."""
        if self._table.is_new:
            diff_df = listing_df.selectExpr("*", "NULL AS before")
        else:
            diff_df = listing_df.join(
                self.read().selectExpr("name", "struct(*) AS before"), "name", "full"
            )
            force_condition = doubt_all or is_in("before.run", doubt_runs)
            diff_df = diff_df.where(f"{force_condition} OR NOT stamp <=> before.stamp")
        changed_rows = collect_at_most(
            diff_df.select(*FileChange._fields), MAX_CHANGED_FILES, "changed files"
        )
        return [
            FileChange(*row[:-1], row.before and ManifestEntry(*row.before))
            for row in changed_rows
        ]

    def commit(self, run_id: str, entries: Iterable[ManifestEntry]) -> None:
        """Atomically upsert a run's entries. An entry without a stamp deletes its file from the manifest."""
        entries_df = literal_table(self._table.spark, entries, self._table.schema)
        self._table.upsert(run_id, entries_df.coalesce(1), delete_if="stamp IS NULL")
