"""Incrementally written Parquet tables for restartable jobs.

Each batch is written to a new folder and becomes visible only once Spark has committed it, so writes
are atomic. They are also idempotent, as a replayed batch is recognised by its ID. Files are never
overwritten or deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from datetime import timedelta
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from cohortwatch.functions.sql import exprs, is_in, quoted
from cohortwatch.functions.times import time_bucket
from cohortwatch.operators.logs import union_all
from cohortwatch.runtime import collect_at_most, literal_table
from cohortwatch.sources.buckets import (
    bucket_count,
    bucket_name_expr,
    find_buckets_for_keys,
)
from cohortwatch.sources.folders import (
    folder_size_bytes,
    list_committed_outputs,
    write_marker,
    literal_path,
    list_names,
    encode_folder_name,
    section,
)

BatchName = str | int

MAX_CHANGE_SETS = 16
# A version is compacted only once its size is at most this multiple of the total size of all later versions.
FOLD_RATIO = 4
# Role prefix of a compacted change set, followed by the number of the first version that it supersedes.
FOLDED_SINCE = "since"
CHANGE_MARKS = (
    StructField("_deleted", BooleanType()),
    StructField("_version", IntegerType()),
)

MAX_HOURS = 100 * 366 * 24
HOUR_OF_RECEIPT = (
    f"coalesce({time_bucket('recibido', timedelta(hours=1))}, -1) AS _hour"
)


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Given version sizes, oldest first, return the first index that meets the `FOLD_RATIO` limit, or else the last."""
    return next(
        (i for i, size in enumerate(sizes) if size <= FOLD_RATIO * sum(sizes[i + 1 :])),
        len(sizes) - 1,
    )


class _Version(NamedTuple):
    """A committed folder, named `<number>-<role>-<attempt>-<batch>`."""

    number: int
    role: str
    batch: str
    path: str


class _BatchFolders:
    """Base class for tables that store each committed batch in its own folder."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._known = sorted(map(self._describe, list_committed_outputs(spark, folder)))
        self._parts: dict[_Version, list[str]] = {}

    @property
    def is_new(self) -> bool:
        """Whether no batch has been committed yet."""
        return not (self._known or self._versions())

    def has_batch(self, batch_id: BatchName) -> bool:
        """Return whether a batch with this ID has been committed."""
        return bool(self._versions_of(batch_id))

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return [unquote(version.batch) for version in self._versions()]

    def _versions(self) -> list[_Version]:
        """Return all committed versions. Numbers are consecutive, so a refresh only has to check for the next one."""
        versions = self._known
        while new_folders := list_committed_outputs(
            self.spark, self.folder, f"{len(versions) + 1:08d}-*"
        ):
            versions = [*versions, *map(self._describe, new_folders)]
        self._known = versions
        return versions

    def _versions_of(self, batch_id: BatchName) -> list[_Version]:
        encoded_id = encode_folder_name(str(batch_id))
        return [version for version in self._versions() if version.batch == encoded_id]

    def _describe(self, name: str) -> _Version:
        number, role, _, encoded_id = name.split("-", 3)
        return _Version(int(number), role, encoded_id, f"{self.folder}/{name}")

    def _next_number(self) -> int:
        return len(self._versions()) + 1

    def _commit(
        self,
        batch_id: BatchName,
        role: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> None:
        name = f"{self._next_number():08d}-{role}-{uuid.uuid4().hex[:8]}-{encode_folder_name(str(batch_id))}"
        df.write.partitionBy(*partition_by).parquet(f"{self.folder}/{name}")
        if not self.has_batch(batch_id):
            raise RuntimeError(
                f"{self.folder} needs an output committer that leaves _SUCCESS markers"
            )

    def _parts_of(self, version: _Version) -> list[str]:
        if version not in self._parts:
            self._parts[version] = [
                name.removeprefix("part=")
                for name in list_names(self.spark, version.path, "part=*")
            ]
        return self._parts[version]

    def _scan(
        self,
        versions: Sequence[_Version],
        schema: StructType,
        parts: Collection | None = None,
    ) -> DataFrame:
        """Read the given versions. If `parts` is set, partitioned versions are pruned to those partitions."""
        paths = []
        selected_parts = set(map(str, parts or ()))
        for version in versions:
            if parts is None or not self._parts_of(version):
                paths.append(version.path)
            else:
                paths += [
                    f"{version.path}/part={part}"
                    for part in self._parts_of(version)
                    if part in selected_parts
                ]
        if not paths:
            return literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *map(literal_path, paths), recursiveFileLookup=True
        )

    def _columns(self) -> list[str]:
        return [quoted(name) for name in self.schema.names]


class AppendTable(_BatchFolders):
    """An append-only table."""

    def append(
        self, batch_id: BatchName, df: DataFrame, quarantine_if: str | None = None
    ) -> None:
        """Append a batch, unless it is already committed.

        Rows that match `quarantine_if`, if given, are written to a separate subfolder in the same commit.
        """
        if self.has_batch(batch_id):
            return
        if quarantine_if is None:
            self._commit(batch_id, "rows", df.selectExpr(*self._columns()))
        else:
            self._commit(
                batch_id,
                "rows",
                df.selectExpr(*self._columns(), section(quarantine_if)),
                ["section"],
            )

    def read(self, *batch_ids: BatchName) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        names = {encode_folder_name(str(batch_id)) for batch_id in batch_ids}
        return self._scan(
            [
                version
                for version in self._versions()
                if not names or version.batch in names
            ],
            self.schema,
        )


class EventTable(AppendTable):
    """An append-only table that deduplicates events, however far apart the duplicates arrive.

    Rows with the same `kind` and `evento_id` must be exact duplicates, and so share their receipt time.
    Each event is stored with its receipt hour, and each folder gets a marker with its min and max hour.
    Deduplication scans only the folders whose range includes an hour from the incoming batch.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        super().__init__(spark, folder, f"{schema}, _hour bigint")
        self._markers: dict[_Version, list[str]] = {}

    def unseen(self, incoming_df: DataFrame) -> DataFrame:
        """Return the distinct incoming events that are not yet in the table."""
        events_df = incoming_df.distinct()
        if self.is_new:
            return events_df
        hour_rows = collect_at_most(
            incoming_df.selectExpr(HOUR_OF_RECEIPT).distinct(),
            MAX_HOURS,
            "hours of receipt",
        )
        hours = sorted(hour for (hour,) in hour_rows)
        stored_df = self._scan(
            [version for version in self._versions() if self._may_hold(version, hours)],
            self.schema,
        )
        return events_df.join(
            stored_df.where(is_in("_hour", hours)), ["kind", "evento_id"], "left_anti"
        )

    def append(
        self, batch_id: BatchName, df: DataFrame, quarantine_if: str | None = None
    ) -> None:
        """Append events returned by `unseen`. They must still include `recibido` and may have added columns."""
        if self.has_batch(batch_id):
            return
        stats = Observation()
        bounds = exprs(
            "coalesce(min(_hour), 1) AS first", "coalesce(max(_hour), 0) AS last"
        )
        super().append(
            batch_id,
            df.selectExpr("*", HOUR_OF_RECEIPT).observe(stats, *bounds),
            quarantine_if,
        )
        write_marker(
            self.spark,
            f"{self._versions()[-1].path}/_hours_{stats.get['first']}_{stats.get['last']}",
        )

    def _may_hold(self, version: _Version, hours: Sequence[int]) -> bool:
        """Return whether a version's hour range includes any of the sorted `hours`.

        A version left without a marker by an interrupted run may contain any hour.
        """
        if version not in self._markers:
            self._markers[version] = list_names(self.spark, version.path, "_hours_*")
        if not self._markers[version]:
            return True
        min_hour, max_hour = map(int, self._markers[version][0].split("_")[2:])
        return bisect_left(hours, min_hour) < bisect_right(hours, max_hour)

    def read(self, *batch_ids: BatchName) -> DataFrame:
        """Read the events first seen in the given batches, or all committed events by default."""
        return super().read(*batch_ids).drop("_hour")


class KeyedTable(_BatchFolders):
    """A merge-on-read table with one row per non-null key, supporting inserts, updates and deletes.

    A batch stores only the changed rows, which reads merge into the latest full snapshot. Once `MAX_CHANGE_SETS`
    have accumulated, the next batch compacts the most recent versions into one. Compaction skips versions that are
    much larger than their successors, so frequent small batches don't keep rewriting a large table.

    `part` may name a key column to partition by, which must hold numbers or plain names. Otherwise, a write with a
    large expected row count (`n_rows`) is hash-partitioned into `buckets` by the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        part: str | None = None,
    ):
        super().__init__(spark, folder, schema)
        self.key = list(key)
        self._part = part

    def read(
        self, matching: DataFrame | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to the key prefixes in `matching` and the partitions in `parts`."""
        if matching is not None and self._part is None:
            stored_buckets = (
                part for version in self._current() for part in self._parts_of(version)
            )
            parts = find_buckets_for_keys(matching, self.key[0], stored_buckets)
        return self._overlay(matching=matching, parts=parts)

    def replace(self, batch_id: BatchName, df: DataFrame, n_rows: int = 0) -> None:
        """Replace the table's contents with `df`, unless the batch is already committed."""
        if not self.has_batch(batch_id):
            self._store(batch_id, "full", df.selectExpr(*self._columns()), n_rows)

    def upsert(
        self,
        batch_id: BatchName,
        df: DataFrame,
        delete_if: str = "false",
        n_rows: int = 0,
    ) -> None:
        """Upsert rows by key and delete those that match `delete_if`, unless the batch is already committed."""
        self._apply(
            batch_id,
            df.selectExpr(*self._columns(), f"{delete_if} AS _deleted"),
            n_rows,
        )

    def revise(
        self, batch_id: BatchName, old: DataFrame, new: DataFrame, n_rows: int = 0
    ) -> None:
        """Replace the stored rows `old` with `new`, writing only the rows that differ."""
        if self.is_new:
            self.replace(batch_id, new, n_rows)
            return
        value_columns = [
            quoted(name) for name in self.schema.names if name not in self.key
        ]
        before_df = old.selectExpr(
            *self.key, f"struct({', '.join(value_columns)}) AS _old"
        )
        after_df = new.selectExpr(
            *self.key, f"struct({', '.join(value_columns)}) AS _new"
        )
        diff_df = before_df.join(after_df, self.key, "full").where(
            "NOT (_old <=> _new)"
        )
        self._apply(
            batch_id,
            diff_df.selectExpr(*self.key, "_new.*", "_new IS NULL AS _deleted"),
            n_rows,
        )

    def _current(self) -> list[_Version]:
        """Return the latest snapshot and the later change sets that compaction has not superseded."""
        active_versions = []
        for version in self._versions():
            if version.role != "changes":
                first_superseded = (
                    0
                    if version.role == "full"
                    else int(version.role.removeprefix(FOLDED_SINCE))
                )
                active_versions = [
                    earlier
                    for earlier in active_versions
                    if earlier.number < first_superseded
                ]
            active_versions.append(version)
        return active_versions

    def _apply(self, batch_id: BatchName, changes_df: DataFrame, n_rows: int) -> None:
        if self.has_batch(batch_id):
            return
        versioned_df = changes_df.selectExpr("*", f"{self._next_number()} AS _version")
        if self.is_new:
            self.replace(batch_id, changes_df.where("NOT _deleted"), n_rows)
        elif len(self._current()) > MAX_CHANGE_SETS:
            self._fold(batch_id, versioned_df, n_rows)
        else:
            self._store(batch_id, "changes", versioned_df, n_rows)

    def _fold(self, batch_id: BatchName, changes_df: DataFrame, n_rows: int) -> None:
        """Compact the new changes and all versions from `find_compaction_start` onwards into a single version."""
        active_versions = self._current()
        start = find_compaction_start(
            [folder_size_bytes(self.spark, version.path) for version in active_versions]
        )
        if start == 0:
            self.replace(
                batch_id, self._overlay(changes_df), self.read().count() + n_rows
            )
        else:
            stored_df = self._changes_in(active_versions[start:])
            role = f"{FOLDED_SINCE}{active_versions[start].number}"
            self._store(
                batch_id,
                role,
                self._newest(union_all([stored_df, changes_df])),
                stored_df.count() + n_rows,
            )

    def _store(
        self, batch_id: BatchName, role: str, df: DataFrame, n_rows: int
    ) -> None:
        n_buckets = bucket_count(self.spark, n_rows)
        if self._part is None and n_buckets == 1:
            self._commit(batch_id, role, df)
        else:
            part_expr = self._part or bucket_name_expr(self.key[0], n_buckets)
            self._commit(
                batch_id,
                role,
                df.selectExpr("*", f"{part_expr} AS part").hint("rebalance", "part"),
                ["part"],
            )

    def _overlay(
        self,
        *pending_changes: DataFrame,
        matching: DataFrame | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Merge the stored change sets and any `pending_changes` into the latest snapshot.

        The snapshot is never sorted in full: only its `matching` rows are ranked together with the changes.
        """
        active_versions = self._current()
        df = self._scan(active_versions[:1], self.schema, parts)
        change_sets = list(pending_changes)
        if active_versions[1:]:
            change_sets.append(self._changes_in(active_versions[1:], parts))
        if matching is not None:
            history_df = union_all(
                [df.selectExpr("*", "false AS _deleted", "0 AS _version"), *change_sets]
            )
            history_df = history_df.join(matching, matching.columns, "left_semi")
            df = (
                self._newest(history_df).where("NOT _deleted")
                if change_sets
                else history_df
            )
        elif change_sets:
            changes_df = union_all(change_sets)
            df = union_all(
                [
                    df.join(changes_df, self.key, "left_anti"),
                    self._newest(changes_df).where("NOT _deleted"),
                ]
            )
        return df.selectExpr(*self._columns())

    def _changes_in(
        self, versions: Sequence[_Version], parts: Collection[int] | None = None
    ) -> DataFrame:
        return self._scan(versions, StructType([*self.schema, *CHANGE_MARKS]), parts)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key, which may be a deletion."""
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _version DESC)"
        return (
            changes_df.selectExpr("*", f"{rank_expr} AS _age")
            .where("_age = 1")
            .drop("_age")
        )
