"""Bucketed copies of input tables, which let jobs group and join by student without a shuffle.

Each run writes its output for the new files as one segment and commits by recording those files in a manifest.
All segments share a bucket count and are read as one bucketed table. Spark stores bucketing metadata only in its
catalog, so a directory is temporarily registered as an external table while it is written or opened.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.functions.sql import literal, quoted
from cohortwatch.operators.logs import union_all
from cohortwatch.runtime import literal_table
from cohortwatch.sources.folders import (
    folder_size_bytes,
    qualify_path,
    literal_path,
    read_text_file,
    write_text_file,
)
from cohortwatch.sources.manifest import FileChange, FileManifest, new_run_id
from cohortwatch.sources.stores import find_compaction_start

MAX_SEGMENTS = 16
LAYOUT = "_layout"
# Spark reopens a table after writing it and would otherwise treat its path as a glob pattern.
LITERAL_PATH = {"__globPaths__": "false"}


class BucketLayout(NamedTuple):
    """The layout of a copy after a run: its `segments`, oldest first, and their shared bucket count and schema."""

    segments: Sequence[str] = ()
    n_buckets: int = 0
    schema: str = ""


class ColocatedCopy:
    """Data derived from one table's files, bucketed by `key`. Copies with equal bucket counts join without a shuffle.

    Storage is append-only, and an interrupted run leaves the copy unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str):
        # The catalog would resolve a relative path against the warehouse directory.
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._key = key
        self._files = FileManifest(spark, f"{folder}/files")

    def layout(self) -> BucketLayout:
        """Return the layout of the last committed run, or an empty layout if there is none."""
        runs = self._files.runs()
        return (
            BucketLayout(
                **json.loads(
                    read_text_file(self._spark, f"{self._path(runs[-1])}/{LAYOUT}")
                )
            )
            if runs
            else BucketLayout()
        )

    def read(self) -> DataFrame:
        """Read all segments, using one task per bucket wherever that avoids a shuffle."""
        layout = self.layout()
        if not layout.n_buckets:
            raise FileNotFoundError(f"Nothing has been stored in {self._folder} yet")
        return self._scan(layout)

    def follow(
        self,
        listing_df: DataFrame,
        n_buckets: int,
        load: Callable[[Sequence[FileChange]], DataFrame],
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Incrementally sync the copy with a complete listing of the source table's files.

        `load` reads the given files. `combine` aggregates loaded rows and must also accept its own output. Adding
        files reads only those files. A modified or deleted file invalidates its segment, whose other files are then
        reloaded. If there are too many segments or the bucket count changes, they are compacted without a reload.
        """
        previous, changes = self.layout(), self._files.changes(listing_df)
        if not changes and n_buckets == previous.n_buckets:
            return
        stale_segments = {change.before.run for change in changes if change.before}
        valid_segments = [
            segment for segment in previous.segments if segment not in stale_segments
        ]
        to_keep = valid_segments[
            : self._n_to_keep(valid_segments) if n_buckets == previous.n_buckets else 0
        ]
        to_compact = valid_segments[len(to_keep) :]
        if stale_segments or to_compact:
            changes = self._files.changes(
                listing_df, doubt_runs=[*stale_segments, *to_compact]
            )

        to_load = [
            change
            for change in changes
            if change.path and not (change.before and change.before.run in to_compact)
        ]
        dfs = [load(to_load)] if to_load or not previous.n_buckets else []
        if to_compact or not dfs:
            dfs.append(self._scan(previous._replace(segments=to_compact)))
        run_id = new_run_id()
        segment_df = combine(union_all(dfs))
        self._write(segment_df, run_id, n_buckets)
        schema = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in segment_df.dtypes
        )
        layout = BucketLayout([*to_keep, run_id], n_buckets, schema)
        write_text_file(
            self._spark, f"{self._path(run_id)}/{LAYOUT}", json.dumps(layout._asdict())
        )
        self._files.commit(run_id, [change.consumed_by(run_id) for change in changes])

    def _n_to_keep(self, segments: Sequence[str]) -> int:
        if len(segments) < MAX_SEGMENTS:
            return len(segments)
        return find_compaction_start(
            [
                folder_size_bytes(self._spark, self._path(segment))
                for segment in segments
            ]
        )

    def _path(self, segment: str) -> str:
        return f"{self._folder}/segments/{segment}"

    def _write(self, df: DataFrame, segment: str, n_buckets: int) -> None:
        # Repartitioning and bucketing use the same hash, so each task writes a single file.
        writer = (
            df.repartition(n_buckets, self._key)
            .write.bucketBy(n_buckets, self._key)
            .sortBy(self._key)
        )
        with _temporary_table_name(self._spark) as name:
            writer.saveAsTable(
                name, "parquet", path=self._path(segment), **LITERAL_PATH
            )

    def _scan(self, layout: BucketLayout) -> DataFrame:
        if not layout.segments:
            return literal_table(self._spark, [], layout.schema)
        segments_glob = (
            literal_path(self._path("")) + "{" + ",".join(layout.segments) + "}"
        )
        with _temporary_table_name(self._spark) as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({layout.schema}) USING parquet "
                f"CLUSTERED BY ({quoted(self._key)}) INTO {layout.n_buckets} BUCKETS LOCATION {literal(segments_glob)}"
            )
            return self._spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. An external table's files are not deleted."""
    name = f"cohortwatch_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
