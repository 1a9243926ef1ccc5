"""Spark session utilities: a shared checkpoint directory, materialization and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwatch.sources.folders import literal_path, resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_ACTIONS = 8
MAX_MATRIX_ROWS = 200_000
# Without this, a cached DataFrame keeps one partition per shuffle partition regardless of its size.
ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# DataFrames in the innermost `temporary_steps` block, keyed by path if materialized or by cache ID if cached.
_active_steps: ContextVar[dict[str, DataFrame]] = ContextVar("open_steps")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as the cluster names it in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortwatch-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/cohortwatch/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and return a DataFrame that reads it back.

    The result survives executor loss and gives the optimizer accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    folder = new_temp_path(spark, f"steps/{purpose}")
    rows.write.partitionBy(*partition_by).parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(literal_path(folder))
    _active_steps.get({})[folder] = materialized_df
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, purpose: str, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return aggregate metrics observed during the write."""
    observation = Observation()
    metrics = [expr(aggregate).alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics), purpose), observation.get


def cache_scoped(rows: DataFrame) -> DataFrame:
    """Lazily cache `rows` until the enclosing `temporary_steps` block exits.

    Nothing is written to the shared directory; partitions on a lost executor are recomputed.
    """
    cache_id = uuid.uuid4().hex
    # Spark reuses a cache for any identical plan, even after its files change. The ID makes this plan unique.
    tagged_df = _active_steps.get({})[cache_id] = rows.where(
        f"'{cache_id}' IS NOT NULL"
    )
    with session_settings(rows.sparkSession, ADAPTIVE_CACHE_CONF):
        return tagged_df.persist()


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the DataFrames materialized or cached inside the block when it exits.

    Yields a function that exempts one DataFrame from cleanup and returns it. Ownership then passes to the
    enclosing block, if there is one.
    """
    parent_steps, steps = _active_steps.get({}), {}

    def keep(df: DataFrame) -> DataFrame:
        (key,) = (key for key, step_df in steps.items() if step_df is df)
        parent_steps[key] = steps.pop(key)
        return df

    token = _active_steps.set(steps)
    try:
        yield keep
    finally:
        _active_steps.reset(token)
        for key, step_df in steps.items():
            if "/" in key:
                file_system, hadoop_path = resolve_hadoop_path(
                    step_df.sparkSession, key
                )
                file_system.delete(hadoop_path, True)
            else:
                step_df.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session configuration, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list:
    """Collect a small DataFrame, such as a list of labels, raising ValueError if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more")
    return collected


def collect_count_matrix(counts_df: DataFrame) -> np.ndarray:
    """Collect integer counts into a matrix with sorted rows. The input size must be bounded by the programme."""
    collected = collect_at_most(counts_df, MAX_MATRIX_ROWS, "rows of counts")
    return np.array(sorted(collected), dtype=np.int64).reshape(
        -1, len(counts_df.columns)
    )
