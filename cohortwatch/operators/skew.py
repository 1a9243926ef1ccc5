"""Skew-resistant joins and counts for tables with hot keys.

Most jobs aggregate before joining and do not need these helpers. They are for jobs that keep every row,
for example of a log in which a shared classroom account produces a third of the events.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from cohortwatch.functions.sql import exprs, is_in, quoted
from cohortwatch.runtime import materialize_with_metrics

# Spark session settings as (key, default) pairs.
BROADCAST_BYTES = ("spark.cohortwatch.broadcastBytes", 32 * 1024 * 1024)
HOT_KEY_ROWS = ("spark.cohortwatch.heavyKeyRows", 100_000)

MAX_HOT_KEYS = 1000
COUNTERS_PER_KEY = 5
SKETCH_MERGE_PARTITIONS = 512
ROWS_PER_FILE = 100_000


def _get_int_conf(spark: SparkSession, setting: tuple[str, int]) -> int:
    key, default = setting
    return int(spark.conf.get(key, str(default)))


def approx_frequent_values(df: DataFrame, column: str, top: int) -> DataFrame:
    """Return a column's `top` most frequent non-null values, with their estimated `n_rows` and the `total_rows`.

    Each task builds a fixed-size Misra-Gries sketch, and the sketches are merged in two stages, so neither
    memory use nor task size grows with cardinality. Counts are never underestimated, and are
    overestimated by less than `total_rows / top`.
    """
    n_counters = COUNTERS_PER_KEY * top
    return (
        df.where(f"{column} IS NOT NULL")
        .selectExpr(
            column, f"pmod(spark_partition_id(), {SKETCH_MERGE_PARTITIONS}) AS merger"
        )
        .groupBy("merger")
        .agg(
            *exprs(
                f"approx_top_k_accumulate({column}, {n_counters}) AS sketch",
                "count(*) AS total_rows",
            )
        )
        # Without a grouping key, Spark's combiner fails on a task that has no sketches.
        .groupBy(lit("all"))
        .agg(
            *exprs(
                f"approx_top_k_combine(sketch, {n_counters}) AS sketch",
                "sum(total_rows) AS total_rows",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top})) AS ({column}, n_rows)",
            "total_rows",
        )
    )


def find_hot_keys(df: DataFrame, column: str) -> list:
    """Return the column values that have too many rows for a single task.

    The list only affects partitioning, never results. Any other key is below the row threshold
    or accounts for at most about 0.1% of the table.
    """
    min_rows = _get_int_conf(df.sparkSession, HOT_KEY_ROWS)
    hot_keys_df = approx_frequent_values(df, column, MAX_HOT_KEYS).where(
        f"n_rows >= greatest({min_rows}, total_rows / {MAX_HOT_KEYS})"
    )
    return [row[column] for row in hot_keys_df.collect()]


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, hot_keys: Sequence
) -> DataFrame:
    """Join `df` to a lookup table, salting `hot_keys` and nulls in the first join key to spread them across tasks.

    Only lookup rows for hot keys are replicated. The salt is derived from the input partition ID, so it
    also distributes exact duplicates and is stable across task retries. The join must not preserve
    unmatched lookup rows, so `how` must be inner, left, left_semi or left_anti.
    """
    join_key = on[0]
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot_key = is_in(join_key, hot_keys)
    salted_df = df.selectExpr(
        "*",
        f"IF({join_key} IS NULL OR {is_hot_key}, spark_partition_id() % {n_salts}, 0) AS _salt",
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, IF({is_hot_key}, {n_salts - 1}, 0))) AS _salt"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _total_bytes_expr(df: DataFrame) -> str:
    """Build a SQL aggregate estimating in-memory size. Nested values count as four times their size as a string."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif data_type.startswith(("array", "map", "struct")):
            size_exprs.append(
                f"4L * coalesce(octet_length(CAST({quoted(name)} AS STRING)), 0)"
            )
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether its estimated size is within the broadcast threshold."""
    ((size_bytes,),) = df.selectExpr(_total_bytes_expr(df)).collect()
    return size_bytes <= _get_int_conf(df.sparkSession, BROADCAST_BYTES)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    small: bool | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table, using a broadcast join if it fits and a salted join otherwise.

    Args:
        df: The large side of the join, which may be skewed on the first join key.
        lookup_df: The lookup table. Estimating its size takes an extra scan, so it should be cheap to read.
        on: The join keys.
        how: The join type. See `salted_join` for supported values.
        small: The precomputed result of `fits_broadcast(lookup_df)`, if available.
        origin: A DataFrame upstream of `df` that is cheaper to scan for hot keys, if any.
    """
    if small is None:
        small = fits_broadcast(lookup_df)
    if small:
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(
        df, lookup_df, on, how, find_hot_keys(df if origin is None else origin, on[0])
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table whose size is measured on write, so joins need no extra scan."""

    rows: DataFrame
    count: int
    small: bool

    @classmethod
    def of(
        cls, df: DataFrame, label: str, expected_rows: int | None = None
    ) -> LookupTable:
        """Materialize `df` in the shared folder. Pass `expected_rows` to coalesce the output and avoid small files."""
        if expected_rows is not None:
            df = df.coalesce(expected_rows // ROWS_PER_FILE + 1)
        materialized_df, metrics = materialize_with_metrics(
            df, label, rows_written="count(*)", bytes_written=_total_bytes_expr(df)
        )
        return cls(
            materialized_df,
            metrics["rows_written"],
            metrics["bytes_written"] <= _get_int_conf(df.sparkSession, BROADCAST_BYTES),
        )

    def onto(self, df: DataFrame, join_key: str, how: str = "left") -> DataFrame:
        """Join `df`, which may be skewed on `join_key`, to this table using `lookup_join`."""
        return lookup_join(df, self.rows, [join_key], how, small=self.small)

    def select(self, *columns: str) -> LookupTable:
        """Select a subset of the columns, optionally with aliases."""
        return LookupTable(self.rows.selectExpr(*columns), self.count, self.small)
