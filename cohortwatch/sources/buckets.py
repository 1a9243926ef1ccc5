"""Hash partitioning of stored tables by student, so that a small batch reads only a few buckets.

The bucket count scales with the size of each write and is always a power of two. Bucket names include that
count, e.g. `3of8`. A key's bucket at a higher count determines its bucket at every lower count, so a large
snapshot and its small deltas can use different counts, and a growing table gets more buckets at its next snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

BUCKET_ROWS = ("spark.cohortwatch.bucketRows", "250000")


def bucket_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of buckets for a write of approximately `n_rows` rows."""
    return 1 << (max(n_rows - 1, 0) // int(spark.conf.get(*BUCKET_ROWS))).bit_length()


def bucket_name_expr(column: str, n_buckets: int) -> str:
    """Return a SQL expression for a row's bucket name."""
    return f"concat({_bucket_id_expr(column, n_buckets)}, 'of{n_buckets}')"


def find_buckets_for_keys(
    keys_df: DataFrame, column: str, buckets: Iterable[str]
) -> set[str]:
    """Return the `buckets` that may contain any of the keys. Only bucket IDs are collected to the driver."""
    buckets = set(buckets)
    counts = {int(name.partition("of")[2]) for name in buckets}
    bucket_ids = (
        keys_df.selectExpr(_bucket_id_expr(column, max(counts))).distinct().collect()
        if counts
        else []
    )
    return buckets & {
        f"{bucket_id % count}of{count}"
        for (bucket_id,) in bucket_ids
        for count in counts
    }


def _bucket_id_expr(column: str, n_buckets: int) -> str:
    # Cast to string so that an ID's hash does not depend on its integer width.
    return f"pmod(xxhash64(CAST({column} AS STRING)), {n_buckets})"
