"""Shared Spark helpers for corpus operators: tokenization, row keys, labels and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.functions.sql import exprs, literal
from cohortwatch.runtime import (
    SHUFFLE_CLEANUP_CONF,
    materialize,
    session_settings,
    temporary_steps,
)

WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
TEXT_EXPR = "coalesce(CAST(text AS STRING), '')"
DOC_ID_EXPR = "CAST(doc_id AS BIGINT)"

# IDs may be null or duplicated, so results are joined back to their rows on a content hash.
TEXT_KEY = f"xxhash64({TEXT_EXPR})"
ROW_KEY = f"xxhash64({DOC_ID_EXPR}, {TEXT_KEY})"


def texts(docs_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_id`, a non-null `text`, and any `extra_exprs` over the input columns."""
    return docs_df.selectExpr(
        f"{DOC_ID_EXPR} AS doc_id", f"{TEXT_EXPR} AS text", *extra_exprs
    )


def wrap_rows_in_struct(docs_df: DataFrame, key_expr: str) -> DataFrame:
    """Wrap each row in a `row` struct with a `key` column, avoiding column name collisions in joins."""
    return docs_df.selectExpr("struct(*) AS row", f"{key_expr} AS key")


def verdicts(labels_df: DataFrame) -> DataFrame:
    """Flag each labelled `doc_id` as `good` if at least half of its non-null `quality` labels are 1."""
    valid_df = labels_df.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    return valid_df.groupBy("doc_id").agg(
        *exprs("avg(CAST(quality AS INT)) >= 0.5 AS good")
    )


def let(body: str, **bindings: str) -> str:
    """Wrap the SQL expression `body` in named bindings, applied in order and computed once per evaluation.

    Spark would otherwise recompute an expression inside a lambda for every array element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Clean up shuffle files after each step and drop intermediate tables on exit.

    Yields a function that materializes a result and retains it after the context exits.
    """
    with session_settings(spark, SHUFFLE_CLEANUP_CONF), temporary_steps() as retain:
        yield lambda result_df, purpose: retain(materialize(result_df, purpose))
