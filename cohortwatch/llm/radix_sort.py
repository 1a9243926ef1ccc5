"""Global ranking with a distributed least-significant-digit (LSD) radix sort.

Every row has a position. Each pass is a stable counting sort on one digit of the key: rows are split into blocks
by position, digits are counted per block, and prefix sums over (digit, block) give each group's output offset.
No step samples the keys or groups more than one block of rows, however skewed the digits are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortwatch.functions.sql import exprs, quoted
from cohortwatch.llm.corpus import get_shuffle_partitions, workspace
from cohortwatch.runtime import materialize_with_metrics

SIGN_BIT = "shiftleft(1L, 63)"
MAX_DIGIT_BITS = 16


@dataclass(frozen=True)
class RadixSortConfig:
    """Performance settings for the radix sort. Neither affects the resulting ranks.

    Attributes:
        digit_bits: Maximum number of bits sorted per pass. Each pass broadcasts one offset per digit value.
        block_rows: Maximum number of rows per block; reduced if needed so that every task gets a block.
    """

    digit_bits: int = 14
    block_rows: int = 1 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.digit_bits <= MAX_DIGIT_BITS or self.block_rows < 1:
            raise ValueError(
                f"A digit has 1 to {MAX_DIGIT_BITS} bits, and a block at least one row"
            )


def add_radix_ranks(
    df: DataFrame,
    keys: Sequence[str],
    rank_col: str = "rank",
    config: RadixSortConfig = RadixSortConfig(),
) -> DataFrame:
    """Add a 1-based rank column in ascending order of `keys`, which are integer SQL expressions.

    Use `~key` for descending order. Nulls sort last, and the sort is stable: ties keep their input order.
    """
    key_columns = [f"key_{i}" for i in range(len(keys))]
    keyed_df = df.selectExpr(
        "struct(*) AS row",
        *(
            f"CAST({key} AS BIGINT) AS {column}"
            for key, column in zip(keys, key_columns)
        ),
        "monotonically_increasing_id() AS position",
    )
    stat_templates = {
        "lowest": "min({})",
        "highest": "max({})",
        "nulls": "count_if({} IS NULL)",
    }
    metric_exprs = {
        f"{column}_{stat}": template.format(column)
        for column in key_columns
        for stat, template in stat_templates.items()
    }
    with workspace(df.sparkSession) as persist_result:
        # Materialize the positions before they are read, so that retried tasks see the same values.
        materialized_df, metrics = materialize_with_metrics(
            keyed_df, "unsorted", n_rows="count(*)", **metric_exprs
        )
        block_rows = min(
            config.block_rows,
            metrics["n_rows"] // get_shuffle_partitions(df.sparkSession) + 1,
        )
        digit_exprs = [
            expr
            for column in reversed(key_columns)
            for expr in _digit_exprs(
                column,
                *(metrics[f"{column}_{stat}"] or 0 for stat in stat_templates),
                config.digit_bits,
            )
        ]
        passes = _compute_digit_offsets(materialized_df, digit_exprs or ["0L"])
        ranked_df = _run_sort_passes(materialized_df, passes, block_rows).selectExpr(
            "row.*", f"position + 1 AS {quoted(rank_col)}"
        )
        return persist_result(ranked_df, "ranks")


def _digit_exprs(
    key: str, min_value: int, max_value: int, n_nulls: int, digit_bits: int
) -> Iterator[str]:
    """Yield a SQL expression for each digit needed to cover the key's range, least significant first."""
    n_bits = (max_value - min_value).bit_length()
    unsigned_key = (
        f"coalesce({key} ^ {SIGN_BIT}, 0)"
        if n_bits == 64
        else f"coalesce({key} - ({min_value}L), 0)"
    )
    if n_bits:
        width = math.ceil(n_bits / math.ceil(n_bits / digit_bits))
        yield from (
            f"shiftrightunsigned({unsigned_key}, {shift}) & {2**width - 1}"
            for shift in range(0, n_bits, width)
        )
    if n_nulls:
        yield f"CAST({key} IS NULL AS BIGINT)"


def _compute_digit_offsets(
    df: DataFrame, digit_exprs: Sequence[str]
) -> list[tuple[str, DataFrame]]:
    """Pair each digit expression with its values' `start` offsets. These are order-independent, so one scan suffices."""
    digits_df = df.selectExpr(
        f"posexplode(array({', '.join(digit_exprs)})) AS (step, digit)"
    )
    histograms = digits_df.groupBy("step", "digit").count().toArrow().sort_by("digit")

    def build_start_offsets(pass_index: int) -> DataFrame:
        histogram = histograms.filter(pc.field("step") == pass_index)
        counts = histogram["count"].to_numpy()
        return df.sparkSession.createDataFrame(
            pa.table({"digit": histogram["digit"], "start": np.cumsum(counts) - counts})
        )

    return [
        (expr, build_start_offsets(pass_index))
        for pass_index, expr in enumerate(digit_exprs)
    ]


def _run_sort_passes(
    df: DataFrame, passes: Sequence[tuple[str, DataFrame]], block_rows: int
) -> DataFrame:
    """Apply all sort passes. Each intermediate table is released once the next one is materialized."""
    *earlier_passes, (digit_expr, start_offsets_df) = passes
    if earlier_passes:
        with workspace(df.sparkSession) as persist_result:
            df = persist_result(
                _run_sort_passes(df, earlier_passes, block_rows), "radix-pass"
            )
    bucketed_df = df.selectExpr(
        "*", f"{digit_expr} AS digit", f"position DIV {block_rows} AS block"
    )
    block_offsets_df = (
        bucketed_df.groupBy("digit", "block")
        .agg(*exprs("count(*) AS n"))
        .join(broadcast(start_offsets_df), "digit")
        .selectExpr(
            "digit",
            "block",
            "start + sum(n) OVER (PARTITION BY digit ORDER BY block) - n AS offset",
        )
    )
    new_position_expr = (
        "offset + row_number() OVER (PARTITION BY digit, block ORDER BY position) - 1"
    )
    joined_df = bucketed_df.join(block_offsets_df.hint("merge"), ["digit", "block"])
    return joined_df.selectExpr(
        "* EXCEPT (digit, block, offset, position)", f"{new_position_expr} AS position"
    )
