"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortwatch.functions.sql import exprs
from cohortwatch.runtime import collect_at_most, literal_table

DIGIT_BITS = 16
MAX_GROUPS = 10_000


def exact_percentiles(
    df: DataFrame, group_column: str, value_column: str, percents: Sequence[int]
) -> DataFrame:
    """Return, per group and `percent`, the smallest value with at least that share of the group at or below it.

    Uses radix selection. Each pass counts the values that match the current prefix by their next
    16 bits, so no task ever ranks more than 65,536 counts per percentile.
    `df` is scanned up to five times and should be materialized. Values must be non-null bigints.
    """
    stats_df = df.groupBy(group_column).agg(
        *exprs("count(*)", f"min({value_column})", f"max({value_column})")
    )
    group_stats = collect_at_most(stats_df, MAX_GROUPS, "groups")
    bit_width = max(
        (
            max(~min_value, max_value).bit_length() + 1
            for _, _, min_value, max_value in group_stats
        ),
        default=1,
    )
    shifts = range((bit_width - 1) // DIGIT_BITS * DIGIT_BITS, -1, -DIGIT_BITS)

    schema = f"{group_column} {dict(df.dtypes)[group_column]}, percent int, position bigint, found bigint"
    initial_targets = [
        (key, percent, max((size * percent + 99) // 100, 1), 0)
        for key, size, _, _ in group_stats
        for percent in percents
    ]
    targets = literal_table(df.sparkSession, initial_targets, schema)
    for shift in shifts:
        prefix_expr = (
            "0L"
            if shift == shifts[0]
            else f"shiftright({value_column}, {shift + DIGIT_BITS})"
        )
        prefixes = df.selectExpr(
            group_column,
            f"{prefix_expr} AS found",
            f"shiftright({value_column}, {shift}) AS longer",
        )
        targets = literal_table(
            df.sparkSession,
            _refine_targets(prefixes, targets, group_column).collect(),
            schema,
        )
    return targets.selectExpr(group_column, "percent", f"found AS {value_column}")


def _refine_targets(
    prefixes: DataFrame, targets: DataFrame, group_column: str
) -> DataFrame:
    """Extend each target's prefix by one radix digit and recompute its rank among the values with that prefix."""
    counts = (
        prefixes.join(broadcast(targets), [group_column, "found"], "left_semi")
        .groupBy(group_column, "found", "longer")
        .agg(*exprs("count(*) AS n"))
        .join(broadcast(targets), [group_column, "found"])
    )
    return (
        counts.selectExpr(
            "*",
            f"sum(n) OVER (PARTITION BY {group_column}, percent ORDER BY longer) - n AS below",
        )
        .where("position > below AND position <= below + n")
        .selectExpr(
            group_column, "percent", "position - below AS position", "longer AS found"
        )
    )
