"""Overlap counts and peak concurrency per interval, computed without a self-join.

The distinct endpoints form a timeline with cumulative counts of started and ended intervals. An interval
overlaps those started by its end, minus those ended before its start, so the count takes two lookups.

Peak concurrency is a range-maximum query over the timeline, which is pre-aggregated into tiers. A bin in the lowest
tier holds the concurrency at `BIN_WIDTH` endpoints, and a bin in the next tier holds the maxima of that many bins. An
interval is covered by slices of at most two bins per tier, fetched with an equi-join. Bins are sized by endpoint
count rather than duration, so neither bursts nor very long intervals make them larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cohortwatch.functions.sql import exprs
from cohortwatch.operators.columns import cross_join_constants
from cohortwatch.operators.skew import LookupTable, lookup_join
from cohortwatch.runtime import literal_table, materialize

BIN_WIDTH = 64
MAX_TIERS = 64


def with_concurrency(
    intervals: DataFrame, start: str, end: str, bin_width: int = BIN_WIDTH
) -> DataFrame:
    """Add `n_overlapping`, the number of other intervals overlapping each one, and `peak`, its maximum concurrency.

    `start` and `end` are integer SQL expressions, and both bounds are inclusive. The peak includes the interval
    itself, and duplicate rows overlap each other. Rows with a null bound or with `end` before `start` are dropped.
    """
    with_ids = intervals.selectExpr(
        "struct(*) AS row",
        f"{start} AS start",
        f"{end} AS end",
        "monotonically_increasing_id() AS number",
    )
    indexed = valid_intervals = materialize(with_ids.where("start <= end"), "intervals")
    timeline = _build_timeline(valid_intervals)
    for bound, columns in (
        ("start", ("place AS first", "ended")),
        ("end", ("place AS last", "begun")),
    ):
        endpoints = timeline.rows.selectExpr(f"instant AS {bound}", *columns)
        indexed = lookup_join(
            indexed,
            endpoints,
            [bound],
            "inner",
            small=timeline.small,
            origin=valid_intervals,
        )

    tiers = [
        (tier, bin_width**tier)
        for tier in range(MAX_TIERS)
        if bin_width**tier <= max(timeline.count, 1)
    ]
    bins = _build_bins(
        cross_join_constants(timeline.rows, tiers, "tier int, cell_size bigint"),
        bin_width,
    )
    # `low` and `high` are the first and last cells of a tier that are fully contained in the interval.
    bin_slices = (
        cross_join_constants(
            materialize(indexed, "placed-intervals"),
            tiers,
            "tier int, cell_size bigint",
        )
        .selectExpr(
            "*",
            "(first + cell_size - 1) DIV cell_size AS low",
            "(last + 1) DIV cell_size - 1 AS high",
        )
        .where("low <= high")
        .selectExpr(
            "*",
            f"explode(array_distinct(array(low DIV {bin_width}, high DIV {bin_width}))) AS edge",
        )
        .selectExpr(
            "number",
            "row",
            "begun - ended - 1 AS n_overlapping",
            f"edge * {MAX_TIERS} + tier AS bin",
            f"CAST(greatest(low - edge * {bin_width}, 0) AS INT) AS skipped",
            f"CAST(least(high - edge * {bin_width} + 1, {bin_width}) AS INT) - skipped AS covered",
        )
    )
    return (
        bins.onto(bin_slices, "bin", "inner")
        .groupBy("number", "row", "n_overlapping")
        .agg(*exprs("max(array_max(slice(levels, skipped + 1, covered))) AS peak"))
        .select("row.*", "n_overlapping", "peak")
    )


def _build_timeline(intervals: DataFrame) -> LookupTable:
    """Index the distinct endpoints from 0 (`place`) and count the intervals `begun` by and `ended` before each."""
    endpoints = intervals.selectExpr("stack(2, start, 1, end, 0) AS (instant, opens)")
    endpoint_counts = endpoints.groupBy("instant").agg(
        *exprs("sum(opens) AS opens", "sum(1 - opens) AS closes")
    )
    partitioned = endpoint_counts.repartitionByRange("instant").selectExpr(
        "*", "spark_partition_id() AS stretch"
    )
    partitioned = materialize(partitioned, "instants")

    # Compute running sums within each range partition, offset by the totals of earlier partitions (one row each).
    partition_totals = (
        partitioned.groupBy("stretch")
        .agg(*exprs("count(*)", "sum(opens)", "sum(closes)"))
        .collect()
    )
    offsets, running_totals = [], (0, 0, 0)
    for partition_id, *counts in sorted(partition_totals):
        offsets.append((partition_id, *running_totals))
        running_totals = tuple(map(sum, zip(running_totals, counts)))
    offsets_df = literal_table(
        intervals.sparkSession,
        offsets,
        "stretch int, places bigint, opened bigint, closed bigint",
    )
    running_window = (
        "OVER (PARTITION BY stretch ORDER BY instant ROWS UNBOUNDED PRECEDING)"
    )
    timeline = partitioned.join(broadcast(offsets_df), "stretch").selectExpr(
        "instant",
        f"places + count(*) {running_window} - 1 AS place",
        f"opened + sum(opens) {running_window} AS begun",
        f"closed + sum(closes) {running_window} - closes AS ended",
    )
    return LookupTable.of(timeline, "timeline")


def _build_bins(tiered_timeline: DataFrame, bin_width: int) -> LookupTable:
    """Return each `bin` of each tier with `levels`, an ordered array of the maximum concurrency in each of its cells."""
    cells = tiered_timeline.groupBy("tier", *exprs("place DIV cell_size AS cell")).agg(
        *exprs("max(begun - ended) AS level")
    )
    bins = cells.groupBy(*exprs(f"cell DIV {bin_width} * {MAX_TIERS} + tier AS bin"))
    return LookupTable.of(
        bins.agg(
            *exprs("sort_array(collect_list(struct(cell, level))).level AS levels")
        ),
        "level-bins",
    )
