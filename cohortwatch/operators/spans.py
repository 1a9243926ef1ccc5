"""Sessionize student activity into spans separated by an inactivity gap, such as visits or multi-week periods.

Spark's `session_window` sorts all of a key's events in one task. Here events are pre-aggregated into
time slots no longer than the gap, so events in one slot always belong to the same span. Only slots are
sorted, and their number is bounded by the date range regardless of event volume. Existing spans merge
by the same rule, so a streaming job can add late events to its stored spans.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs, literal
from cohortwatch.functions.times import time_bucket

VISIT_INACTIVITY_GAP = timedelta(minutes=30)
SPAN_COLUMNS = ("estudiante_id", "span_start", "span_end")


def aggregate_spans_by_slot(
    events: DataFrame,
    inactivity_gap: timedelta,
    count_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate timestamped events into one span per student and time slot, counting matches for each condition."""
    count_exprs = [
        f"count_if({condition}) AS {name}"
        for name, condition in (count_conditions or {}).items()
    ]
    return (
        events.groupBy(
            "estudiante_id",
            *exprs(f"{time_bucket('timestamp', inactivity_gap)} AS slot"),
        )
        .agg(
            *exprs(
                "min(timestamp) AS span_start",
                "max(timestamp) AS span_end",
                *count_exprs,
            )
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, inactivity_gap: timedelta) -> DataFrame:
    """Merge each student's spans that overlap or are at most `inactivity_gap` apart, summing their counts."""
    sum_exprs = [
        f"sum({name}) AS {name}" for name in spans.columns if name not in SPAN_COLUMNS
    ]
    window_spec = "PARTITION BY estudiante_id ORDER BY span_start"
    previous_max_end = f"max(span_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr(
            "*",
            f"IF(span_start - {previous_max_end} <= {literal(inactivity_gap)}, 0, 1) AS opens",
        )
        .selectExpr("*", f"sum(opens) OVER ({window_spec}) AS span")
        .groupBy("estudiante_id", "span")
        .agg(
            *exprs(
                "min(span_start) AS span_start", "max(span_end) AS span_end", *sum_exprs
            )
        )
        .drop("span")
    )
