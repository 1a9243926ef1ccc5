"""Per-student aggregates that hold everything a monitoring base needs from a log.

Each measure is a min, max or sum over a student's rows, which has two benefits. Spark applies partial
aggregation before the shuffle, so even an account with a third of the log shuffles one row per task.
Aggregates of separate batches can also be merged into the aggregate of their union, so the batch,
incremental and streaming builds share one definition.

Measure columns are prefixed with an underscore to avoid name collisions with derived columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortwatch.course import Track
from cohortwatch.functions.sql import exprs, quoted
from cohortwatch.operators.logs import Logs, union_all

# Sort keys that determine the first row for each student and item.
TIME_ORDER = ("timestamp IS NULL AS untimed", "timestamp", "evento_id")
FILE_ORDER = ("archivo", "linea")


class Measure(NamedTuple):
    """An aggregate column: the function `fold` (min, max or sum) applied to `value`, a SQL expression on a log row."""

    name: str
    fold: str
    value: str


def item_entry_expr(
    track: Track, item: int, sort_keys: Sequence[str] = TIME_ORDER, among: str = "true"
) -> str:
    """Build a SQL struct of a row's `sort_keys` followed by its `value`.

    The struct is null for other items and rows not matching `among`. Its minimum is the item's first row.
    """
    struct_expr = f"struct({', '.join(sort_keys)}, {track.value_column} AS value)"
    return f"IF({track.item_column} = {item} AND {among}, {struct_expr}, NULL)"


def item_measure_name(track: Track, item: int) -> str:
    """Return the name of an item's measure column."""
    return f"_{track.item_name(item)}"


def first_entry_measures(
    track: Track, items: Iterable[int], sort_keys: Sequence[str] = TIME_ORDER
) -> list[Measure]:
    """Return one measure per item that selects the student's first row for it."""
    return [
        Measure(
            item_measure_name(track, item),
            "min",
            item_entry_expr(track, item, sort_keys),
        )
        for item in items
    ]


def presence_measures(track: Track, items: Iterable[int]) -> list[Measure]:
    """Return one measure per item that is true if the student has any row for it."""
    return [
        Measure(item_measure_name(track, item), "max", f"{track.item_column} = {item}")
        for item in items
    ]


def tally(
    log: DataFrame, measures: Iterable[Measure], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a log's measures by `estudiante_id` and any `by` columns, excluding null student IDs."""
    agg_exprs = [
        f"{measure.fold}({measure.value}) AS {quoted(measure.name)}"
        for measure in measures
    ]
    non_null_df = log.where("estudiante_id IS NOT NULL")
    if not agg_exprs:
        return non_null_df.select("estudiante_id", *by).distinct()
    return non_null_df.groupBy("estudiante_id", *by).agg(*exprs(*agg_exprs))


def merge_aggregates(
    aggregate_dfs: Iterable[DataFrame],
    measures: Iterable[Measure],
    by: Sequence[str] = (),
) -> DataFrame:
    """Merge aggregates of disjoint rows into one row per student and `by` columns. Inputs may omit some measures."""
    return tally(
        union_all(aggregate_dfs),
        [measure._replace(value=quoted(measure.name)) for measure in measures],
        by,
    )


def merge_measures_expr(measures: Iterable[Measure], left: str, right: str) -> str:
    """Build SQL that merges two measure structs, like `merge_aggregates` within a row. Either struct may be null."""
    merge_templates = {
        "min": "least({0}, {1})",
        "max": "greatest({0}, {1})",
        "sum": "coalesce({0} + {1}, {0}, {1})",
    }
    field_templates = {
        quoted(measure.name): merge_templates[measure.fold] for measure in measures
    }
    fields = (
        f"{template.format(f'{left}.{name}', f'{right}.{name}')} AS {name}"
        for name, template in field_templates.items()
    )
    return f"struct({', '.join(fields)})"


def aggregate_combined_logs(
    logs: Logs, measures: Mapping[Track, Sequence[Measure]], by: Sequence[str] = ()
) -> DataFrame:
    """Combine both logs in a single aggregation, as streaming requires. Measures shared by both tracks cover both logs."""
    projected_dfs = [
        log.selectExpr(
            "estudiante_id",
            *by,
            *(f"{m.value} AS {quoted(m.name)}" for m in measures[track]),
        )
        for log, track in logs.by_track()
    ]
    return merge_aggregates(
        projected_dfs,
        dict.fromkeys(measure for group in measures.values() for measure in group),
        by,
    )


def join_to_roster(roster: DataFrame, *student_dfs: DataFrame) -> DataFrame:
    """Left-join DataFrames with one row per `estudiante_id` to the roster, dropping students who are not on it."""
    for df in student_dfs:
        roster = roster.join(df.withColumnRenamed("estudiante_id", "id"), "id", "left")
    return roster


def roster_ids(roster: DataFrame) -> DataFrame:
    """Select the roster IDs as `estudiante_id`, the join key used by the logs."""
    return roster.selectExpr("id AS estudiante_id")
