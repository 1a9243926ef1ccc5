"""Operators for logs with multiple scenarios or stages, identified by the label in `escenario`."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortwatch.course import TRACKS, Track
from cohortwatch.functions.sql import exprs, is_in, literal, map_lookup, quoted
from cohortwatch.operators.columns import cross_join_constants, with_exprs
from cohortwatch.operators.logs import IS_SESSION, IS_SUBMISSION, Logs, union_all
from cohortwatch.operators.sizes import ItemsByTrack, collect_items_by_label
from cohortwatch.operators.tallies import (
    Measure,
    join_to_roster,
    item_measure_name,
    aggregate_combined_logs,
)
from cohortwatch.runtime import (
    collect_at_most,
    cache_scoped,
    run_in_parallel,
    literal_table,
    materialize,
)

MAX_LABELS = 10_000
MAX_OUTLINE_ROWS = 10_000
# Sentinel item numbers: a placeholder under which every item is aggregated, and an out-of-range stand-in for null.
ANY_ITEM, NO_ITEM = 0, 2**32
ARRAY_AGGREGATES = {
    "min": "array_min({})",
    "max": "array_max({})",
    "sum": "aggregate({}, CAST(NULL AS BIGINT), (total, n) -> coalesce(total + n, total, n))",
}


class LabelledLogs(Mapping[str, Logs]):
    """A mapping from label to log pair, which can also be read as one combined pair.

    Each of `parts` is a log pair whose `escenario` column contains only these labels. If label discovery produced
    an `outline`, programme sizes can be derived from it without rescanning the logs.
    """

    def __init__(
        self, labels: Iterable[str], parts: Iterable[Logs], outline: Logs | None = None
    ):
        self._labels = dict.fromkeys(labels)
        self.parts = list(parts)
        self.outline = outline

    @property
    def pooled(self) -> Logs:
        """The union of the logs for all labels. Requires at least one label."""
        return Logs(*map(union_all, zip(*self.parts)))

    def only(self, labels: Iterable[str]) -> LabelledLogs:
        """Filter to the given labels, ignoring any that are not present."""
        selected = [label for label in labels if label in self]
        return LabelledLogs(
            selected, [part.where(is_in("escenario", selected)) for part in self.parts]
        )

    def __getitem__(self, label: str) -> Logs:
        if label not in self._labels:
            raise KeyError(label)
        return self.pooled.where(f"escenario = {literal(label)}")

    def __contains__(self, label: object) -> bool:
        return label in self._labels

    def __iter__(self) -> Iterator[str]:
        return iter(self._labels)

    def __len__(self) -> int:
        return len(self._labels)


@dataclass(frozen=True)
class LabelSearch:
    """The labels to search for in a course's logs, usable in place of a label list. None means all labels.

    With `outlined`, the scan that discovers a table's labels also collects their items, for callers that need both.
    """

    labels: Sequence[str] | None
    outlined: bool = False

    def __iter__(self) -> Iterator[str]:
        if self.labels is None:
            raise ValueError(
                "Only labelled tables can be searched for all labels; name the labels to look for"
            )
        return iter(self.labels)


def get_outline(logs: Logs) -> Logs | None:
    """Return one row per distinct label and item in each log, including null items, with all other columns null.

    The outline provides the logs' labels and items without a file scan. It is held on the driver, so logs whose
    outline would exceed `MAX_OUTLINE_ROWS` return None and must be rescanned on each use.
    """
    events = logs.stacked()
    # A null key would make each aggregation task allocate a full memory page for these few groups.
    keys = events.selectExpr(
        "escenario", "kind", f"coalesce(item_num, {NO_ITEM}) AS item"
    ).distinct()
    distinct_items = keys.selectExpr(
        "escenario", "kind", f"nullif(item, {NO_ITEM}) AS item_num"
    )
    rows = distinct_items.take(MAX_OUTLINE_ROWS + 1)
    if len(rows) > MAX_OUTLINE_ROWS:
        return None
    outline_df = literal_table(events.sparkSession, rows, distinct_items.schema)
    return Logs.unstacked(union_all([events.limit(0), outline_df]).coalesce(1))


def get_common_labels(logs: Logs) -> list[str]:
    """Return the sorted labels that occur in both logs."""
    in_both_logs = exprs(
        f"bool_or({IS_SESSION}) AND bool_or({IS_SUBMISSION}) AS paired"
    )
    labels = logs.stacked().groupBy("escenario").agg(*in_both_logs).where("paired")
    return sorted(
        row.escenario for row in collect_at_most(labels, MAX_LABELS, "labels")
    )


def count_distinct_items(logs: Logs) -> dict[Track, dict[str, int]]:
    """Count the distinct items per track and label."""
    counts = (
        logs.stacked()
        .groupBy("kind", "escenario")
        .agg(*exprs("count(DISTINCT item_num)"))
    )
    rows = collect_at_most(counts, MAX_LABELS, "labelled logs")
    return {
        track: {label: count for kind, label, count in rows if kind == track.kind}
        for track in TRACKS
    }


def split_by_label(logs: Logs, labels: Iterable[str]) -> LabelledLogs:
    """Return a log pair for each requested label that has rows in both logs."""
    search = labels if isinstance(labels, LabelSearch) else LabelSearch(list(labels))
    filtered_logs = (
        logs if search.labels is None else logs.where(is_in("escenario", search.labels))
    )
    outline = get_outline(filtered_logs) if search.outlined else None
    common_labels = get_common_labels(outline or filtered_logs)
    return LabelledLogs(
        common_labels, [logs.where(is_in("escenario", common_labels))], outline
    )


def materialize_by_label(
    df: DataFrame, labels: Iterable[str], purpose: str
) -> dict[str, DataFrame]:
    """Materialize `df` once, partitioned by label, so each label's DataFrame scans only its own partition."""
    label_ids = {label: label_id for label_id, label in enumerate(labels)}
    encoded = df.selectExpr(
        "* EXCEPT (escenario)",
        f"{map_lookup('escenario', label_ids, '-1')} AS label_number",
    )
    materialized = materialize(encoded, purpose, ["label_number"])
    return {
        label: materialized.where(f"label_number = {label_id}").drop("label_number")
        for label, label_id in label_ids.items()
    }


def aggregate_by_label(
    roster: DataFrame,
    logs: Logs,
    labels: Iterable[str],
    sizing_logs: Logs,
    build_measures: Callable[[ItemsByTrack], Mapping[Track, Sequence[Measure]]],
    finalize: Callable[[DataFrame, ItemsByTrack], DataFrame],
) -> dict[str, DataFrame]:
    """For each label, apply `finalize` to the roster joined with its aggregates, and to its items in `sizing_logs`.

    All labels are aggregated in one pass, with one row per student-item cell. This needs no item list, so it runs
    in parallel with item discovery. A student's cells are collected into one column per label before the join, so
    the roster is read and shuffled once and never replicated. The result is cached with `cache_scoped`, and each
    label's DataFrame reads only its own label column.
    """
    label_columns = {label: f"_label_{index}" for index, label in enumerate(labels)}
    cell_measures = build_measures(dict.fromkeys(TRACKS, [ANY_ITEM]))

    def with_placeholder_item(log: DataFrame, track: Track) -> DataFrame:
        return with_exprs(
            log,
            {
                "item": f"coalesce({track.item_column}, {NO_ITEM})",
                track.item_column: str(ANY_ITEM),
            },
        )

    cells = _drop_tie_breakers(
        aggregate_combined_logs(
            logs.map(with_placeholder_item), cell_measures, by=["escenario", "item"]
        )
    )
    cell_struct = (
        f"struct({', '.join(cells.drop('estudiante_id', 'escenario').columns)})"
    )
    agg_exprs = (
        f"collect_list(IF(escenario = {literal(label)}, {cell_struct}, NULL)) AS {label_columns[label]}"
        for label in label_columns
    )
    aggregated = cache_scoped(
        join_to_roster(roster, cells.groupBy("estudiante_id").agg(*exprs(*agg_exprs)))
    )

    def finalize_label(label: str, items: ItemsByTrack) -> DataFrame:
        rollup_exprs = _cell_rollup_exprs(label_columns[label], cell_measures, items)
        return finalize(
            aggregated.selectExpr(*map(quoted, roster.columns), *rollup_exprs), items
        )

    def build_label_tables() -> list[DataFrame]:
        label_items = collect_items_by_label(sizing_logs, label_columns).items()
        return run_in_parallel(
            roster.sparkSession, lambda entry: finalize_label(*entry), label_items
        )

    warm_cache = aggregated.select().write.format("noop").mode("append").save
    tables, _ = run_in_parallel(
        roster.sparkSession, operator.call, (build_label_tables, warm_cache)
    )
    return dict(zip(label_columns, tables))


def _drop_tie_breakers(cells: DataFrame) -> DataFrame:
    """Keep only the timestamp and value of each cell's first row. The other fields are only needed for ordering."""
    struct_columns = [
        name for name, data_type in cells.dtypes if data_type.startswith("struct")
    ]
    return cells.withColumns(
        {
            name: cells[name].dropFields("untimed", "evento_id")
            for name in struct_columns
        }
    )


def _cell_rollup_exprs(
    cells_column: str,
    cell_measures: Mapping[Track, Sequence[Measure]],
    items: ItemsByTrack,
) -> Iterator[str]:
    """Yield SQL expressions that roll up an array of per-cell measures into student-level measures."""
    for track, measures in cell_measures.items():
        for name, agg_func, _ in measures:
            if name != item_measure_name(track, ANY_ITEM):
                yield f"{ARRAY_AGGREGATES[agg_func].format(f'{cells_column}.{name}')} AS {name}"
                continue
            for item in items[track]:
                index_expr = (
                    f"CAST(array_position({cells_column}.item, {item}) AS INT) - 1"
                )
                yield f"get({cells_column}, {index_expr}).{name} AS {quoted(item_measure_name(track, item))}"


def join_per_label(
    roster: DataFrame, labels: Iterable[str], *tables: DataFrame
) -> DataFrame:
    """Return one row per roster row and label, left-joined to tables that are unique on `estudiante_id` and label.

    Each student's few labels are collected into a map before the join and expanded after it, so the roster is
    shuffled once rather than once per label.
    """
    entry_expr = (
        "struct(escenario, struct(* EXCEPT (estudiante_id, escenario))) AS entry"
    )
    map_columns = [f"_by_label_{index}" for index in range(len(tables))]
    map_tables = [
        table.selectExpr("estudiante_id", entry_expr)
        .groupBy("estudiante_id")
        .agg(*exprs(f"map_from_entries(collect_list(entry)) AS {name}"))
        for table, name in zip(tables, map_columns)
    ]
    passthrough_expr = f"* EXCEPT ({', '.join(map_columns)})"
    return (
        cross_join_constants(
            join_to_roster(roster, *map_tables), zip(labels), "escenario string"
        )
        .selectExpr(
            passthrough_expr,
            *(f"try_element_at({name}, escenario) AS {name}" for name in map_columns),
        )
        .selectExpr(passthrough_expr, *(f"{name}.*" for name in map_columns))
    )
