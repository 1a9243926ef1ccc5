"""Item-level reports: retention funnel, pairwise correlation and frequent pending itemsets.

Students are first aggregated by their set of completed items. The programme bounds the number of
distinct sets, so the cost per item doesn't grow with the roster.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from cohortwatch.course import STANDARD_PROGRAMME, TRACKS, Programme
from cohortwatch.functions.itemsets import has
from cohortwatch.functions.sql import exprs, literal_list, sequence_to
from cohortwatch.operators.columns import LIST_SEPARATOR, cross_join_constants
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.progress import (
    all_done,
    count_progress_patterns,
    with_progress,
)
from cohortwatch.runtime import literal_table, materialize_with_metrics


def retention_funnel(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Count, per item, the students who completed it, completed all items up to it, started at it and ended at it.

    `step_rate` is the share of students with no gaps up to the previous item who also completed this one.
    """
    offsets = dict(zip(TRACKS, (0, programme.sessions)))
    items = [
        (track.kind, item, offsets[track], programme.total(track))
        for track in TRACKS
        for item in programme.items(track)
    ]
    # `own` holds the pattern's completed items in the same track as the current item.
    conditions = {
        "n_done": has("own", "item_num"),
        "n_unbroken": "get(own, item_num - 1) = item_num",
        "n_first": "array_min(own) = item_num",
        "n_last": "array_max(own) = item_num",
        "n_before": "item_num = 1 OR get(own, item_num - 2) = item_num - 1",
    }
    return (
        cross_join_constants(
            _padded_progress_patterns(roster, logs, programme),
            items,
            "kind string, item_num int, skip int, total int",
        )
        .selectExpr(
            "*",
            "filter(transform(done, place -> place - skip), item -> item BETWEEN 1 AND total) AS own",
        )
        .groupBy("kind", "item_num")
        .agg(
            *exprs(
                *(
                    f"{_students(condition)} AS {name}"
                    for name, condition in conditions.items()
                )
            )
        )
        .selectExpr(
            "* EXCEPT (n_before)", "try_divide(n_unbroken, n_before) AS step_rate"
        )
    )


def item_correlation(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Count the students who completed both or either item of each pair, with Jaccard and Pearson coefficients.

    Counts are aggregated as a co-occurrence matrix with one row per item, to avoid exploding students into pairs.
    """
    item_names = programme.item_names()

    def matrix_column_expr(b: int) -> str:
        did_b = has("done", b)
        return f"struct({b} AS b, {_students(did_b)} AS n_b, {_students(f'did_a AND {did_b}')} AS n_both)"

    columns = [matrix_column_expr(b) for b in range(1, len(item_names) + 1)]
    covariance = "DOUBLE(n) * n_both - DOUBLE(n_a) * n_b"
    stddev_product = "sqrt(DOUBLE(n_a) * (n - n_a) * n_b * (n - n_b))"
    return (
        _padded_progress_patterns(roster, logs, programme)
        .selectExpr("*", f"explode({sequence_to(len(item_names))}) AS a")
        .selectExpr("*", f"{has('done', 'a')} AS did_a")
        .groupBy("a")
        .agg(
            *exprs(
                "sum(n_students) AS n",
                f"{_students('did_a')} AS n_a",
                f"array({', '.join(columns)}) AS columns",
            )
        )
        .selectExpr("a", "n", "n_a", "inline(columns)")
        .where("a < b")
        .selectExpr(
            *(
                f"element_at(array({literal_list(item_names)}), {side}) AS item_{side}"
                for side in "ab"
            ),
            "n_both",
            "n_a + n_b - n_both AS n_either",
            "try_divide(n_both, n_a + n_b - n_both) AS jaccard",
            f"try_divide({covariance}, {stddev_product}) AS correlation",
        )
    )


def frequent_pending_sets(
    roster: DataFrame,
    logs: Logs,
    programme: Programme = STANDARD_PROGRAMME,
    min_done: int = 10,
    min_percent: int = 5,
) -> DataFrame:
    """Find itemsets pending for at least `min_percent` of the students who completed `min_done` or more items.

    FP-growth extends only frequent itemsets, and aggregates students into prefix trees before the shuffle.
    """
    item_names = programme.item_names()
    progress = with_progress(roster.select("id"), logs, programme)
    engaged = progress.where(f"done_sessions + done_assignments >= {min_done}")
    pending = engaged.selectExpr(
        f"array_except({sequence_to(len(item_names))}, {all_done(programme)}) AS items"
    )
    pending, metrics = materialize_with_metrics(pending, "pending-items", n="count(*)")

    # Spark rounds minSupport * row count up, so subtracting 0.5 makes the threshold exactly `min_count`.
    min_count = max(-(-min_percent * metrics["n"] // 100), 1)
    frequent_itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / max(metrics["n"], 1))
        .fit(pending)
        .freqItemsets
    )
    names_expr = f"transform(sort_array(items), place -> element_at(array({literal_list(item_names)}), place))"
    return frequent_itemsets.selectExpr(
        f"array_join({names_expr}, '{LIST_SEPARATOR}') AS item_set",
        "size(items) AS set_size",
        "freq AS n_students",
        f"try_divide(freq, {metrics['n']}) AS support",
    )


def _padded_progress_patterns(
    roster: DataFrame, logs: Logs, programme: Programme
) -> DataFrame:
    """Return `count_progress_patterns` plus a zero-count row, so every item is listed even if the roster is empty."""
    padding_row = literal_table(
        roster.sparkSession, [([], 0)], "done array<int>, n_students bigint"
    )
    return count_progress_patterns(roster, logs, programme).unionByName(padding_row)


def _students(condition: str) -> str:
    return f"sum(IF({condition}, n_students, 0L))"
