"""Recommend the pending items that each student is most likely to complete, as of a mid-course cutoff."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cohortwatch.course import STANDARD_PROGRAMME, TRACKS, Programme
from cohortwatch.functions.itemsets import has
from cohortwatch.functions.sql import exprs, literal_list, sequence_to
from cohortwatch.models.crossfit import FOLD_EXPR, EvaluationResult, report_metrics
from cohortwatch.operators.logs import Logs, before_cutoff_expr
from cohortwatch.operators.progress import all_done, view_columns, with_progress_views
from cohortwatch.operators.skew import lookup_join
from cohortwatch.runtime import materialize
from cohortwatch.sources.folders import write_table

# Number of students at which a profile's completion rate gets the same weight as the item's overall rate.
SMOOTHING_STUDENTS = 30
PROFILE_COLUMNS = [f"level_{track.kind}" for track in TRACKS]


def pending_item_recommendation(
    roster: DataFrame,
    logs: Logs,
    cutoff: date | str,
    out_dir: str,
    programme: Programme = STANDARD_PROGRAMME,
    top_k: int = 3,
) -> EvaluationResult:
    """Recommend each student's `top_k` items from those pending at the cutoff.

    Students with similar numbers of completed sessions and assignments share a profile. Items are ranked
    by their out-of-fold completion rate among students with that profile. Writes the rankings to
    `<out_dir>/rankings` and the hit rate (fraction of recommendations completed) to `<out_dir>/quality`.
    """
    views = {"now": before_cutoff_expr(cutoff), "final": "true"}
    done_now, done_final = (all_done(programme, *view_columns(view)) for view in views)
    profile_exprs = [
        f"INT((size({column}) + 1) DIV 2) AS {alias}"
        for column, alias in zip(view_columns("now"), PROFILE_COLUMNS)
    ]
    item_names = programme.item_names()
    pending = f"array_except({sequence_to(len(item_names))}, {done_now})"
    students = materialize(
        with_progress_views(roster.select("id"), logs, programme, views).selectExpr(
            "id",
            FOLD_EXPR,
            *profile_exprs,
            f"{pending} AS pending",
            f"array_except({done_final}, {done_now}) AS completed",
        ),
        "pending-items",
    )

    rankings = write_table(
        _rank_items(students, len(item_names)), f"{out_dir}/rankings"
    )
    top_pending = (
        f"slice(filter(ranking, item -> {has('pending', 'item')}), 1, {top_k})"
    )
    recommendations = lookup_join(
        students, rankings, ["fold", *PROFILE_COLUMNS], "inner"
    ).selectExpr("id", "completed", f"posexplode({top_pending}) AS (place, item)")
    metrics_df = recommendations.selectExpr(
        "count(*) AS n_picks", f"avg(INT({has('completed', 'item')})) AS hit_share"
    )
    return EvaluationResult(
        recommendations.selectExpr(
            "id",
            "place + 1 AS pick",
            f"element_at(array({literal_list(item_names)}), item) AS item_name",
        ),
        report_metrics(metrics_df, f"{out_dir}/quality"),
    )


def _rank_items(students: DataFrame, n_items: int) -> DataFrame:
    """Rank all items for each fold and profile by descending out-of-fold completion probability."""

    def out_of_fold_sum(column: str, *keys: str) -> str:
        partition_by = ", ".join(keys)
        return f"(sum({column}) OVER (PARTITION BY {partition_by}) - sum({column}) OVER (PARTITION BY {partition_by}, fold))"

    item_rate = f"({out_of_fold_sum('hits', 'item')} + 1) / ({out_of_fold_sum('tries', 'item')} + 2)"
    hits, trials = (
        out_of_fold_sum(column, "item", *PROFILE_COLUMNS)
        for column in ("hits", "tries")
    )
    return (
        students.selectExpr("*", f"explode({sequence_to(n_items)}) AS item")
        .groupBy("fold", *PROFILE_COLUMNS, "item")
        .agg(
            *exprs(
                f"count_if({has('pending', 'item')}) AS tries",
                f"count_if({has('completed', 'item')}) AS hits",
            )
        )
        .repartition("item")
        .selectExpr(
            "*",
            f"({hits} + {SMOOTHING_STUDENTS} * {item_rate}) / ({trials} + {SMOOTHING_STUDENTS}) AS chance",
        )
        .groupBy("fold", *PROFILE_COLUMNS)
        .agg(*exprs("sort_array(collect_list(struct(-chance, item))).item AS ranking"))
    )
