"""Completion score rankings, distributions and comparisons. Students with a null survey flag have no score."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cohortwatch.course import (
    LIVE,
    RECORDED,
    SESSIONS,
    STANDARD_PROGRAMME,
    SURVEY_FLAGS,
    Programme,
)
from cohortwatch.functions.itemsets import count_only_in, coalesce_itemset
from cohortwatch.functions.scoring import completion_score
from cohortwatch.functions.sql import exprs, is_in, literal
from cohortwatch.functions.text import fold_case_and_accents
from cohortwatch.operators.columns import with_exprs
from cohortwatch.operators.labels import join_per_label, get_common_labels
from cohortwatch.operators.logs import Logs, before_cutoff_expr
from cohortwatch.operators.progress import (
    done_items_expr,
    aggregate_item_sets,
    sessions_by_first_status_expr,
    view_columns,
    with_deliveries,
    with_score,
    with_progress_views,
)
from cohortwatch.operators.skew import lookup_join
from cohortwatch.operators.tallies import join_to_roster
from cohortwatch.runtime import materialize

BAND_WIDTH = 10


def score_ranking(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Compute each scored student's rank, dense rank (`score_level`) and percentile; ties share all three.

    The few distinct scores are ranked and joined back, which avoids a global sort of the students.
    """
    scored = materialize(
        _score_students(roster, logs, programme).select("id", "score"), "scores"
    )
    ranks = (
        scored.groupBy("score")
        .agg(*exprs("count(*) AS n"))
        .selectExpr(
            "score",
            "sum(n) OVER (ORDER BY score DESC) - n + 1 AS score_rank",
            "count(*) OVER (ORDER BY score DESC) AS score_level",
            "sum(n) OVER (ORDER BY score) / sum(n) OVER () AS share_at_or_below",
        )
    )
    return lookup_join(scored, ranks, ["score"]).selectExpr("id", "* EXCEPT (id)")


def score_distribution(
    roster: DataFrame,
    logs: Logs,
    programme: Programme = STANDARD_PROGRAMME,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Return the student count and mean number of completed items for each score band."""
    bands = _score_students(roster, logs, programme).groupBy(
        *exprs(f"floor(score / {band_width}) * {band_width} AS band")
    )
    means = [
        "avg(done_sessions) AS mean_sessions",
        "avg(done_assignments) AS mean_assignments",
    ]
    return bands.agg(*exprs("count(*) AS n_students", *means)).selectExpr(
        "band",
        "n_students",
        "sum(n_students) OVER (ORDER BY band DESC) AS n_at_or_above",
        "n_students / sum(n_students) OVER () AS band_share",
        "mean_sessions",
        "mean_assignments",
    )


def late_event_restatement(
    roster: DataFrame,
    logs: Logs,
    cutoff: date | str,
    programme: Programme = STANDARD_PROGRAMME,
) -> DataFrame:
    """Find students whose progress as published at the cutoff is changed by late-arriving events.

    A late event can add a completed item, and a late backdated absence can remove an attended session.
    """
    views = {"published": before_cutoff_expr(cutoff, "recibido"), "restated": "true"}
    students = with_progress_views(
        roster.select("id", *SURVEY_FLAGS), logs.before(cutoff), programme, views
    )
    comparison = _compare_views(students, list(views), programme)
    return comparison.where("items_gained + items_lost > 0").selectExpr(
        "id",
        "items_gained",
        "items_lost",
        *(f"{view}_score AS score_{view}" for view in views),
    )


def misspelt_status_impact(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Find students who lose session credit only because a status differs in case, accents or surrounding spaces.

    `score` matches the monitoring base, and `score_if_repaired` is the score with those statuses corrected.
    """
    normalised_statuses = ", ".join(
        fold_case_and_accents(literal(status)) for status in (LIVE, RECORDED)
    )
    match_type = f"""CASE WHEN {SESSIONS.valid} THEN 'exact'
                        WHEN {fold_case_and_accents("trim(tipo_asistencia)")} IN ({normalised_statuses}) THEN 'misspelt' END"""
    item_sets = aggregate_item_sets(
        with_exprs(logs.sessions, {"tipo_asistencia": match_type}),
        SESSIONS,
        programme,
        exact=sessions_by_first_status_expr(["exact"], programme),
        misspelt=sessions_by_first_status_expr(["misspelt"], programme),
    )
    affected = join_to_roster(roster.select("id", *SURVEY_FLAGS), item_sets).where(
        "size(misspelt) > 0"
    )
    return with_deliveries(affected, logs.assignments, programme).selectExpr(
        "id",
        "size(misspelt) AS sessions_lost",
        f"{completion_score('size(exact)', 'size(delivered)', programme)} AS score",
        f"{completion_score('size(exact) + size(misspelt)', 'size(delivered)', programme)} AS score_if_repaired",
    )


def scenario_comparison(
    roster: DataFrame,
    logs: Logs,
    programme: Programme = STANDARD_PROGRAMME,
    baseline: str = "base",
) -> DataFrame:
    """Compare each student's baseline score with their score in every other scenario.

    Only labels present in both logs are compared, all against the same programme.
    """
    labels = get_common_labels(logs)
    other_labels = (
        [label for label in labels if label != baseline] if baseline in labels else []
    )

    def build_item_sets(
        view: str, view_labels: Sequence[str], by: Sequence[str] = ()
    ) -> list[DataFrame]:
        return [
            aggregate_item_sets(
                log,
                track,
                programme,
                by,
                **{f"{view}_{track.kind}": done_items_expr(track, programme)},
            )
            for log, track in logs.where(is_in("escenario", view_labels)).by_track()
        ]

    students = join_to_roster(
        roster.select("id", *SURVEY_FLAGS), *build_item_sets("base", [baseline])
    )
    students = join_per_label(
        students,
        other_labels,
        *build_item_sets("scenario", other_labels, by=["escenario"]),
    )
    comparison = _compare_views(students, ["base", "scenario"], programme)
    return comparison.select(
        "escenario", "id", "base_score", "scenario_score", "items_gained", "items_lost"
    )


def _score_students(roster: DataFrame, logs: Logs, programme: Programme) -> DataFrame:
    return with_score(roster.select("id", *SURVEY_FLAGS).dropna(), logs, programme)


def _compare_views(
    students: DataFrame, views: Sequence[str], programme: Programme
) -> DataFrame:
    """Add `<view>_score` for two views, and counts of items gained and lost from the first to the second."""
    old_sets, new_sets = (
        [coalesce_itemset(column) for column in view_columns(view)] for view in views
    )
    scores = [
        completion_score(*(f"size({items})" for items in item_sets), programme)
        for item_sets in (old_sets, new_sets)
    ]
    return students.selectExpr(
        "*",
        *(f"{score} AS {view}_score" for view, score in zip(views, scores)),
        f"{' + '.join(map(count_only_in, new_sets, old_sets))} AS items_gained",
        f"{' + '.join(map(count_only_in, old_sets, new_sets))} AS items_lost",
    )
