"""Participation rates per item, for the whole cohort and for its segments.

Like the monitoring base's rates, these count log rows rather than distinct students.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwatch.course import STANDARD_PROGRAMME, TRACKS, Programme
from cohortwatch.functions.rates import percent, format_percent_bar, format_percent
from cohortwatch.functions.sql import exprs
from cohortwatch.operators.logs import IS_POSITIVE, IS_SUBMISSION, Logs
from cohortwatch.operators.tallies import Measure, join_to_roster, tally

# Aggregates over a monitoring base. Students without rows in a log have a null rate and are excluded from its mean.
COHORT_MEANS = tuple(
    f"avg({track.rate_column}) AS mean_{track.rate_column}" for track in TRACKS
)

SEGMENTS = {
    "answer_1": "CAST(pregunta_1 AS STRING)",
    "answer_3": "CAST(pregunta_3 AS STRING)",
    "email_domain": "IF(contains(email, '@'), nullif(lower(trim(substring_index(email, '@', -1))), ''), NULL)",
}


def item_counts(logs: Logs, by: Sequence[str] = ()) -> DataFrame:
    """Count total rows (`n_rows`) and positive rows (`cnt`) for each `kind` and `item_num` in the logs."""
    return (
        logs.stacked()
        .where("item_num IS NOT NULL")
        .groupBy(*by, "kind", "item_num")
        .agg(*exprs("count(*) AS n_rows", f"count_if({IS_POSITIVE}) AS cnt"))
    )


def participation_report(
    roster: DataFrame, logs: Logs, by: Sequence[str] = ()
) -> DataFrame:
    """Report each item's positive rows as a percentage of the roster, with a text bar. Sessions sort first.

    Sparse and dense logs give the same rates. A session with no attendance is omitted, while an
    assignment with only undelivered rows shows 0.
    """
    return (
        item_counts(logs, by)
        .where(f"cnt > 0 OR {IS_SUBMISSION}")
        .selectExpr(
            *by, "kind", "item_num", "cnt", f"{percent('cnt', roster.count())} AS pct"
        )
        .selectExpr(
            "*",
            f"{format_percent('pct')} AS pct_text",
            f"{format_percent_bar('pct')} AS bar",
        )
        .orderBy(*by, "kind", "item_num")
    )


def cohort_means(base: DataFrame) -> DataFrame:
    """Return a single row with the mean attendance and delivery rates of a monitoring base."""
    return base.selectExpr(*COHORT_MEANS)


def segment_means(
    roster: DataFrame, logs: Logs, programme: Programme = STANDARD_PROGRAMME
) -> DataFrame:
    """Compute cohort means by sign-up answers and email domain, including all subtotals.

    Missing values appear as 'NONE' and rolled-up dimensions as 'ALL'. The cube runs on
    pre-aggregated groups to avoid expanding each student into eight rows.
    """
    students = roster.selectExpr(
        "id",
        *(f"coalesce({expr}, 'NONE') AS {name}" for name, expr in SEGMENTS.items()),
    )
    row_counts = logs.map(
        lambda log, track: tally(log, [Measure(track.kind, "sum", "1L")])
    )
    rates = {
        track.rate_column: percent(track.kind, programme.total(track))
        for track in TRACKS
    }
    pre_aggregated = (
        join_to_roster(students, *row_counts)
        .groupBy(*SEGMENTS)
        .agg(
            *exprs(
                "count(*) AS students",
                f"count(coalesce({', '.join(track.kind for track in TRACKS)})) AS active",
            ),
            *exprs(*(f"sum({rate}) AS sum_{name}" for name, rate in rates.items())),
            *exprs(*(f"count({rate}) AS count_{name}" for name, rate in rates.items())),
        )
    )
    means = [
        f"try_divide(sum(sum_{name}), sum(count_{name})) AS mean_{name}"
        for name in rates
    ]
    totals = pre_aggregated.cube(*SEGMENTS).agg(
        *exprs("sum(students) AS n_students", "sum(active) AS n_active", *means)
    )
    return totals.fillna("ALL", list(SEGMENTS))
