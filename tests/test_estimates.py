"""Check sketches, sampling and hash-based assignment against exact results and expected distributions."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta

import pytest

from cohortwatch import ASSIGNMENTS, CourseTables, Logs, Programme
from cohortwatch.course import LIVE
from cohortwatch.jobs import estimates
from cohortwatch.jobs.common_sql import ATTENDED, EVENTS
from cohortwatch.plans.roster import EMAIL_DOMAINS, derive_handles
from cohortwatch.reports import sketches, targets, timing
from tests.support import at, connect_duckdb, make_logs, rows, get_data_dir


@pytest.fixture(params=["shared", "odd", "empty"])
def data_dir(request, odd_course, empty_course) -> str:
    return {"shared": get_data_dir("sf0.1"), "odd": odd_course, "empty": empty_course}[
        request.param
    ]


def is_within_tolerance(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_active_student_estimates_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        WITH e AS (SELECT estudiante_id AS id, timestamp::DATE AS day FROM {EVENTS}
                   WHERE estudiante_id IS NOT NULL AND timestamp IS NOT NULL)
        SELECT 'day', day, count(DISTINCT id) FROM e GROUP BY 2
        UNION ALL SELECT 'week', date_trunc('week', day)::DATE, count(DISTINCT id) FROM e GROUP BY 2
        UNION ALL SELECT 'all', min(day), count(DISTINCT id) FROM e HAVING count(*) > 0
        ORDER BY 1, 2""")
    for actual, expected in zip(
        rows(estimates.approx_active_students(spark, data_dir)),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and is_within_tolerance(
            actual[2], expected[2], expected[2]
        )


def test_receipt_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT kind, timestamp::DATE, list_sort(list(epoch_us(recibido) - epoch_us(timestamp)))
        FROM {EVENTS} WHERE timestamp IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""")
    actual = rows(estimates.approx_receipt_delay_quantiles(spark, data_dir))
    for (kind, day, count, *quantiles, max_delay), (*group_key, delays) in zip(
        actual, exact.fetchall(), strict=True
    ):
        assert [kind, day, count, max_delay] == [*group_key, len(delays), delays[-1]]
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            assert bisect_left(delays, estimate) / count <= probability + 0.005
            assert bisect_right(delays, estimate) / count >= probability - 0.005


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT kind, estudiante_id, count(*), sum(count(*)) OVER (PARTITION BY kind)
        FROM {EVENTS} WHERE estudiante_id IS NOT NULL GROUP BY 1, 2""")
    actual = {
        row[:2]: row[2:]
        for row in rows(estimates.approx_heavy_accounts(spark, data_dir))
    }
    for kind, student, count, total in exact.fetchall():
        if (kind, student) in actual:
            estimate, reported_total = actual.pop((kind, student))
            assert (
                count >= 0.005 * total >= abs(estimate - count)
                and reported_total == total
            )
        else:
            assert count < 0.01 * total
    assert not actual


def test_session_overlap_estimates_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""
        SELECT sesion_num, list(estudiante_id) FROM sesiones
        WHERE tipo_asistencia IN {ATTENDED} AND estudiante_id IS NOT NULL AND sesion_num IS NOT NULL GROUP BY 1"""
    )
    attendees = {session: set(students) for session, students in exact.fetchall()}
    actual = rows(estimates.approx_session_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (a, b) for a in attendees for b in attendees if a < b
    )
    for a, b, approx_union, approx_overlap in actual:
        exact_union = len(attendees[a] | attendees[b])
        assert (
            is_within_tolerance(approx_union, exact_union, exact_union)
            and is_within_tolerance(
                approx_overlap, len(attendees[a] & attendees[b]), exact_union
            )
            and approx_overlap <= approx_union
        )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    sessions = spark.range(600_000).selectExpr(
        "STRING(id) AS evento_id",
        "IF(id < 300000, id, id - 100000) AS estudiante_id",
        "IF(id < 300000, 1, 2) AS sesion_num",
        f"'{LIVE}' AS tipo_asistencia",
        "TIMESTAMP_NTZ '2024-02-05 09:00:00' AS timestamp",
    )
    ((_, _, approx_union, approx_overlap),) = rows(sketches.session_overlap(sessions))
    assert is_within_tolerance(approx_union, 500_000, 500_000) and is_within_tolerance(
        approx_overlap, 100_000, 500_000
    )
    daily_sketches_df = sketches.daily_student_sketches(
        Logs(sessions, make_logs(spark).assignments)
    )
    assert len(daily_sketches_df.first().sketch) < 20_000
    assert all(
        is_within_tolerance(row[2], 500_000, 500_000)
        for row in rows(sketches.active_students_from_sketches(daily_sketches_df))
    )


def test_stratified_sample_matches_rates_and_is_independent_of_other_rows(spark):
    log_df = CourseTables(spark, get_data_dir("sf0.01")).assignments()
    sample_df = targets.sample_by_item(log_df, ASSIGNMENTS)
    event_counts = Counter(
        item for _, item in rows(log_df.select("evento_id", "trabajo_num").distinct())
    )
    sample_counts = Counter(item for (item,) in rows(sample_df.select("trabajo_num")))
    rates = [0.6, 0.5093, 0.4443, 0.3977, 0.3644, 0.3404, 0.3233, 0.311, 0.3022, 0.2959]
    for item, rate in enumerate(rates, start=1):
        assert abs(
            sample_counts[item] - event_counts[item] * rate
        ) <= 1 + 5 * math.sqrt(event_counts[item] * rate * (1 - rate))

    item_sample_df = targets.sample_by_item(
        log_df.where("trabajo_num = 3").repartition(5), ASSIGNMENTS
    )
    assert rows(item_sample_df) == rows(sample_df.where("trabajo_num = 3"))
    assert rows(targets.sample_by_item(log_df, ASSIGNMENTS, seed=1)) != rows(sample_df)


def test_username_suffixes_and_email_domains_are_evenly_distributed(spark):
    handles = derive_handles(
        CourseTables(spark, get_data_dir("sf0.1")).forms()
    ).collect()
    suffixes = [int(handle.username.removeprefix(handle.stem)) for handle in handles]
    domain_counts = Counter(handle.email.rpartition("@")[2] for handle in handles)
    suffix_bin_counts = Counter((suffix - 10) // 99 for suffix in suffixes)
    assert set(domain_counts) == set(EMAIL_DOMAINS) and set(suffix_bin_counts) == set(
        range(10)
    )
    for counts in (domain_counts, suffix_bin_counts):
        assert max(counts.values()) < 1.3 * min(counts.values())


def test_programme_calendar_is_configurable(spark):
    programme = Programme(
        3, 0, datetime(2024, 3, 1), datetime(2024, 3, 7), allowance=timedelta(days=5)
    )
    sessions = make_logs(
        spark, [("a", 1, 2, LIVE, "03-05"), ("b", 1, 3, LIVE, "03-07 00:00:00.000001")]
    ).sessions
    assert [
        row[3:] for row in rows(timing.schedule_adherence(sessions, programme))
    ] == [
        (at("03-04"), at("03-03"), at("03-05"), 86_400_000_000, True),
        (at("03-07"), at("03-06"), at("03-07"), 1, False),
    ]
    with pytest.raises(ValueError, match="start before it ends"):
        Programme(start=datetime(2024, 3, 1), end=datetime(2024, 3, 1))
