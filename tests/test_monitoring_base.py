"""Test the sparse and dense monitoring bases against hand-computed results for a small course."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from cohortwatch import Logs, build_detail_base, build_monitoring_base
from cohortwatch.course import ABSENT, LIVE, RECORDED
from cohortwatch.plans.monitoring import TRAILING_COLUMNS, compact_base
from cohortwatch.reports.participation import cohort_means, participation_report
from tests.support import at, get_column_values, make_logs, make_roster, rows


@pytest.fixture
def roster(spark):
    return make_roster(spark, [1, 2, 3, 4, 5], encuesta_final={1: 1, 5: None})


@pytest.fixture
def logs(spark):
    """Student 1 completes everything, 2 repeats a session, 3 only submits, 4 is inactive, 99 is not on the roster."""
    sessions = [
        ("s1", 1, 1, LIVE, "02-05 09:00"),
        ("s2", 1, 2, RECORDED, "02-12 10:30:00.25"),
        ("s3", 1, 3, LIVE, "02-20 00:00"),
        ("s5", 2, 1, RECORDED, "02-06 08:00"),
        ("s4", 2, 1, LIVE, "02-05 09:00"),
        ("s6", 5, 2, LIVE, "02-13 09:00"),
        ("s7", 99, 2, LIVE, "02-12 09:00"),
    ]
    assignments = [
        ("t1", 1, 1, True, "02-07 12:00"),
        ("t2", 1, 2, True, "02-25 12:00"),
        ("t3", 3, 1, True, "02-19 23:59:59.999999"),
    ]
    return make_logs(spark, sessions, assignments)


def test_base_has_expected_cells_summaries_and_pending_items(roster, logs):
    base = build_monitoring_base(roster, logs)
    item_cols = ["sesion_1", "sesion_2", "sesion_3", "trabajo_1", "trabajo_2"]
    count_cols = [
        "sesiones_asistidas",
        "sesiones_en_vivo",
        "sesiones_grabacion",
        "trabajos_entregados",
    ]
    assert base.columns[:6] == [
        "id",
        "name",
        "username",
        "email",
        "encuesta_inicial",
        "encuesta_final",
    ]
    assert base.columns[6:] == [*item_cols, *TRAILING_COLUMNS]
    assert rows(base.select("id", *item_cols, *count_cols)) == [
        (1, LIVE, RECORDED, LIVE, 1, 1, 3, 2, 1, 2),
        (2, LIVE, ABSENT, ABSENT, 0, 0, 2, 1, 1, None),
        (3, ABSENT, ABSENT, ABSENT, 1, 0, None, None, None, 1),
        (4, ABSENT, ABSENT, ABSENT, 0, 0, None, None, None, None),
        (5, ABSENT, LIVE, ABSENT, 0, 0, 1, 1, 0, None),
    ]
    assert rows(
        base.select(
            "id", "primera_actividad", "ultima_actividad", *TRAILING_COLUMNS[-2:]
        )
    )[:2] == [
        (1, at("02-05 09:00"), at("02-25 12:00"), [], []),
        (
            2,
            at("02-05 09:00"),
            at("02-06 08:00"),
            ["sesion_2", "sesion_3"],
            ["trabajo_1", "trabajo_2"],
        ),
    ]


@pytest.mark.parametrize(
    ("arguments", "attendance", "scores", "means"),
    [
        ((), [100, 66.7, None, None, 33.3], [100, 18.3333, 30, 5, None], (66.6667, 75)),
        (
            ("2024-02-20",),
            [100, 100, None, None, 50],
            [100, 25, 55, 5, None],
            (83.3333, 100),
        ),
        (
            (date(2024, 2, 20), 3, 2),
            [66.7, 66.7, None, None, 33.3],
            [61.6667, 18.3333, 30, 5, None],
            (55.5667, 50),
        ),
        ((None, 1, 1), [300, 200, None, None, 100], [100, 45, 55, 5, None], (200, 150)),
    ],
    ids=[
        "inferred",
        "cutoff shrinks the programme",
        "cutoff and declared size",
        "declared size too small",
    ],
)
def test_rates_and_scores(roster, logs, arguments, attendance, scores, means):
    base = build_monitoring_base(roster, logs, *arguments)
    assert get_column_values(base, "pct_asistencia") == attendance
    assert get_column_values(base, "complecion_min") == pytest.approx(scores, abs=1e-4)
    assert tuple(cohort_means(base).first()) == pytest.approx(means, abs=1e-4)


def test_cutoff_before_all_events_yields_no_item_columns(roster, logs):
    base = build_monitoring_base(roster, logs, "2024-01-01")
    assert base.columns[6:] == list(TRAILING_COLUMNS)
    assert rows(
        compact_base(base).select("id", "celdas_sesion", *TRAILING_COLUMNS[-3:])
    )[0] == (1, "", 10, "", "")


def test_empty_logs_yield_default_cells_and_null_summaries(spark, roster):
    student = (
        build_monitoring_base(roster, make_logs(spark), sessions=1, assignments=1)
        .where("id = 2")
        .first()
    )
    assert tuple(student)[6:] == (
        ABSENT,
        0,
        *[None] * 8,
        5,
        ["sesion_1"],
        ["trabajo_1"],
    )


def test_session_uses_earliest_event_and_assignment_counts_any_event(spark):
    sessions = [
        ("b", 1, 1, LIVE, "02-05"),
        ("a", 1, 1, ABSENT, "02-05"),
        ("c", 1, 2, LIVE, None),
        ("d", 1, 2, "JUSTIFICADA", "03-01"),
        ("e", 1, 3, None, "02-05"),
        ("f", 1, 3, LIVE, "02-06"),
        ("g", 1, 5, RECORDED, None),
    ]
    logs = make_logs(spark, sessions, [("t", 1, 1, False, None)])
    student = compact_base(build_monitoring_base(make_roster(spark, [1]), logs)).first()
    assert (
        student.celdas_sesion
        == f"{ABSENT}, JUSTIFICADA, {ABSENT}, {ABSENT}, {RECORDED}"
    )
    assert (
        student.celdas_trabajo,
        student.sesiones_asistidas,
        student.complecion_min,
    ) == ("1", 7, 8 + 50 + 5)


def test_pending_items_sort_numerically_and_rates_round_half_up(spark):
    logs = make_logs(spark, [("s", 1, 16, LIVE, "02-05")])
    student = build_monitoring_base(make_roster(spark, [1]), logs).first()
    assert student.sesiones_no_vistas == [f"sesion_{n}" for n in range(1, 16)]
    assert student.pct_asistencia == 6.3


def test_programme_size_is_inferred_from_large_item_number(spark):
    logs = make_logs(spark, [("s", 1, 1001, LIVE, "02-05")])
    student = compact_base(build_monitoring_base(make_roster(spark, [1]), logs)).first()
    assert student.celdas_sesion.split(", ") == [ABSENT] * 1000 + [LIVE]
    assert student.complecion_min == pytest.approx(5 + 40 / 1001)


def test_declared_programme_size_avoids_scanning_logs(roster, logs):
    unreadable_logs = logs.map(
        lambda log, track: log.repartition(1).where("assert_true(rand() > 1) IS NULL")
    )
    assert (
        "sesion_60"
        in build_monitoring_base(
            roster, unreadable_logs, sessions=60, assignments=45
        ).columns
    )


def test_string_timestamps_are_parsed_or_rejected(spark):
    def build_row(text):
        logs = make_logs(spark, [("s", 1, 1, LIVE, None)])
        string_ts_logs = logs.map(
            lambda log, track: log.selectExpr(
                "* EXCEPT (timestamp)", f"'{text}' AS timestamp"
            )
        )
        return build_monitoring_base(
            make_roster(spark, [1]), string_ts_logs, "2024-02-20", 1, 0
        ).first()

    for text in ("2024-02-05 09:00:00", "2024-02-05T09:00"):
        assert (build_row(text).sesion_1, build_row(text).ultima_actividad) == (
            LIVE,
            at("02-05 09:00"),
        )
    with pytest.raises(Exception, match="Unreadable time: 05/02/2024"):
        build_row("05/02/2024")


def test_extra_roster_columns_follow_identity_columns(roster, logs):
    base = build_monitoring_base(
        roster.selectExpr("'Mérida' AS `sede. local`", "* EXCEPT (email)"), logs
    )
    assert base.columns[:5] == [
        "id",
        "name",
        "username",
        "sede. local",
        "encuesta_inicial",
    ]
    assert compact_base(base).first()["sede. local"] == "Mérida"


def test_result_is_independent_of_partitioning(roster, logs):
    shuffled = Logs(*(log.repartition(5) for log in logs))
    assert rows(build_monitoring_base(roster.repartition(3), shuffled)) == rows(
        build_monitoring_base(roster, logs)
    )


@pytest.mark.parametrize(
    "cutoff",
    ["20/02/2024", "2024-02-30", "", "2024-02-20 10:00", datetime(2024, 2, 20, 10), 3],
)
def test_rejects_malformed_cutoff(roster, logs, cutoff):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        build_monitoring_base(roster, logs, cutoff)


def test_rejects_invalid_inputs(spark, roster, logs):
    with pytest.raises(ValueError, match="roster lacks.*encuesta_final"):
        build_monitoring_base(roster.drop("encuesta_final"), logs)
    with pytest.raises(ValueError, match="sesiones log lacks.*sesion_num"):
        build_monitoring_base(
            roster, logs._replace(sessions=logs.sessions.drop("sesion_num"))
        )
    with pytest.raises(ValueError, match="sesion_1 would clash"):
        build_monitoring_base(roster.selectExpr("*", "1 AS sesion_1"), logs)
    with pytest.raises(ValueError, match="declare the programme's size"):
        build_monitoring_base(
            roster, make_logs(spark, [("s", 1, 20240205, LIVE, "02-05")]), max_items=100
        )


def test_participation_report_counts_events_in_item_order(roster, logs):
    assert [tuple(row) for row in participation_report(roster, logs).collect()] == [
        ("sesion", 1, 3, 60.0, " 60.0%", "█" * 12),
        ("sesion", 2, 3, 60.0, " 60.0%", "█" * 12),
        ("sesion", 3, 1, 20.0, " 20.0%", "█" * 4),
        ("trabajo", 1, 2, 40.0, " 40.0%", "█" * 8),
        ("trabajo", 2, 1, 20.0, " 20.0%", "█" * 4),
    ]
    assert tuple(participation_report(roster.limit(0), logs).first()) == (
        "sesion",
        1,
        3,
        None,
        None,
        None,
    )


def test_detail_base_includes_only_items_present_in_logs(spark):
    sessions = [
        ("d1", 1, 1, LIVE, "02-05 09:00"),
        ("d2", 1, 3, ABSENT, "02-19 09:00"),
        ("d3", 2, 1, ABSENT, "02-04 09:00"),
        ("d4", 2, 3, RECORDED, "02-20 09:00"),
    ]
    assignments = [
        ("u1", 1, 1, True, "02-12 09:00"),
        ("u2", 2, 1, False, "02-21 09:00"),
    ]
    base = build_detail_base(
        make_roster(spark, [1, 2, 3]), make_logs(spark, sessions, assignments)
    )
    assert base.columns[6:13] == [
        "pregunta_3",
        *("sesion_1_tipo", "sesion_1_timestamp", "sesion_3_tipo", "sesion_3_timestamp"),
        *("trabajo_1_entregado", "trabajo_1_timestamp"),
    ]
    first, second, third = (row[7:] for row in rows(base))
    assert first[:6] == (
        LIVE,
        at("02-05 09:00"),
        ABSENT,
        at("02-19 09:00"),
        True,
        at("02-12 09:00"),
    )
    assert first[6:] == (1, 1, 0, 1, 50.0, 100.0, at("02-05 09:00"), at("02-19 09:00"))
    assert second[6:] == (1, 0, 1, 0, 50.0, 0.0, at("02-04 09:00"), at("02-21 09:00"))
    assert set(third) == {None}
