"""Tests against hand-computed results for a synthetic course of five students.

The data covers edge cases: ties, null timestamps, duplicates, and timestamps exactly at a cutoff.
"""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortwatch import Programme
from cohortwatch.course import ABSENT, LIVE, RECORDED
from cohortwatch.jobs.catalogue import JOBS
from cohortwatch.reports import attendance, items, scores, tutoring
from tests.support import (
    assert_same_rows,
    at,
    get_column_values,
    make_logs,
    make_roster,
    rows,
)

START = "momento_0_inicio"
MIDDLE = "momento_1_medio"
LOW = "momento_2_pesimista"

ROSTER = [
    (1, "Ana", "a", "a@X.example ", True, None, 3, 1, 1),
    (2, "Beto", "b", "b@x.example", True, None, 3, 1, 0),
    (3, "Cruz", "c", None, False, None, 3, 0, 1),
    (4, "Dani", "d", "nobody", False, None, 99, None, 0),
    (5, None, "e", None, None, None, None, 0, 0),
]
# Fields: event ID, student ID, item number, value, event time, and received time (if different).
SESSIONS = [
    *[("a", 1, 1, LIVE, "02-05 09:00")] * 2,
    ("b", 1, 2, RECORDED, "02-12", "02-20"),
    ("c", 1, 4, LIVE, "02-19"),
    ("d", 1, 5, LIVE, "03-04"),
    ("f", 2, 1, LIVE, "02-05 09:00"),
    ("e", 2, 1, ABSENT, "02-05 09:00", "03-01"),
    ("h", 2, 2, LIVE, "02-11 23:59:59", "02-11"),
    ("g", 2, 2, ABSENT, None),
    ("z", 2, 3, "en vivo ", "02-18 12:00"),
    ("j", 9, 12, LIVE, "04-01 10:00"),
    ("k", None, 1, RECORDED, "02-05 09:30"),
    ("l", 3, 10, RECORDED, None),
]
ASSIGNMENTS = [
    ("p", 1, 1, True, "02-06 10:00"),
    ("q", 1, 1, False, "02-07 10:00"),
    ("r", 2, 2, False, "02-18 12:00"),
    ("s", 9, 0, True, None),
]
TABLES = {
    "estudiantes": ROSTER,
    "sesiones": [
        (*event[:4], at(event[4]), at(event[-1] or "04-20")) for event in SESSIONS
    ],
    "trabajos": [
        (*event[:4], at(event[4]), at(event[-1] or "04-20")) for event in ASSIGNMENTS
    ],
    "encuestas": [("u", 8, "final", None), ("v", 9, "otra", at("02-01"))],
    "inscripciones": [(1, 9)],
    "sesiones_escenario": [
        ("a", 1, 1, LIVE, at("02-05"), "base"),
        ("c", 1, 1, ABSENT, at("02-05"), "optimista"),
        ("b", 1, 1, LIVE, at("02-06"), "optimista"),
        ("d", 1, 2, RECORDED, None, "optimista"),
        ("e", 1, 1, LIVE, None, "unpaired"),
    ],
    "trabajos_escenario": [
        ("p", 1, 1, True, None, "base"),
        ("q", 4, 10, False, None, "optimista"),
    ],
    "sesiones_momento": [
        ("a", 1, 1, ABSENT, None, START),
        ("b", 2, 1, LIVE, None, START),
        ("c", 3, 1, LIVE, None, START),
        ("d", 1, 1, "JUSTIFICADA", None, MIDDLE),
        ("e", 2, 1, None, None, MIDDLE),
        ("f", 1, 4, RECORDED, None, MIDDLE),
        ("g", 1, 8, LIVE, None, LOW),
        ("h", 1, 9, LIVE, "2024-03-01T10:00:00", LOW),
    ],
    "trabajos_momento": [
        ("p", 1, 1, True, None, START),
        ("q", 1, 1, False, None, MIDDLE),
        *[("r", 1, 1, True, None, MIDDLE)] * 2,
        ("s", 1, 2, True, None, MIDDLE),
        ("t", None, 4, False, None, MIDDLE),
        ("u", 1, 5, True, None, MIDDLE),
    ],
    "lineas_csv": [
        *(
            ("f_a", *line)
            for line in enumerate(["x,y", "1,TRUE", "x,y", '"2",', "3", '"4,false'], 1)
        ),
        *(
            ("f_b", *line)
            for line in enumerate(
                ["y,z", "false,2024-02-05T09:00:00", "true,2024-02-30T09:00:00"], 1
            )
        ),
    ],
}

# Rule -> (violating rows, distinct students), for the attendance log and then the submission log.
EXPECTED_AUDIT = {
    "null_student": [(1, 0), (0, 0)],
    "unknown_student": [(1, 1), (1, 1)],
    "bad_item": [(1, 1), (1, 1)],
    "bad_value": [(3, 1), (2, 2)],
    "null_time": [(2, 2), (1, 1)],
    "outside_programme": [(1, 1), (0, 0)],
    "future_time": [(1, 1), (0, 0)],
    "repeated_row": [(1, 1), (0, 0)],
}

# Job name -> (filter on the job's output, expected rows).
WORKED_EXAMPLES = {
    "attendance_streaks": (
        "id <= 4",
        [
            (1, 2, 1, 5, 5, 1),
            (2, 1, 2, 8, 8, 0),
            (3, 1, 10, 9, 0, 0),
            (4, 0, None, 10, 10, 0),
        ],
    ),
    "attendance_transitions": (
        "sesion_num IN (1, 9, 10)",
        [
            (1, LIVE, RECORDED, 1, 1.0),
            (1, ABSENT, LIVE, 1, 0.25),
            (1, ABSENT, ABSENT, 3, 0.75),
        ]
        + [(9, ABSENT, RECORDED, 1, 0.2), (9, ABSENT, ABSENT, 4, 0.8)],
    ),
    "attendance_patterns": (
        "true",
        [
            ("SSSSSSSSSS", 2, 0.0, 1),
            ("VGSVVSSSSS", 1, 1.0, 2),
            ("SVSSSSSSSS", 1, 1.0, 2),
            ("SSSSSSSSSG", 1, 0.0, 2),
        ],
    ),
    # 2 of the 16 transitions from ABSENT go to LIVE; 1 of the 3 from LIVE goes to RECORDED.
    "attendance_forecast": (
        "sesion_num <= 7",
        [(6, LIVE, 5 / 8), (6, RECORDED, 0.0), (6, ABSENT, 35 / 8)]
        + [(7, LIVE, 35 / 64), (7, RECORDED, 5 / 24), (7, ABSENT, 245 / 64 + 10 / 24)],
    ),
    "attendance_grid": (
        "estudiante_id IN (2, 9)",
        [
            (2, 1, ABSENT, "e"),
            (2, 1, LIVE, "f"),
            (2, 2, ABSENT, "g"),
            (2, 2, LIVE, "h"),
            (2, 3, "en vivo ", "z"),
        ]
        + [(2, session, ABSENT, None) for session in range(4, 13)],
    ),
    "delivery_grid": (
        "estudiante_id IN (1, 2, 9)",
        [
            (1, 1, 1, "p"),
            (1, 1, 1, "q"),
            (1, 2, 0, None),
            (2, 1, 0, None),
            (2, 2, 1, "r"),
        ],
    ),
    "delivery_by_attendance": (
        "item_num <= 3",
        [
            (1, LIVE, 1, 1, 1.0, 5.0),
            (1, ABSENT, 4, 0, 0.0, 0.0),
            (2, RECORDED, 1, 0, 0.0, 0.0),
        ]
        + [
            (2, LIVE, 1, 1, 1.0, 5.0),
            (2, ABSENT, 3, 0, 0.0, 0.0),
            (3, ABSENT, 5, 0, 0.0, None),
        ],
    ),
    "retention_funnel": (
        "item_num <= IF(kind = 'sesion', 4, 2)",
        [
            ("sesion", 1, 1, 1, 1, 0, 0.2),
            ("sesion", 2, 2, 1, 1, 1, 1.0),
            ("sesion", 3, 0, 0, 0, 0, 0.0),
        ]
        + [
            ("sesion", 4, 1, 0, 0, 0, None),
            ("trabajo", 1, 1, 1, 1, 1, 0.2),
            ("trabajo", 2, 1, 0, 1, 1, 0.0),
        ],
    ),
    "item_correlation": (
        "item_a = 'sesion_1' AND item_b IN ('sesion_2', 'sesion_3', 'trabajo_1', 'trabajo_2')",
        [
            ("sesion_1", "sesion_2", 1, 2, 0.5, 3 / 24**0.5),
            ("sesion_1", "sesion_3", 0, 1, 0.0, None),
        ]
        + [
            ("sesion_1", "trabajo_1", 1, 1, 1.0, 1.0),
            ("sesion_1", "trabajo_2", 0, 2, 0.0, -0.25),
        ],
    ),
    "weekly_cohort_retention": (
        "true",
        [
            (date(2024, 2, 5), week, active, 2, active / 2)
            for week, active in ((0, 2), (1, 2), (2, 1), (4, 1))
        ],
    ),
    "rolling_active_students": (
        "true",
        [
            (date(2024, 2, 5), 2, 2, 2, 2),
            (date(2024, 3, 4), 1, 1, 0, 2),
            (date(2024, 4, 1), 1, 1, 1, 3),
        ]
        + [(date(2024, 2, day), 1, 2, 0, 2) for day in (6, 7, 11, 12, 18, 19)],
    ),
    "activity_heatmap": (
        "true",
        [
            (LIVE, 1, 9, 2, 2, 1 / 3),
            (LIVE, 1, 0, 2, 1, 1 / 3),
            (LIVE, 7, 23, 1, 1, 1 / 6),
            (LIVE, 1, 10, 1, 1, 1 / 6),
        ]
        + [(RECORDED, 1, 0, 1, 1, 0.5), (RECORDED, 1, 9, 1, 0, 0.5)]
        + [
            ("trabajo", day, hour, 1, 1, 1 / 3)
            for day, hour in ((2, 10), (3, 10), (7, 12))
        ],
    ),
    "pending_reminders": (
        "id = 1",
        [
            (1, item, "Ana", "a@X.example ", at(due), days, 6)
            for item, due, days in (
                ("sesion_3", "02-17 16:46:40", 15),
                ("sesion_5", "03-01 00:33:20", 2),
                ("trabajo_2", "02-11 12:53:20", 21),
                ("trabajo_3", "02-17 16:46:40", 15),
                ("trabajo_4", "02-23 20:40:00", 9),
                ("trabajo_5", "03-01 00:33:20", 2),
            )
        ],
    ),
    "at_risk_students": (
        "id <= 3",
        [
            (
                2,
                "Beto",
                "b@x.example",
                "gone_quiet",
                at("02-18 12:00"),
                14,
                "trabajo",
                2,
            ),
            (3, "Cruz", None, "never_started", None, None, None, None),
        ],
    ),
    # Student 2 can no longer earn credit for sessions 1 and 3, but can still submit the final survey.
    "completion_outlook": (
        "true",
        [(1, 27.0, 72.0, 100.0, "keep_up"), (2, 14.0, 64.0, 92.0, "catch_up")]
        + [(3, 5.0, 50.0, 95.0, "catch_up"), (5, 0.0, 50.0, 95.0, "catch_up")],
    ),
    "score_distribution": (
        "true",
        [
            (0, 2, 4, 0.5, 0.5, 0.0),
            (10, 1, 2, 0.25, 1.0, 1.0),
            (30, 1, 1, 0.25, 4.0, 1.0),
        ],
    ),
    "scenario_comparison": (
        "id IN (1, 2, 4)",
        [
            ("optimista", 1, 19, 14, 1, 2),
            ("optimista", 2, 5, 5, 0, 0),
            ("optimista", 4, None, None, 1, 0),
        ],
    ),
    "late_event_restatement": ("true", [(1, 1, 0, 23, 27), (2, 0, 1, 18, 14)]),
    "rate_inflation": (
        "true",
        [
            (1, "sesion", 5, 4, 0, 0, 1, 50.0, 40.0),
            (2, "sesion", 5, 2, 3, 0, 0, 50.0, 20.0),
        ]
        + [
            (1, "trabajo", 2, 1, 1, 0, 0, 20.0, 10.0),
            (2, "trabajo", 1, 0, 1, 0, 0, 10.0, 0.0),
        ],
    ),
    "misspelt_status_impact": ("true", [(2, 1, 14.0, 18.0)]),
    "stage_reconciliation": (
        f"from_label = '{START}'",
        [
            (START, MIDDLE, "sesion", n, 1, outcome)
            for n, outcome in enumerate(("gained", "lost", "vanished"), 1)
        ],
    ),
    "repeated_cells": (
        "true",
        [
            ("sesion", 1, 1, 2, 1, LIVE, LIVE, False),
            ("sesion", 2, 1, 2, 2, ABSENT, LIVE, True),
        ]
        + [
            ("sesion", 2, 2, 2, 2, LIVE, ABSENT, True),
            ("trabajo", 1, 1, 2, 2, "true", "false", True),
        ],
    ),
    "unknown_students": (
        "true",
        [
            (8, 0, 0, 1, None, None, False),
            (9, 1, 1, 1, at("02-01"), at("04-01 10:00"), True),
        ],
    ),
    "log_quality_audit": (
        "true",
        [
            (kind, rule, violations, students, total, violations / total)
            for rule, counts in EXPECTED_AUDIT.items()
            for (kind, total), (violations, students) in zip(
                (("sesion", 13), ("trabajo", 4)), counts
            )
        ],
    ),
    "programme_size": (
        "escenario = ''",
        [
            ("sesiones", "", 12, 7, "1, 2, 3, 4, 5, 10, 12", 5),
            ("trabajos", "", 2, 3, "0, 1, 2", 0),
        ],
    ),
    "table_profile": (
        "table_name = 'sesiones' AND ordinal IN (1, 4, 5)",
        [
            ("sesiones", "evento_id", 1, "string", 13, 6, 0, 12),
            ("sesiones", "tipo_asistencia", 4, "string", 13, 6, 0, 4),
            ("sesiones", "timestamp", 5, "timestamp_ntz", 13, 6, 2, 8),
        ],
    ),
    "survey_segment_means": (
        "answer_1 = 'ALL' AND answer_3 = 'ALL'",
        [
            ("ALL", "ALL", "ALL", 5, 3, 110 / 3, 15.0),
            ("ALL", "ALL", "x.example", 2, 2, 50.0, 15.0),
        ]
        + [("ALL", "ALL", "NONE", 3, 1, 10.0, None)],
    ),
    "student_summary": (
        "true",
        [
            (1, 5, 4, 1, 2, 41.7, 100.0, at("02-05 09:00"), at("03-04")),
            (2, 5, 2, 0, 1, 41.7, 50.0, at("02-05 09:00"), at("02-18 12:00")),
            (3, 1, 0, 1, None, 8.3, None, None, None),
            (9, 1, 1, 0, 1, 8.3, 50.0, at("04-01 10:00"), at("04-01 10:00")),
        ],
    ),
    "expected_participation": (
        "escenario = 'optimista' AND item_num IN (1, 10)",
        [
            ("optimista", kind, item, count, count / 5, target, count / 5 / target)
            for kind, item, count, target in (
                ("sesion", 1, 4, 1.0),
                ("sesion", 10, 1, 0.2964 * 1.3),
                ("trabajo", 1, 1, 0.78),
                ("trabajo", 10, 0, 0.2959 * 1.3),
            )
        ],
    ),
    "expected_participation_by_stage": (
        "kind = 'sesion'",
        [
            (START, "sesion", 1, 3, 2, 2 / 3, 0.8, 5 / 6),
            (MIDDLE, "sesion", 1, 2, 1, 0.5, 0.8, 0.625),
        ]
        + [
            (MIDDLE, "sesion", 4, 1, 1, 1.0, 0.45, 1 / 0.45),
            (LOW, "sesion", 8, 1, 1, 1.0, 0.196, 1 / 0.196),
        ],
    ),
    "assignment_slots": (
        "evento_id >= 'r'",
        [
            ("r", MIDDLE, 1, 1, True, 1, 2, True, False),
            ("s", MIDDLE, 1, 2, True, 3, 4, False, True),
        ]
        + [
            ("t", MIDDLE, None, 4, False, 8, 8, False, False),
            ("u", MIDDLE, 1, 5, True, None, None, None, None),
        ],
    ),
    "csv_schema_inference": (
        "true",
        [
            ("f", "x", 1, 0, 2, 0, 0, 0, "bigint"),
            ("f", "y", 2, 1, 0, 3, 0, 0, "boolean"),
        ]
        + [("f", "z", 1, 0, 0, 0, 1, 1, "string")],
    ),
    # Each raking pass ends on submission status: two students have submitted (like respondent 1) and three have not.
    "final_survey_weights": ("true", [(1, 2.0), (3, 3.0)]),
    "pivot_sessions": ("id = 3", [(3, *[ABSENT] * 9, RECORDED, ABSENT, ABSENT)]),
    "pivot_assignments": ("id = 2", [(2, 0, 1)]),
    "pivot_sessions_detail": (
        f"escenario = '{LOW}'",
        [(LOW, 1, *[None] * 4, LIVE, None, LIVE, at("03-01 10:00"))],
    ),
}


@pytest.fixture(scope="module")
def worked_course(tmp_path_factory, empty_course) -> str:
    data_dir = tmp_path_factory.mktemp("worked-course")
    for name, table_rows in TABLES.items():
        schema = pq.read_schema(f"{empty_course}/{name}.parquet")
        records = [dict(zip(schema.names, row)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_job_returns_expected_rows(spark, worked_course, name):
    condition, expected = WORKED_EXAMPLES[name]
    actual = rows(JOBS[name](spark, worked_course).where(condition))
    assert_same_rows(sorted(actual, key=repr), sorted(expected, key=repr))


@pytest.mark.parametrize(
    ("pass_mark", "outlooks"),
    [
        (27, ["passed", "keep_up", "keep_up", "keep_up"]),
        (95, ["catch_up", "out_of_reach", "catch_up", "catch_up"]),
    ],
)
def test_unrecoverable_sessions_can_make_pass_mark_unreachable(
    spark, worked_course, pass_mark, outlooks
):
    assert (
        get_column_values(
            JOBS["completion_outlook"](spark, worked_course, pass_mark=pass_mark),
            "outlook",
        )
        == outlooks
    )


def test_frequent_itemsets_match_brute_force_including_min_support_boundary(spark):
    rng = Random(4)
    pending = [
        sorted(rng.sample(range(1, 11), rng.randint(0, 6))) for _ in range(60)
    ] + [range(1, 8)]
    events = [
        (f"{n}-{i}", n, i, True, None)
        for n, basket in enumerate(pending)
        for i in range(1, 11)
        if i not in basket
    ]
    counts = Counter(
        itemset
        for basket in pending[:60]
        for size in range(1, 7)
        for itemset in combinations(basket, size)
    )
    expected = [
        (", ".join(f"trabajo_{i}" for i in key), len(key), n, n / 60)
        for key, n in counts.items()
        if n >= 3
    ]
    roster = make_roster(spark, range(61))
    logs = make_logs(spark, (), events)
    actual = items.frequent_pending_sets(roster, logs, Programme(0, 10), min_done=4)
    assert rows(actual) == sorted(expected) and 3 in counts.values()


def test_progress_reports_handle_long_programme(spark):
    long_course = Programme(sessions=70, assignments=40)
    roster = make_roster(spark, [1])
    sessions = [(f"s{n}", 1, n, LIVE, "02-06") for n in range(1, 71) if n != 66]
    logs = make_logs(
        spark, sessions, [(f"t{n}", 1, n, True, "02-06") for n in range(1, 40)]
    )
    reminders = tutoring.pending_reminders(roster, logs, "2024-04-01", long_course)
    assert rows(reminders.select("item_name")) == [("sesion_66",), ("trabajo_40",)]
    assert rows(attendance.attendance_streaks(roster, logs.sessions, long_course)) == [
        (1, 65, 1, 1, 0, 1)
    ]
    assert rows(items.retention_funnel(roster, logs, long_course))[69] == (
        "sesion",
        70,
        1,
        0,
        0,
        1,
        None,
    )
    assert get_column_values(
        scores.score_ranking(roster, logs, long_course), "score"
    ) == [pytest.approx(40 * 69 / 70 + 53.75)]
