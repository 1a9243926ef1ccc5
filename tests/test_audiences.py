"""Test audience expressions over stored bitmaps against Python set operations."""

from __future__ import annotations

import operator
import random

import pytest

from cohortwatch import CourseTables, Programme
from cohortwatch.course import ABSENT, ASSIGNMENTS, LIVE, SESSIONS
from cohortwatch.plans.audiences import ROSTER, ParticipantSets, attended, submitted
from tests.support import (
    make_log,
    make_logs,
    make_roster,
    write_table_file,
    rows,
    unreadable,
)

SHORT_PROGRAMME = Programme(sessions=2, assignments=2)
IDS = [
    -(2**63),
    1 - 2**63,
    -65,
    -64,
    -1,
    *range(0, 130, 3),
    2**32,
    2**32 + 3,
    2**53 + 1,
    2**63 - 64,
    2**63 - 1,
]


def test_random_expressions_over_merged_batches_match_python_sets(
    spark, as_if_huge, tmp_path
):
    rng, statuses = random.Random(5), [LIVE, ABSENT]
    sessions = [
        ("s", rng.choice([None, *IDS]), rng.randint(0, 3), rng.choice(statuses), None)
        for _ in range(300)
    ]
    assignments = [
        ("t", rng.choice(IDS), 1, rng.choice([True, False, None]), None)
        for _ in range(40)
    ]
    enrolled = set(IDS) - {0, 63, -64}
    for batch_id, batch_slice in [
        (1, slice(20, None)),
        (2, slice(30)),
        (1, slice(20, None)),
        (3, slice(0)),
    ]:
        store = ParticipantSets(spark, str(tmp_path), SHORT_PROGRAMME)
        store.merge(
            batch_id, make_logs(spark, sessions[batch_slice], assignments[batch_slice])
        )

    leaves = [
        (ROSTER, enrolled),
        (submitted(1), {row[1] for row in assignments}),
        (submitted(2), set()),
    ]
    leaves += [
        (attended(item), {row[1] for row in sessions if row[2:4] == (item, LIVE)})
        for item in (1, 2)
    ]

    def make_random_expr(depth: int) -> tuple:
        if depth == 0:
            return rng.choice(leaves)
        set_op = rng.choice([operator.or_, operator.and_, operator.sub])
        return tuple(
            map(
                set_op,
                make_random_expr(depth - 1),
                make_random_expr(rng.randrange(depth)),
            )
        )

    audiences = {f"it's {i}": make_random_expr(i % 5) for i in range(40)}
    result_df = store.draw(
        {name: expr for name, (expr, _) in audiences.items()},
        make_roster(spark, enrolled),
    )
    expected = {name: members & enrolled for name, (_, members) in audiences.items()}
    assert rows(result_df) == sorted(
        (name, student, len(ids)) for name, ids in expected.items() for student in ids
    )


def test_reads_only_new_files_and_referenced_sets(spark, tmp_path):
    def write_sessions(file: str, *pairs):
        return write_table_file(
            tmp_path,
            "sesiones",
            make_log(spark, SESSIONS, [("e", *p, LIVE, None) for p in pairs]),
            file,
        )

    tables = CourseTables(spark, str(tmp_path))
    store = ParticipantSets(spark, f"{tmp_path}/out", SHORT_PROGRAMME)
    roster = make_roster(spark, [1, 2, 3])
    first_session = {"first": attended(1)}
    log_files = [
        write_table_file(tmp_path, "trabajos", make_log(spark, ASSIGNMENTS, [])),
        write_sessions("one", (1, 1), (3, 2)),
    ]
    store.catch_up(tables)
    write_sessions("two", (2, 1))
    with unreadable([*log_files, *tmp_path.glob("out/**/part=sesion_2/*.parquet")]):
        store.catch_up(tables)
        assert rows(store.draw(first_session, roster)) == [
            ("first", 1, 2),
            ("first", 2, 2),
        ]

    write_sessions("one", (3, 2))
    store.catch_up(tables)
    assert rows(store.draw(first_session, roster)) == [("first", 2, 1)]
    with pytest.raises(ValueError, match="sesion_3"):
        store.draw({"typo": ROSTER - attended(3)}, roster)
