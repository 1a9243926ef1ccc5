"""Test conversation repair against brute-force search and a pure-Python reference. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product
from operator import add

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwatch.llm.conversations import repair_conversations, hash_transcripts
from cohortwatch.llm.turn_alignment import (
    EditCosts,
    align_segment,
    find_min_cost_alignment,
)
from cohortwatch.runtime import literal_table, session_settings
from tests.llm.chats import min_cost_edits, reference_repair
from tests.llm.corpora import with_conflicting_columns
from tests.support import rows

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "agent", "Tool", "", None]
TEXTS = [
    None,
    "",
    " \n",
    "Yes.",
    "Yes.",
    "Why? \t",
    "cut of",
    "😀",
    "no\xa0",
    "Stop!\n",
]


def run_alignment(
    role_codes: str, errors: str, segment_size: int, costs: EditCosts = EditCosts()
) -> tuple[int, str]:
    starts = range(0, len(role_codes), segment_size)
    segments = [
        align_segment(
            role_codes[i : i + segment_size],
            errors[i : i + segment_size],
            i == 0,
            costs,
        )
        for i in starts
    ]
    cost, scripts = find_min_cost_alignment(segments, costs)
    return cost, "".join(scripts)


def brute_force_edits(role_codes: str, errors: str) -> tuple[int, str]:
    """Find the cheapest edit script that satisfies the grammar, trying all with up to two insertions per position."""
    grammar = re.compile("(s?(ua)+)?")
    valid_prefix = re.compile("s?(ua)*u?")
    insertions = [
        ("I" * len(roles), roles, 3 * len(roles))
        for roles in ("", "u", "a", "ua", "au")
    ]
    steps = [insertions]
    for role_code, error in zip(role_codes, errors):
        penalty = 3 * (error == "t")
        non_delete_edits = [
            ("K", role_code, penalty),
            ("R", "u", 3 + penalty),
            ("R", "a", 3 + penalty),
        ]
        steps += [
            [("D", "", 4), *(non_delete_edits if error in "t-" else [])],
            insertions,
        ]
    candidates = [("", "", 0)]
    for choices in steps:
        extended = (
            tuple(map(add, candidate, choice))
            for candidate in candidates
            for choice in choices
        )
        candidates = [
            candidate for candidate in extended if valid_prefix.fullmatch(candidate[1])
        ]
    return min(
        (cost, script) for script, roles, cost in candidates if grammar.fullmatch(roles)
    )


def test_all_short_conversations_match_brute_force():
    for length in (1, 2, 3):
        for role_codes, errors in product(
            product("sua?", repeat=length), product("-tb", repeat=length)
        ):
            role_codes = "".join(role_codes)
            errors = "".join(errors)
            assert (
                run_alignment(role_codes, errors, 3)
                == run_alignment(role_codes, errors, 1)
                == brute_force_edits(role_codes, errors)
            )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("uauasx"), st.sampled_from("---ttbd")),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 60),
    st.one_of(
        st.just(EditCosts()),
        st.builds(EditCosts, *[st.integers(1, 7)] * 3, st.integers(0, 7)),
    ),
)
def test_banded_segmented_alignment_matches_reference(turns, segment_size, costs):
    role_codes, errors = map("".join, zip(*turns))
    assert run_alignment(role_codes, errors, segment_size, costs) == min_cost_edits(
        role_codes, errors, costs
    )


def test_repairs_duplicate_truncated_and_wrong_role_turns(spark):
    turns = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi.")] * 2,
        (4, "user", "Are you"),
        (5, "user", "Well?"),
    ]
    result = repair_conversations(
        literal_table(spark, [(1, *turn) for turn in turns], SCHEMA)
    )
    assert rows(result.report) == [(1, 2, 0, 1, 1, 3, 11, "KKDDR")]
    assert [row[2:] for row in rows(result.turns)] == [
        ("system", "Be brief.", "K"),
        ("user", "Hi.", "K"),
        ("assistant", "Well?", "R"),
    ]


@pytest.mark.parametrize("segment_turns", [7, 512])
def test_edge_case_and_large_conversations_match_reference(
    spark, as_if_huge, segment_turns
):
    rng = random.Random(segment_turns)

    def make_turn(turn_limit: int) -> tuple:
        text = rng.choice([rng.choice(TEXTS), f"Line {rng.random()}."])
        return rng.choice([None, *range(-1, turn_limit)]), rng.choice(ROLES), text

    chats = {
        conv_id: [make_turn(6) for _ in range(rng.randint(1, 9))]
        for conv_id in [None, -(2**63), *range(120)]
    }
    chats |= {
        500: [make_turn(1500) for _ in range(1200)],
        501: [(3, "user", "Again.")] * 700,
    }
    chats[502] = [(0, "user", "long " * 200_000 + "?"), (None, "system", "First.")]
    df = literal_table(
        spark,
        [(conv_id, *row) for conv_id, chat in chats.items() for row in chat],
        SCHEMA,
    )
    df = (
        with_conflicting_columns(df)
        .selectExpr("*", "1 AS place", "2 AS fault")
        .repartition(5)
    )

    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(
        spark, no_coalesce_conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result = repair_conversations(df, segment_turns=segment_turns)
        digests = dict(rows(hash_transcripts(result.turns)))
    report = {row[0]: row[1:] for row in rows(result.report)}
    turns = rows(result.turns)
    assert report.keys() == chats.keys()
    for conv_id, chat in chats.items():
        expected_metrics, expected_turns = reference_repair(chat)
        assert report[conv_id] == expected_metrics
        assert [row[1:] for row in turns if row[0] == conv_id] == [
            (i, *turn) for i, turn in enumerate(expected_turns)
        ]
        transcript = "\n".join(f"{role}:{text}" for role, text, _ in expected_turns)
        assert digests.get(conv_id) == (
            hashlib.sha256(transcript.encode()).hexdigest() if expected_turns else None
        )


def test_tied_turns_with_common_prefix_stay_distinct_and_sort_deterministically(spark):
    turns = [(1, 0, "user", f"{'Well, ' * 50}{suffix}.") for suffix in [*range(6), 3]]
    forward, backward = (
        repair_conversations(literal_table(spark, data, SCHEMA))
        for data in (turns, turns[::-1])
    )
    assert rows(forward.turns) == rows(backward.turns) and rows(
        forward.report.select("duplicate")
    ) == [(1,)]
    assert {text for (text,) in rows(forward.turns.select("text"))} - {""} == {
        text for *_, text in turns
    }


def test_empty_input_returns_empty_output(spark):
    result = repair_conversations(literal_table(spark, [], SCHEMA))
    assert (
        rows(result.report)
        == rows(result.turns)
        == rows(hash_transcripts(result.turns))
        == []
    )
