"""Test the interval overlap and edit-distance joins against brute-force Python references. All names are synthetic."""

from __future__ import annotations

import random
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from cohortwatch.course import LIVE
from cohortwatch.jobs.quality import signup_name_match
from cohortwatch.operators import similarity
from cohortwatch.operators.overlaps import with_concurrency
from cohortwatch.operators.similarity import nearest_texts
from cohortwatch.reports.activity import concurrent_visits
from cohortwatch.reports.signups import match_signup_names
from cohortwatch.runtime import literal_table, session_settings
from tests.support import at, make_logs, make_roster, rows, get_data_dir

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def nearest(query: str | None, targets: set, limit: int) -> list[tuple]:
    candidates = (
        text
        for text in targets
        if query and text and abs(len(text) - len(query)) <= limit
    )
    distances = {
        text: distance(query, text)
        for text in candidates
        if len(set(query) - set(text)) <= limit
    }
    min_distance = min([limit, *distances.values()])
    return [
        (query, text, min_distance)
        for text, edits in distances.items()
        if edits == min_distance
    ]


@pytest.mark.parametrize("bin_width", [3, 64])
def test_overlap_counts_and_peak_concurrency_match_brute_force(
    spark, as_if_huge, bin_width
):
    rng = random.Random(bin_width)
    starts = [
        rng.choice([0, rng.randrange(-300, 300), rng.randrange(-300, 300)])
        for _ in range(400)
    ]
    intervals = [
        (start, start + rng.choice([0, 0, 1, 5, 40, 700])) for start in starts
    ] + [(-(2**62), 2**62)]
    intervals_df = literal_table(
        spark, [*intervals, (None, 3), (5, 4)], "row bigint, first bigint"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        result = with_concurrency(intervals_df, "row", "first", bin_width)

    concurrency = {
        instant: sum(low <= instant <= high for low, high in intervals)
        for instant in range(-300, 1000)
    }
    assert rows(result) == sorted(
        (
            start,
            end,
            sum(low <= end and start <= high for low, high in intervals) - 1,
            max(
                count
                for instant, count in concurrency.items()
                if start <= instant <= end
            ),
        )
        for start, end in intervals
    )


def test_visits_sharing_only_an_endpoint_overlap(spark):
    sessions = [
        ("a", 1, 1, LIVE, "03-09 23:50"),
        ("b", 1, 1, LIVE, "03-10 00:20"),
        ("c", 2, 1, LIVE, "03-10 00:20"),
    ]
    sessions += [
        ("d", 3, 1, LIVE, "03-10 00:00"),
        ("e", None, 1, LIVE, "03-10 00:00"),
        ("f", 4, 1, LIVE, None),
    ]
    assert rows(
        concurrent_visits(
            make_logs(spark, sessions, [("g", 1, 1, False, "03-10 00:50:00.000001")])
        )
    ) == [
        (1, at("03-09 23:50"), at("03-10 00:20"), 2, 2),
        (1, at("03-10 00:50:00.000001"), at("03-10 00:50:00.000001"), 0, 1),
        (2, at("03-10 00:20"), at("03-10 00:20"), 1, 2),
        (3, at("03-10 00:00"), at("03-10 00:00"), 1, 2),
    ]


@pytest.mark.parametrize(("limit", "intact_grams"), [(2, 5), (3, 1)])
def test_nearest_texts_match_brute_force(spark, as_if_huge, limit, intact_grams):
    rng = random.Random(limit)
    alphabet = "abcé 漢😀"

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet, "x", "y"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    targets = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, 16)] * 5 + [40, 41, 300]
    ]
    queries = [
        *(add_typos(text) for text in targets for _ in range(8)),
        "x",
        "xy",
        "xyx",
        "",
        None,
    ]
    targets += [*targets[7:8] * 50, "", None]
    tables = (
        literal_table(spark, zip(texts), "text string") for texts in (queries, targets)
    )
    expected = sorted(
        pair for query in set(queries) for pair in nearest(query, set(targets), limit)
    )
    assert rows(nearest_texts(*tables, limit, intact_grams)) == expected
    assert {edits for _, _, edits in expected} == set(range(limit + 1))


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000000"])
def test_signatures_are_never_broadcast(spark, monkeypatch, broadcast_bytes):
    plans = []
    original_materialize = similarity.materialize

    def capture_plan(table, purpose):
        plans.append(table._jdf.queryExecution().executedPlan().toString())
        return original_materialize(table, purpose)

    monkeypatch.setattr(similarity, "materialize", capture_plan)
    tables = (
        literal_table(spark, zip(texts), "text string")
        for texts in (["eva nunez"], ["ana nunez", "bo"])
    )
    with session_settings(spark, {"spark.cohortwatch.broadcastBytes": broadcast_bytes}):
        assert rows(nearest_texts(*tables, 2)) == [("eva nunez", "ana nunez", 2)]
    search_plans = [plan for plan in plans if "levenshtein" in plan]
    assert len(search_plans) == 2 and not any(
        "BroadcastExchange" in plan for plan in search_plans
    )


def test_multi_pass_search_finds_matches_within_two_edits_without_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "SIGNATURES_PER_PASS", 100_000)

    def generate_edits(texts: set[str]) -> set[str]:
        splits = [
            (text[:i], text[i + deleted :])
            for text in texts
            for i in range(len(text) + 1)
            for deleted in (0, 1)
        ]
        return {
            prefix + char + suffix for prefix, suffix in splits for char in ("", "x")
        }

    targets = {"q", "rst", "uvwyz01", "abcdefghijklmnop"}
    queries = generate_edits(generate_edits(targets))
    tables = (
        literal_table(spark, zip(texts), "text string") for texts in (queries, targets)
    )
    assert rows(nearest_texts(*tables, 2)) == sorted(
        pair for query in queries for pair in nearest(query, targets, 2)
    )


def test_signup_matching_handles_duplicate_names_ties_and_own_accounts(
    spark, as_if_huge
):
    names = {
        1: "Ana  Núñez ",
        2: "ANA NÚÑEZ",
        3: "Eva Núñez",
        4: None,
        5: " ",
        6: "Bo",
        7: "김 민",
    }
    cases = [
        ((2, "ana", "nunez"), (1, 0, 2, True)),
        ((3, " Ána", "Nuñez"), (1, 0, 2, False)),
        ((3, "Ava", "Núñez"), (1, 1, 3, True)),
        ((None, "Evita", "Núñez"), (3, 2, 1, False)),
        ((3, "Evitas", "Núñez"), (None, None, 0, False)),
        ((4, None, "Bo"), (None, None, 0, False)),
        ((5, "", ""), (None, None, 0, False)),
        ((5, "", "Xy"), (6, 2, 1, False)),
        ((7, "김", "미"), (7, 1, 1, True)),
    ]
    schema = "solicitud_id bigint, estudiante_id bigint, nombre string, apellido string"
    signups_df = literal_table(
        spark, [(i, *form) for i, (form, _) in enumerate(cases)], schema
    )
    matched_df = match_signup_names(make_roster(spark, names, name=names), signups_df)
    assert rows(matched_df) == [
        (i, form[0], *expected) for i, (form, expected) in enumerate(cases)
    ]


def test_signup_matching_on_shared_dataset_matches_brute_force(spark):
    def normalize(*parts: str | None) -> str:
        decomposed = unicodedata.normalize(
            "NFD", "" if None in parts else " ".join(parts)
        )
        unaccented = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        return re.sub(" +", " ", unaccented.lower()).strip(" ")

    data_dir = get_data_dir("sf0.01")
    ids_by_name = {}
    expected = []
    for student in pq.read_table(f"{data_dir}/estudiantes.parquet").to_pylist():
        ids_by_name.setdefault(normalize(student["name"]), []).append(student["id"])
    for form in pq.read_table(f"{data_dir}/inscripciones.parquet").to_pylist():
        pairs, own_id = (
            nearest(normalize(form["nombre"], form["apellido"]), set(ids_by_name), 2),
            form["estudiante_id"],
        )
        matched_ids = [
            student_id for _, name, _ in pairs for student_id in ids_by_name[name]
        ]
        best_match = (min(matched_ids), pairs[0][2]) if matched_ids else (None, None)
        expected.append(
            (
                form["solicitud_id"],
                own_id,
                *best_match,
                len(matched_ids),
                own_id in matched_ids,
            )
        )
    assert rows(signup_name_match(spark, data_dir)) == sorted(expected)


def test_empty_signups_return_no_matches(spark, empty_course):
    assert rows(signup_name_match(spark, empty_course)) == []
