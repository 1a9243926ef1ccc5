"""Test source mixing against hand-computed targets and the guarantees of pivotal rounding."""

import math
import random
from collections import Counter, defaultdict
from functools import partial, reduce

import pytest

from cohortwatch.llm import jobs, jobs_sql, mixing
from cohortwatch.llm.mixing import mix_sources, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, get_data_dir


def assert_near_targets(plan, sources):
    by_source = defaultdict(list)
    for row, source in zip(plan, sources, strict=True):
        by_source[source].append(row)
    for rows in by_source.values():
        target, rate = rows[0]["target"], rows[0]["target"] / max(
            rows[0]["source_size"], 1
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )
        assert all(
            abs(row["copies"] - rate) < 1 and row["copies"] <= 3
            for row in rows
            if row["size"]
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # In code point order, the weights are Z 1, a 2, b 3, é 1 and null 2. Of the 1,000-word budget, b can supply
    # 30 and é none. Redistribution puts null above its cap of 360, so Z and a split the remaining 610.
    sizes = {"a": 400, "Z": 470, "b": 10, "é": 0, None: 120}
    sources = [source for source, size in sizes.items() for _ in range(size // 10 or 1)]
    texts = ["word " * 10 if sizes[source] else None for source in sources]
    plan = records(plan_mix(documents(spark, texts, sources=sources), (1, 2, 3)))
    targets = {source: row["target"] for source, row in zip(sources, plan)}
    assert targets == pytest.approx(
        {"Z": 610 / 3, "a": 1220 / 3, "b": 30, "é": 0, None: 360}
    )
    assert_near_targets(plan, sources)


def test_deep_tree_sampling_is_unbiased_by_length_and_independent_of_partitioning(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(mixing, "FAN_IN", 16)
    rng = random.Random(1)
    sizes = rng.choices([1, 40], k=6000)
    sources = rng.choices(["hot", "cold", "unnamed"], [8, 1, 1], k=6000)
    docs = documents(spark, ["w " * size for size in sizes], sources=sources)
    plan = records(plan_mix(docs, {"hot": 1, "cold": 1}, share=0.5))
    assert_near_targets(plan, sources)
    assert not any(
        row["copies"] for row, source in zip(plan, sources) if source == "unnamed"
    )
    for size in (1, 40):
        rows = [
            row
            for row, source in zip(plan, sources)
            if source == "hot" and row["size"] == size
        ]
        rate = rows[0]["target"] / rows[0]["source_size"]
        assert sum(row["copies"] for row in rows) / len(rows) == pytest.approx(
            rate, abs=0.03
        )
    assert (
        records(plan_mix(docs.repartition(5), {"hot": 1, "cold": 1}, share=0.5)) == plan
    )


def test_deep_tree_pivotal_rounding_matches_python_reference(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    sizes = random.Random(2).choices(range(1, 50), k=150)
    docs = documents(spark, ["w " * size for size in sizes])
    # The reference uses Spark only for random values: each document's key and its uniform draw at each level.
    draws_expr = "transform(sequence(0, 3), level -> shiftrightunsigned(xxhash64(level, key), 11) / pow(2, 53)) AS draws"
    random_values = records(
        docs.selectExpr("doc_id", f"{mixing._key(7)} AS key").selectExpr(
            "*", draws_expr
        )
    )
    mass = [size * (math.pi / 2 - 1) for size in sizes]

    def round_pair(left, right, level):
        gain = min(sizes[left] - mass[left], mass[right])
        loss = min(sizes[right] - mass[right], mass[left])
        delta = (
            gain
            if random_values[right]["draws"][level] < loss / (gain + loss)
            else -loss
        )
        mass[left], mass[right] = mass[left] + delta, mass[right] - delta
        return left if 1e-9 < mass[left] < sizes[left] - 1e-9 else right

    pending = {
        doc_id: random_values[doc_id]["key"] % math.ceil(150 / 4)
        for doc_id in range(150)
    }
    for level in range(4):
        groups = defaultdict(list)
        for doc_id in sorted(
            pending,
            key=lambda doc_id: (sizes[doc_id], random_values[doc_id]["key"]),
            reverse=True,
        ):
            groups[pending[doc_id]].append(doc_id)
        pending = {
            reduce(partial(round_pair, level=level), group): branch // 4
            for branch, group in groups.items()
        }
    plan = records(plan_mix(docs, [1], share=math.pi / 2, seed=7))
    assert [row["copies"] for row in plan] == [
        1 + round(doc_mass / size) for doc_mass, size in zip(mass, sizes)
    ]


def test_last_document_rounds_up_at_exactly_one_half(spark):
    assert [
        row["copies"]
        for row in records(plan_mix(documents(spark, ["two words"]), [1], share=0.5))
    ] == [1]


def test_mix_matches_planned_copies_for_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 50_000, "twice over", "twice over", "no id"]
    sources = [None, "a"] * 5 + ["b", "a", "a", None]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(11), 99, 99, None], sources)
    )
    plan = records(plan_mix(docs, [1]))
    mixed = mix_sources(docs, [1])
    assert [row["size"] for row in plan] == [len(split_words(text)) for text in texts]
    assert [row["copies"] for row in plan] == [0] * 3 + [3] * 7 + [1] + [3] * 3
    assert mixed.dtypes == docs.dtypes
    expected = Counter(row["doc_id"] for row in plan for _ in range(row["copies"]))
    assert Counter(row["doc_id"] for row in records(mixed)) == expected


def test_job_matches_sql_sizes_and_meets_targets(spark):
    plan = jobs.source_mix(spark, get_data_dir("sf0.01"))
    assert_matches_sql(
        plan.select("doc_id", "size", "source_size"),
        jobs_sql.SOURCE_SIZES,
        get_data_dir("sf0.01"),
    )
    rows = records(plan)
    assert_near_targets(rows, [row["source_size"] for row in rows])


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert not records(plan_mix(documents(spark, []), (1, 2)))
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), (1, -2))
