"""Test the skew-aware operators for correctness against brute force and for partition balance."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pytest

from cohortwatch.operators.asof import asof_join
from cohortwatch.operators.components import connected_components
from cohortwatch.operators.percentiles import exact_percentiles
from cohortwatch.operators.skew import (
    fits_broadcast,
    approx_frequent_values,
    find_hot_keys,
    lookup_join,
)
from cohortwatch.operators.spans import merge_spans, aggregate_spans_by_slot
from cohortwatch.runtime import literal_table, session_settings
from tests.support import rows

START = datetime(2024, 3, 10)


@pytest.fixture
def skewed(spark):
    """Return 90,000 rows: a third with key 7, a third with a null key, and the rest with unique keys."""
    return spark.range(0, 90_000, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN 1000 + id END AS key"
    )


def test_find_hot_keys_returns_keys_above_row_threshold(skewed, as_if_huge):
    assert find_hot_keys(skewed, "key") == [7]
    assert find_hot_keys(skewed.limit(0), "key") == []


def test_approx_frequent_values_stay_within_error_bound(spark):
    values_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "IF(id % 50 < 3, id % 50, id + 100) AS key"
    )
    estimates = {
        row.key: row
        for row in approx_frequent_values(values_df, "key", top=200).collect()
    }
    for key in (0, 1, 2):
        assert 4000 <= estimates[key].n_rows < 4000 + 200_000 / 200
        assert estimates[key].total_rows == 200_000


def test_fits_broadcast_uses_measured_table_size(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(
        spark.range(1000).selectExpr("repeat(STRING(id), 50000) AS text")
    )
    assert fits_broadcast(spark.range(1).selectExpr("array(id) AS ids"))
    assert not fits_broadcast(
        spark.range(1000).selectExpr("array_repeat(id, 5000) AS ids")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_huge, how):
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    assert rows(lookup_join(skewed, lookup_df, ["key"], how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, as_if_huge
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            skewed, spark.range(5000).selectExpr("id AS key", "-id AS value"), ["key"]
        )
        joined_rows = rows(joined_df.selectExpr("spark_partition_id()", "key", "value"))
    for hot_key in (7, None):
        assert (
            max(
                Counter(
                    partition_id
                    for partition_id, key, _ in joined_rows
                    if key == hot_key
                ).values()
            )
            < 30_000 / 2
        )


@pytest.mark.parametrize("heavy", [(), (1,), (1, 2, 3, 4)])
def test_asof_join_matches_brute_force(spark, heavy):
    rng = Random(3)

    def generate_rows(size: int) -> list[tuple]:
        times = [
            None,
            *(START + timedelta(minutes=minute) for minute in range(0, 200, 2)),
        ]
        return [
            (row_id, rng.choice([1, 1, 1, 2, 3, None]), rng.choice(times))
            for row_id in range(size)
        ]

    probes = generate_rows(300)
    facts = generate_rows(80)

    def find_latest_fact(key, time) -> int | None:
        candidates = [
            (t, n)
            for n, k, t in facts
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    expected = [(row_id, find_latest_fact(key, time)) for row_id, key, time in probes]
    tables = [
        literal_table(spark, records, "number int, key int, time timestamp_ntz")
        for records in (probes, facts)
    ]
    joined_df = asof_join(
        *tables, key="key", time="time", payload=["number"], heavy=heavy
    )
    assert rows(joined_df.selectExpr("number", "match.number AS fact")) == expected


def test_spans_match_brute_force_and_merge_incrementally(spark):
    rng, max_gap = Random(5), timedelta(minutes=30)
    events = [
        (
            rng.randrange(3),
            START
            + timedelta(
                minutes=15 * rng.randrange(150), microseconds=rng.choice([0, 0, 1])
            ),
        )
        for _ in range(200)
    ]
    expected = []
    for student, time in sorted(events):
        if (
            expected
            and expected[-1][0] == student
            and time - expected[-1][2] <= max_gap
        ):
            expected[-1] = (*expected[-1][:2], time, expected[-1][3] + 1)
        else:
            expected.append((student, time, time, 1))

    def build_spans(batch):
        events_df = literal_table(
            spark, batch, "estudiante_id int, timestamp timestamp_ntz"
        )
        return merge_spans(
            aggregate_spans_by_slot(events_df, max_gap, {"n": "true"}), max_gap
        )

    assert rows(build_spans(events)) == expected
    assert (
        rows(
            merge_spans(
                build_spans(events[:120]).unionByName(build_spans(events[120:])),
                max_gap,
            )
        )
        == expected
    )


def test_percentiles_are_exact_over_full_bigint_range(spark):
    rng = Random(8)
    groups = {
        "wide": [
            -(2**63),
            2**63 - 1,
            *(rng.randint(-(2**63), 2**63 - 1) for _ in range(198)),
        ],
        "ties": [rng.choice([-65537, -65536, -1, 0, 65535, 65536]) for _ in range(101)],
        "single": [42],
    }
    percentiles = (1, 50, 90, 99, 100)
    values_df = literal_table(
        spark,
        [(name, v) for name, group in groups.items() for v in group],
        "name string, v bigint",
    )
    expected = [
        (name, percentile, sorted(group)[math.ceil(len(group) * percentile / 100) - 1])
        for name, group in groups.items()
        for percentile in percentiles
    ]
    assert rows(exact_percentiles(values_df, "name", "v", percentiles)) == sorted(
        expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    edges_df = literal_table(
        spark, [*chain, *star, *cycle, (5000, 5000), (5001, None)], "a bigint, b bigint"
    )
    nodes_by_component = {}
    for node, component in rows(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [-3, -2, -1],
        list(range(301)),
        list(range(1000, 1200)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
