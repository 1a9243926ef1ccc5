"""A skew-tolerant as-of join, for inputs where one key accounts for much of both tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwatch.functions.sql import exprs, is_in
from cohortwatch.functions.times import time_bucket
from cohortwatch.operators.logs import union_all
from cohortwatch.operators.skew import find_hot_keys, salted_join

SLOT_WIDTH = timedelta(minutes=5)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    payload: Sequence[str],
    heavy: Sequence = (),
) -> DataFrame:
    """Match each left row to the latest right row with the same key, at or before its time.

    Adds a `match` struct with the right row's `time` and `payload`. Ties on time go to the greatest
    payload. Null keys and times never match.

    Both sides are unioned, sorted per key and forward-filled, which avoids a range join. The hot keys
    in `heavy` are split into time slots sorted by separate tasks, each seeded with the latest right
    row from earlier slots. Their left rows are matched once per distinct time and attached with a
    salted join, because clock resets can give any number of them the same timestamp.
    """
    has_key_and_time = f"{key} IS NOT NULL AND {time} IS NOT NULL"
    is_hot_key = is_in(key, heavy)
    slot_expr = f"IF({is_hot_key}, {time_bucket(time, SLOT_WIDTH)}, 0) AS _slot"
    regular_left = left.where(f"{has_key_and_time} AND NOT ({is_hot_key})").selectExpr(
        "*", slot_expr, "true AS _asks"
    )
    valid_right = right.where(has_key_and_time).selectExpr(
        key, time, slot_expr, f"struct({time}, {', '.join(payload)}) AS match"
    )

    parts = [
        _forward_fill_matches(
            regular_left, valid_right.where(f"NOT ({is_hot_key})"), key=key, time=time
        ),
        left.where(f"NOT ({has_key_and_time})"),
    ]
    if heavy:
        hot_left = left.where(f"{has_key_and_time} AND {is_hot_key}").selectExpr(
            "*", f"xxhash64({key}, {time}) AS _moment"
        )
        distinct_times = hot_left.selectExpr(
            "_moment", key, time, slot_expr, "true AS _asks"
        ).distinct()
        hot_right = (
            valid_right.where(is_hot_key)
            .groupBy(key, "_slot", time)
            .agg(*exprs("max(match) AS match"))
        )
        matches = _forward_fill_matches(
            distinct_times,
            hot_right,
            _get_latest_before_slots(hot_right, distinct_times, key),
            key=key,
            time=time,
        )
        joined = salted_join(
            hot_left,
            matches,
            ["_moment", key, time],
            "inner",
            find_hot_keys(hot_left, "_moment"),
        )
        parts.append(joined.drop("_moment"))
    return union_all(parts)


def _forward_fill_matches(*parts: DataFrame, key: str, time: str) -> DataFrame:
    running_window = (
        Window.partitionBy(key, "_slot")
        .orderBy(time, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all(parts)
        .withColumn("match", F.max("match").over(running_window))
        .where("_asks")
        .drop("_slot", "_asks")
    )


def _get_latest_before_slots(right: DataFrame, left: DataFrame, key: str) -> DataFrame:
    """Return the latest right row before each slot. The number of slots per key is bounded by the time range."""
    slots = union_all([right, left.select(key, "_slot").distinct()]).groupBy(
        key, "_slot"
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slots.agg(*exprs("max(match) AS match")).withColumn(
        "match", F.max("match").over(preceding_window)
    )
