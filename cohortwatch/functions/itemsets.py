"""Item sets represented as sorted arrays of item numbers, supporting programmes of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from cohortwatch.course import ABSENT, LIVE, RECORDED

EMPTY_ITEMSET = "CAST(array() AS ARRAY<INT>)"


def build_itemset(items: Iterable[int], predicate: Callable[[int], str]) -> str:
    """Build the set of items that satisfy `predicate`, which may return an aggregate expression."""
    members = ", ".join(f"IF({predicate(item)}, {item}, 0)" for item in items)
    return f"array_remove(array({members}), 0)" if members else EMPTY_ITEMSET


def coalesce_itemset(itemset: str) -> str:
    """Replace a null set with the empty set."""
    return f"coalesce({itemset}, {EMPTY_ITEMSET})"


def has(itemset: str, item: str | int) -> str:
    """Check whether a set contains an item."""
    return f"array_contains({itemset}, {item})"


def count_only_in(itemset: str, other: str) -> str:
    """Count the items in `itemset` that are not in `other`."""
    return f"size(array_except({itemset}, {other}))"


def session_state(session: str | int) -> str:
    """Derive a session's attendance state from a row's `live` and `recorded` sets."""
    return (
        f"CASE WHEN {has('live', session)} THEN '{LIVE}' "
        f"WHEN {has('recorded', session)} THEN '{RECORDED}' ELSE '{ABSENT}' END"
    )
