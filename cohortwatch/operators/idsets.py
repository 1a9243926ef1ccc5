"""Exact sets of 64-bit ids stored as sparse bitmap tables, supporting union, intersection and difference.

An id's upper 58 bits are its `word` index, and its lower six are its offset in that word's `bits`. Empty words are
omitted, so an isolated id costs two numbers; Spark's built-in bitmap aggregates would use 4 KB and do not support
difference. Merging words with OR is order-independent and idempotent, and set operations map to bitwise operations.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs, is_in, literal


@dataclass(frozen=True)
class IdSet:
    """An expression over named sets. Combine them with `|`, `&` and `-`."""

    bits: str
    names: frozenset[str] = frozenset()

    @classmethod
    def named(cls, name: str) -> IdSet:
        """Reference a set by name. A name with no bitmap words evaluates to the empty set."""
        return cls(f"set_{name.encode().hex()}", frozenset([name]))

    def __or__(self, other: IdSet) -> IdSet:
        return IdSet(f"({self.bits} | {other.bits})", self.names | other.names)

    def __and__(self, other: IdSet) -> IdSet:
        return IdSet(f"({self.bits} & {other.bits})", self.names | other.names)

    def __sub__(self, other: IdSet) -> IdSet:
        return IdSet(f"({self.bits} & ~{other.bits})", self.names | other.names)


def any_of(sets: Iterable[IdSet]) -> IdSet:
    """Return the union of any number of sets."""
    return _combine_sets(" | ", [IdSet("0L"), *sets])


def all_of(first: IdSet, *others: IdSet) -> IdSet:
    """Return the intersection of one or more sets."""
    return _combine_sets(" & ", [first, *others])


def to_bitmap_words(members: DataFrame) -> DataFrame:
    """Encode (`name`, `id`) rows as (`name`, `word`, `bits`) bitmap rows. Null ids are ignored."""
    by_word = members.where("id IS NOT NULL").groupBy(
        "name", *exprs("shiftright(CAST(id AS BIGINT), 6) AS word")
    )
    return by_word.agg(*exprs("bit_or(shiftleft(1L, CAST(id & 63 AS INT))) AS bits"))


def evaluate(words: DataFrame, expressions: Mapping[str, IdSet]) -> DataFrame:
    """Evaluate the named expressions to bitmap words in one shuffle. Rows for the same set and word are merged."""
    names = sorted(any_of(expressions.values()).names)
    agg_exprs = (
        f"bit_or(IF(name = {literal(name)}, bits, 0L)) AS {IdSet.named(name).bits}"
        for name in names
    )
    pivoted = (
        words.where(is_in("name", names))
        .groupBy("word")
        .agg(*exprs("count(*)", *agg_exprs))
    )
    structs = ", ".join(
        f"struct({literal(name)}, word, {id_set.bits})"
        for name, id_set in expressions.items()
    )
    array_expr = f"CAST(array({structs}) AS ARRAY<STRUCT<name STRING, word BIGINT, bits BIGINT>>)"
    return pivoted.selectExpr(f"inline({array_expr})").where("bits <> 0")


def to_members(words: DataFrame) -> DataFrame:
    """Decode bitmap words into one (`name`, `id`) row per set member."""
    offsets_expr = (
        "explode(filter(sequence(0, 63), place -> getbit(bits, place) = 1)) AS place"
    )
    return words.selectExpr("name", "word", offsets_expr).selectExpr(
        "name", "shiftleft(word, 6) | place AS id"
    )


def _combine_sets(sql_operator: str, sets: list[IdSet]) -> IdSet:
    return IdSet(
        f"({sql_operator.join(id_set.bits for id_set in sets)})",
        reduce(operator.or_, (id_set.names for id_set in sets)),
    )
