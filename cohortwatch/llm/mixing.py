"""Resample sources to target weights using pivotal sampling (dependent rounding).

A source's target gives each of its documents the same expected number of copies. The integer part is
always included, and the fractional parts are rounded jointly (Deville and Tillé, "Unequal probability
sampling without replacement through a splitting method", 1998): mass, in words, is randomly transferred between
two undecided documents, preserving both expectations and their sum, until one is selected or rejected.
The other is paired with the next document, and each group's undecided document moves up an aggregation tree.

All steps use built-in Spark functions, and group sizes are limited by the tree's fan-in.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame

from cohortwatch.functions.draws import DEFAULT_SEED
from cohortwatch.functions.sql import exprs, literal_list, literal
from cohortwatch.llm.corpus import (
    DOC_ID_EXPR,
    ROW_KEY,
    TEXT_EXPR,
    WORD_PATTERN,
    wrap_rows_in_struct,
    let,
    workspace,
)
from cohortwatch.operators.skew import LookupTable, lookup_join
from cohortwatch.runtime import materialize

FAN_IN = 64
SOURCE = "CAST(source AS STRING)"

Weights = Sequence[float] | Mapping[str | None, float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Args:
        docs: Documents with a `source` column. Null is treated as a regular source.
        weights: Weights by source name, defaulting to 0; or a sequence of weights assigned round-robin
            to the sources in code point order, nulls last.
        share: Target size of the mix, as a multiple of the corpus word count.
        max_copies: Maximum copies per document. A source's shortfall is redistributed among the
            other sources by weight.
        seed: Random seed. Sampling depends only on the seed and the rows, not on row order or partitioning.

    Returns `doc_id`, `size` (words), the source's `source_size` and `target`, `taken` (words) and
    `copies`. Each source's last undecided document is rounded half up, so the source misses its target by
    at most half that document's size. Rows with the same id, source and text count as one document and get
    the same copy count. Texts without words have size 0 and are never sampled; long texts only need a word count.
    Null and duplicate ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    with workspace(docs.sparkSession) as persist_result:
        plan = _compute_copy_counts(docs, weights, share, max_copies, seed)
        columns = (
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
        )
        return persist_result(plan.selectExpr(*columns), "mix-plan")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replicate each row by its `plan_mix` copy count, preserving all columns. Empty input gives empty output."""
    with workspace(docs.sparkSession) as persist_result:
        plan = _compute_copy_counts(docs, weights, share, max_copies, seed)
        copy_counts = persist_result(
            plan.where("copies > 0").select("key", "copies").distinct(), "mix-copies"
        )
    sampled_docs = lookup_join(
        wrap_rows_in_struct(docs, _key(seed)), copy_counts, ["key"], "inner"
    )
    return sampled_docs.selectExpr("inline(array_repeat(row, copies))")


def _key(seed: int) -> str:
    return f"xxhash64({seed}, {ROW_KEY}, {SOURCE})"


def _compute_copy_counts(
    docs: DataFrame, weights: Weights, share: float, max_copies: int, seed: int
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0 or share < 0 or max_copies < 1:
        raise ValueError(
            "A mix needs weights and a share that are not negative, and at least one copy"
        )
    doc_sizes = docs.selectExpr(
        f"{DOC_ID_EXPR} AS doc_id",
        f"{SOURCE} AS source",
        f"xxhash64({SOURCE}) AS source_key",
        f"{_key(seed)} AS key",
        f"CAST(regexp_count({TEXT_EXPR}, {WORD_PATTERN}) AS BIGINT) AS size",
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    sources = doc_sizes.groupBy("source", "source_key").agg(
        *exprs("sum(size) AS source_size", f"ceil(count(*) / {FAN_IN}) AS leaves")
    )
    targets, leaves = _compute_source_targets(
        _attach_source_weights(sources, weights), share, max_copies
    )
    doc_rates = targets.onto(doc_sizes.drop("source"), "source_key")
    extra_copies = LookupTable.of(
        _sample_extra_copies(doc_rates, leaves).selectExpr("key", "1 AS extra"),
        "rounded-up",
    )
    return extra_copies.onto(doc_rates, "key").selectExpr(
        "*", "IF(size > 0, CAST(floor(rate) AS INT) + coalesce(extra, 0), 0) AS copies"
    )


def _attach_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a `weight` column. Ranking uses a distributed sort because the sources may be millions of hosts."""
    if isinstance(weights, Mapping):
        cases = " ".join(
            f"WHEN source <=> {'NULL' if name is None else literal(name)} THEN {literal(float(weight))}"
            for name, weight in weights.items()
        )
        return materialize(
            sources.selectExpr("*", f"CASE {cases} ELSE 0D END AS weight"), "sources"
        )

    sorted_sources = sources.orderBy(sources["source"].asc_nulls_last())
    indexed_sources = sorted_sources.selectExpr(
        "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS number"
    )
    indexed_sources = materialize(indexed_sources, "sources")
    partitions = sorted(
        indexed_sources.groupBy("part")
        .agg(*exprs("min(number) AS first", "count(*) AS n"))
        .collect()
    )
    offsets = [0] * (partitions[-1].part + 1 if partitions else 1)
    for partition, preceding_rows in zip(
        partitions, accumulate((partition.n for partition in partitions), initial=0)
    ):
        offsets[partition.part] = preceding_rows - partition.first
    index_expr = (
        f"CAST((number + array({literal_list(offsets)})[part]) % {len(weights)} AS INT)"
    )
    return indexed_sources.selectExpr(
        *sources.columns,
        f"array({literal_list(map(float, weights))})[{index_expr}] AS weight",
    )


def _compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> tuple[LookupTable, int]:
    """Return each source's `target` and sampling `rate`, and the maximum leaf count of any source's tree.

    Uses water-filling: raise the words per unit of weight until no additional source reaches its capacity.
    """
    level = 0.0
    capacity_expr = f"{max_copies}D * source_size"
    while True:
        is_capped = f"{capacity_expr} <= weight * {literal(level)}"
        ((remaining_words, uncapped_weight, leaves),) = sources.selectExpr(
            f"{literal(float(share))} * sum(source_size) - sum(IF({is_capped}, {capacity_expr}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
            "coalesce(max(leaves), 1)",
        ).collect()
        if not uncapped_weight or remaining_words / uncapped_weight <= level:
            break
        level = remaining_words / uncapped_weight
    targets = sources.selectExpr(
        "source_key",
        "source_size",
        "leaves",
        f"least({capacity_expr}, weight * {literal(level)}) AS target",
        "coalesce(try_divide(target, source_size), 0) AS rate",
    )
    return LookupTable.of(targets, "source-targets"), leaves


def _sample_extra_copies(doc_rates: DataFrame, leaves: int) -> DataFrame:
    """Return the `key` of each document whose fractional copy count is rounded up.

    Each candidate is a struct of its `size`, `key` and currently allocated `mass` in words.
    """
    candidates = (
        doc_rates.where("size > 0 AND rate > floor(rate)")
        .groupBy("source_key", "key", "leaves", "rate")
        .agg(*exprs("sum(size) AS size"))
        .selectExpr(
            "source_key",
            "pmod(key, leaves) AS branch",
            "struct(size, key, size * (rate % 1) AS mass) AS it",
        )
    )
    selected_dfs = []
    while True:
        # Sort by descending size so that the document left undecided tends to be small.
        groups = candidates.groupBy("source_key", "branch").agg(
            *exprs("sort_array(collect_list(it), false) AS field")
        )
        outcomes = groups.selectExpr(
            "source_key",
            "branch",
            f"{_pivotal_sampling_expr('field', len(selected_dfs))} AS outcome",
        )
        selected_dfs.append(outcomes.selectExpr("explode_outer(outcome.won) AS key"))
        candidates = outcomes.selectExpr(
            "source_key", f"branch DIV {FAN_IN} AS branch", "outcome.open AS it"
        )
        if leaves == 1:
            break
        leaves = math.ceil(leaves / FAN_IN)
    selected_dfs.append(
        candidates.selectExpr("IF(2 * it.mass >= it.size, it.key, NULL) AS key")
    )
    return reduce(DataFrame.union, selected_dfs).where("key IS NOT NULL")


def _pivotal_sampling_expr(candidates_col: str, level: int) -> str:
    """Build SQL that reduces a candidate array to one undecided candidate (`open`) and the selected keys (`won`).

    In each pair, the receiver takes the combined mass, capped at its size. It is chosen with a
    probability that preserves each candidate's expected mass.
    """

    def build_state_expr(candidate: str, mass: str, selected_keys: str) -> str:
        return f"struct(struct({candidate}.size AS size, {candidate}.key AS key, {mass} AS mass) AS open, {selected_keys} AS won)"

    selected_state = build_state_expr(
        "giver", "total - receiver.size", "concat(state.won, array(receiver.key))"
    )
    merge_expr = let(
        f"IF(total >= receiver.size, {selected_state}, {build_state_expr('receiver', 'total', 'state.won')})",
        total="state.open.mass + rival.mass",
        low="greatest(0, total - rival.size)",
        high="least(total, state.open.size)",
        draw=f"shiftrightunsigned(xxhash64({level}, rival.key), 11) / {2**53}D",
        holds="draw * (high - low) < state.open.mass - low",
        receiver="IF(holds, state.open, rival)",
        giver="IF(holds, rival, state.open)",
    )
    initial_state = f"struct(get({candidates_col}, 0) AS open, CAST(array() AS ARRAY<BIGINT>) AS won)"
    state_type = "STRUCT<open: STRUCT<size: BIGINT, key: BIGINT, mass: DOUBLE>, won: ARRAY<BIGINT>>"
    return f"aggregate(slice({candidates_col}, 2, size({candidates_col})), CAST({initial_state} AS {state_type}), (state, rival) -> {merge_expr})"
