"""Repair chat transcripts into an optional system turn followed by user/assistant pairs.

Turns are sorted and assigned position IDs once, using range partitioning so that long conversations can span
partitions. Repair planning then shuffles only two characters per turn: the role initial and the fault code.
Bounded-length segments are aligned in parallel (see `turn_alignment`), the minimum-cost combination is selected for
each conversation, and the edits are joined back to the text by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs, literal
from cohortwatch.llm.arrays import WHITESPACE
from cohortwatch.llm.corpus import TEXT_EXPR
from cohortwatch.llm.turn_alignment import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    EditCosts,
    align_segment,
    find_min_cost_alignment,
)
from cohortwatch.operators.skew import LookupTable
from cohortwatch.runtime import (
    SHUFFLE_CLEANUP_CONF,
    materialize,
    session_settings,
    temporary_steps,
)

SEGMENT_TURNS = 512
SEGMENT_CACHE_SIZE = 4096
# Spark collects a sample of sort keys on the driver, so keys hold only a text prefix of this length and a hash.
SORT_KEY_CHARS = 64
# Use zstd because the ordered and repaired tables each store a full copy of the text.
COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
REPORT_COLUMNS = ("conv_id", "gaps", *FAULT_CODES, "illegal")

ALIGNMENTS_TYPE = pa.list_(
    pa.struct(
        {
            "follows": pa.string(),
            "leaves": pa.string(),
            "cost": pa.int64(),
            "audit": pa.string(),
        }
    )
)
AUDIT_CHUNKS_TYPE = pa.list_(
    pa.struct(
        {"first_place": pa.int64(), "first_turn": pa.int64(), "audit": pa.string()}
    )
)


class RepairResult(NamedTuple):
    """A per-conversation data quality report and the repaired turns.

    Attributes:
        report: One row per `conv_id`, with counts of missing turn numbers (`gaps`), turns whose first fault is
            `blank`, `duplicate` or `truncated`, and `illegal` role transitions, plus the repair's `cost` and `audit`.
        turns: `conv_id`, zero-based `turn`, `role`, `text`, and the `edit` that produced the turn: K (keep),
            R (reassign role) or I (insert).
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_turns: int = SEGMENT_TURNS,
) -> RepairResult:
    """Repair conversations at minimum edit cost, given a DataFrame of `conv_id`, `turn`, `role` and `text`.

    A turn is blank if it contains only whitespace, a duplicate if its role and text appeared earlier, and truncated
    if it doesn't end in `.`, `!` or `?`. Blank and duplicate turns are always deleted. Roles are compared by their
    first character, and inserted turns have empty text. Cost ties resolve to the alphabetically first audit string.

    Null turn numbers sort first. Rows with the same turn number are ordered by role, then by the first
    `SORT_KEY_CHARS` characters of text, then by a hash of the full text. A null role or text is treated as empty, so
    the turn is assigned a new role or deleted. Repeated rows count as duplicates, and rows with a null `conv_id` form
    one conversation. Extra columns are ignored, and empty input produces empty output. Text can be any length, as it
    is only hashed and passed through. Each conversation's audit is a single value, and selecting it takes about ten
    bytes per turn. All other work is split into segments of `segment_turns` turns, which does not affect the result.
    """
    with session_settings(
        turns_df.sparkSession, SHUFFLE_CLEANUP_CONF | COMPRESSION_CONF
    ), temporary_steps() as retain:
        ordered_df = materialize(_order_turns(turns_df), "ordered-turns")
        plans_df = retain(
            materialize(
                _plan_repairs(
                    _align_segments(_build_segments(ordered_df, segment_turns), costs),
                    costs,
                ),
                "repair-plans",
            )
        )
        repaired_df = retain(
            materialize(_apply_repairs(ordered_df, plans_df), "repaired-turns")
        )
    report_df = plans_df.selectExpr(
        *REPORT_COLUMNS, "cost", "array_join(pieces.audit, '') AS audit"
    )
    return RepairResult(report_df, repaired_df)


def hash_transcripts(turns_df: DataFrame) -> DataFrame:
    """Return a `sha256` per `conv_id`, streaming its `role:text` lines in `turn` order without collecting them."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_digest_batch(hashers: dict) -> pa.RecordBatch:
            columns = [
                list(hashers),
                [hasher.hexdigest() for hasher in hashers.values()],
            ]
            return pa.record_batch(
                columns, pa.schema({"conv_id": pa.int64(), "sha256": pa.string()})
            )

        pending_hashers = {}
        for batch in filter(len, batches):
            hashers = pending_hashers
            for conv_id, rows in groupby(
                zip(batch["conv_id"].to_pylist(), _to_list(batch["line"])),
                lambda row: row[0],
            ):
                lines = b"\n".join(line for _, line in rows)
                if conv_id in hashers:
                    hashers[conv_id].update(b"\n" + lines)
                else:
                    hashers[conv_id] = hashlib.sha256(lines)
            pending_hashers = dict([hashers.popitem()])
            yield build_digest_batch(hashers)
        yield build_digest_batch(pending_hashers)

    line_expr = f"CAST(concat(coalesce(role, ''), ':', {TEXT_EXPR}) AS BINARY) AS line"
    lines_df = turns_df.selectExpr(
        "CAST(conv_id AS BIGINT) AS conv_id", "turn", line_expr
    )
    sorted_df = (
        lines_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "line")
        .drop("turn")
    )
    return sorted_df.mapInArrow(hash_batches, "conv_id long, sha256 string")


def _order_turns(turns_df: DataFrame) -> DataFrame:
    """Sort turns and add an increasing position ID (`place`), a content hash and a row-level fault code."""
    sort_columns = ("conv_id", "turn", "role")
    typed_df = turns_df.selectExpr(
        "CAST(conv_id AS BIGINT) AS conv_id",
        "CAST(turn AS BIGINT) AS turn",
        "coalesce(CAST(role AS STRING), '') AS role",
        f"{TEXT_EXPR} AS text",
        "spark_partition_id() AS salt",
    )
    last_char_expr = f"right(rtrim({literal(WHITESPACE.decode())}, text), 1)"
    keyed_df = typed_df.selectExpr(
        "*",
        f"left(text, {SORT_KEY_CHARS}) AS opening",
        "xxhash64(conv_id, role, text) AS content",
    )
    return keyed_df.orderBy(*sort_columns, "opening", "content", "salt").selectExpr(
        *sort_columns,
        "text",
        "monotonically_increasing_id() AS place",
        "content",
        f"CASE WHEN {last_char_expr} = '' THEN '{BLANK}' WHEN {last_char_expr} IN ('.', '!', '?') THEN '{SOUND}' "
        f"ELSE '{TRUNCATED}' END AS fault",
    )


def _build_segments(ordered_df: DataFrame, segment_turns: int) -> DataFrame:
    """Group each conversation's consecutive turns into segments, encoding `initials` and `faults` as strings."""
    grouped_by_content = ordered_df.where(f"fault <> '{BLANK}'").groupBy("content")
    duplicates_df = (
        grouped_by_content.agg(*exprs("min(place) AS original", "count(*) AS n"))
        .where("n > 1")
        .drop("n")
    )
    turn_codes_expr = "struct(place, IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial, "
    turn_codes_expr += f"IF(place > original, '{DUPLICATE}', fault) AS fault)"
    # `place` holds the partition ID in its upper bits and the row index within the partition in its lower 33 bits.
    segment_offset_expr = f"place % {2**33} % {segment_turns}"
    return (
        LookupTable.of(duplicates_df, "repeated-turns")
        .onto(ordered_df, "content")
        .groupBy("conv_id", *exprs(f"place - {segment_offset_expr} AS block"))
        .agg(
            *exprs(
                f"sort_array(collect_list({turn_codes_expr})) AS letters",
                "collect_set(turn) AS numbers",
            )
        )
        .selectExpr(
            "conv_id",
            "struct(letters[0].place AS first_place, array_min(numbers) AS lowest, array_max(numbers) AS highest, "
            "size(numbers) AS n_numbers, array_join(letters.initial, '') AS initials, "
            "array_join(letters.fault, '') AS faults, letters[0].place > block AS opens) AS segment",
        )
    )


def _align_segments(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_align = lru_cache(SEGMENT_CACHE_SIZE)(
            partial(align_segment, costs=costs)
        )
        for batch in batches:
            fields = (
                _to_list(batch["segment"].field(name))
                for name in ("initials", "faults", "opens")
            )
            yield batch.append_column(
                "alignments", pa.array(map(cached_align, *fields), ALIGNMENTS_TYPE)
            )

    alignments_expr = "CAST(NULL AS ARRAY<STRUCT<follows string, leaves string, cost long, audit string>>) AS alignments"
    return segments_df.mapInArrow(
        align_batches, segments_df.selectExpr("*", alignments_expr).schema
    )


def _plan_repairs(aligned_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each conversation's report metrics, repair `cost`, output turn count and audit chunks (`pieces`)."""

    def select_alignments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment_alignments = batch["alignments"].flatten()
            alignments = _regroup_items(
                list(zip(*map(_to_list, segment_alignments.flatten().flatten()))),
                segment_alignments,
            )
            total_costs = []
            turn_counts = []
            audit_chunks = []
            for segments, start_positions in zip(
                _regroup_items(alignments, batch["alignments"]),
                _to_list(batch["places"]),
            ):
                cost, audits = find_min_cost_alignment(segments, costs)
                turn_offsets = [
                    0,
                    *accumulate(len(audit) - audit.count("D") for audit in audits),
                ]
                total_costs.append(cost)
                turn_counts.append(turn_offsets[-1])
                audit_chunks.append(list(zip(start_positions, turn_offsets, audits)))
            plan_columns = [
                pa.array(total_costs, pa.int64()),
                pa.array(turn_counts, pa.int64()),
                pa.array(audit_chunks, AUDIT_CHUNKS_TYPE),
            ]
            yield pa.record_batch(
                [*batch.select(REPORT_COLUMNS).columns, *plan_columns],
                [*REPORT_COLUMNS, "cost", "n_turns", "pieces"],
            )

    overlap_count_expr = "size(filter(segments, (segment, i) -> segment.lowest = get(segments, i - 1).highest))"
    distinct_count_expr = f"aggregate(segments.n_numbers, 0L, (total, n) -> total + n) - {overlap_count_expr}"
    turn_span_expr = "CAST(array_max(segments.highest) AS DECIMAL(20)) - array_min(segments.lowest) + 1"
    conversations_df = (
        aligned_df.groupBy("conv_id")
        .agg(*exprs("sort_array(collect_list(struct(segment, alignments))) AS parts"))
        .selectExpr(
            "conv_id", "parts.segment AS segments", "parts.alignments AS alignments"
        )
        .selectExpr(
            "*",
            "array_join(segments.initials, '') AS initials",
            "array_join(segments.faults, '') AS faults",
        )
        .selectExpr(
            "conv_id",
            f"try_cast(coalesce({turn_span_expr} - ({distinct_count_expr}), 0) AS BIGINT) AS gaps",
            *(
                f"CAST(regexp_count(faults, '{code}') AS BIGINT) AS {name}"
                for name, code in FAULT_CODES.items()
            ),
            "length(regexp_replace(initials, 's(?=u)|u(?=a)|a(?=u)', '')) - 1L AS illegal",
            "segments.first_place AS places",
            "alignments",
        )
    )
    metrics_schema = ", ".join(
        f"{name} long" for name in (*REPORT_COLUMNS, "cost", "n_turns")
    )
    audit_chunks_schema = (
        "pieces array<struct<first_place long, first_turn long, audit string>>"
    )
    return conversations_df.mapInArrow(
        select_alignments, f"{metrics_schema}, {audit_chunks_schema}"
    )


def _apply_repairs(ordered_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Apply the repair plans. The last turn is the assistant's, so new roles follow from the remaining turn count."""

    def count_prior_edits(excluding: str) -> str:
        return f"length(replace(left(audit, step), '{excluding}'))"

    edits_df = (
        plans_df.selectExpr("conv_id", "n_turns", "inline(pieces)")
        .repartition("first_place")
        .selectExpr("*", "posexplode(split(audit, '')) AS (step, edit)")
        .where("edit <> 'D'")
        .selectExpr(
            "conv_id",
            "edit",
            f"first_place + {count_prior_edits(excluding='I')} AS place",
            f"first_turn + {count_prior_edits(excluding='D')} AS turn",
            "IF((n_turns - turn) % 2 = 0, 'user', 'assistant') AS new_role",
        )
    )
    return edits_df.join(
        ordered_df.select("place", "role", "text").hint("merge"), "place", "left"
    ).selectExpr(
        "conv_id",
        "turn",
        "IF(edit = 'K', role, new_role) AS role",
        "IF(edit = 'I', '', text) AS text",
        "edit",
    )


def _to_list(column: pa.Array) -> list:
    return column.to_numpy(zero_copy_only=False).tolist()


def _regroup_items(items: list, list_array: pa.ListArray) -> list[list]:
    return [
        items[start:end]
        for start, end in pairwise(
            [0, *accumulate(_to_list(list_array.value_lengths()))]
        )
    ]
