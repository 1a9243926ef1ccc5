"""SQL expressions that locate and replace spans of a text, in time nearly linear in its length.

Offsets are zero-based code points, and a span's end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortwatch.functions.sql import literal, quoted
from cohortwatch.llm.corpus import let

SCAN_BLOCK_SIZE = 256


def prefix_scan_expr(values_expr: str, combine_expr: str) -> str:
    """Build a prefix scan over an array of non-negative integers: 0, followed by the aggregate of each prefix.

    `combine_expr` is an associative expression of `x` and `y`. Appending to an array copies it, so the scan
    runs in blocks.
    """

    def scan_expr(array_expr: str, initial_expr: str) -> str:
        step_expr = let(combine_expr, x="element_at(scanned, -1)")
        acc_expr = f"CAST(array({initial_expr}) AS ARRAY<INT>)"
        return f"aggregate({array_expr}, {acc_expr}, (scanned, y) -> concat(scanned, array({step_expr})))"

    block_scan_expr = f"slice({scan_expr('block', 'carried[b]')}, 1, {SCAN_BLOCK_SIZE})"
    return let(
        f"flatten(transform(blocks, (block, b) -> {block_scan_expr}))",
        numbers=values_expr,
        blocks=f"transform(sequence(0, size(numbers), {SCAN_BLOCK_SIZE}), b -> slice(numbers, b + 1, {SCAN_BLOCK_SIZE}))",
        carried=scan_expr(
            f"transform(blocks, block -> aggregate(block, 0, (x, y) -> {combine_expr}))",
            "0",
        ),
    )


def regex_spans_expr(text_expr: str, pattern: str) -> str:
    """Build an expression for the leftmost, non-overlapping matches of a pattern. Matches must never be empty.

    Each match has its `value`, `start` and `end`, plus the text `before` and `after` it up to the adjacent match.
    """
    match_expr = (
        "struct(value, ends[i + 1] - length(value) AS start, ends[i + 1] AS end, "
        "gaps[i] AS before, gaps[i + 1] AS after)"
    )
    return let(
        f"transform(found, (value, i) -> {match_expr})",
        found=f"regexp_extract_all({text_expr}, {literal(pattern)}, 0)",
        gaps=f"IF(size(found) > 0, split({text_expr}, {literal(pattern)}), array())",
        ends=prefix_scan_expr(
            "transform(found, (value, i) -> length(gaps[i]) + length(value))", "x + y"
        ),
    )


def running_max_end_expr(spans_expr: str) -> str:
    """Build an array of the maximum end before each span, then the overall maximum. Spans must be sorted by start."""
    return prefix_scan_expr(
        f"transform({spans_expr}, span -> span.end)", "greatest(x, y)"
    )


def mask_spans_expr(text_expr: str, spans_expr: str) -> str:
    """Build an expression that replaces spans, sorted by start, with `<KIND>`. Overlapping spans share a placeholder."""
    masked_segment_expr = "concat(array_join(slice(letters, reach[i] + 1, span.start - reach[i]), ''), '<', upper(span.kind), '>')"
    segments_expr = f"transform({spans_expr}, (span, i) -> IF(span.start >= reach[i], {masked_segment_expr}, ''))"
    suffix_expr = "slice(letters, element_at(reach, -1) + 1, size(letters))"
    return let(
        f"array_join(concat({segments_expr}, {suffix_expr}), '')",
        letters=f"split({text_expr}, '')",
        reach=running_max_end_expr(spans_expr),
    )


def redacted(spans_df: DataFrame) -> DataFrame:
    """Flatten the `row` struct, masking its `spans` in `text` and updating `n_chars` if that column exists."""
    redacted_df = spans_df.selectExpr(
        "row",
        f"IF(size(spans) > 0, {mask_spans_expr('row.text', 'spans')}, NULL) AS redacted",
    )
    update_exprs = {"text": "redacted", "n_chars": "length(redacted)"}
    return redacted_df.selectExpr(
        *(
            (
                f"coalesce({update_exprs[name]}, row.{name}) AS {name}"
                if name in update_exprs
                else f"row.{quoted(name)}"
            )
            for name in spans_df.schema["row"].dataType.names
        )
    )
