"""Participation rate expressions: percentages, decay curves and report formatting."""

from __future__ import annotations

# A report's bar has one block for every five percentage points.
BAR_BLOCK = "█"
POINTS_PER_BLOCK = 5


def percent(count: str, total: str | int) -> str:
    """Compute 100 * count / total, uncapped and rounded half up to one decimal; null unless total is positive.

    Rounding uses integer arithmetic, so a tie such as 1/16 is unaffected by floating-point error.
    """
    return (
        f"IF({total} > 0, ((2000L * {count} + {total}) DIV (2L * {total})) / 10D, NULL)"
    )


def decay_curve(
    item: str, total: int, start: str | float, end: str | float, decay: str | float
) -> str:
    """Compute a rate that decays exponentially from `start` at item 1 towards `end`, faster for larger `decay`."""
    return f"({end} + ({start} - {end}) * exp(-{decay} * ({item} - 1) / {max(total - 1, 1)}D))"


def format_percent(rate: str) -> str:
    """Format a percentage with one decimal, right-aligned for a printed report."""
    return f"IF({rate} IS NULL, NULL, format_string('%5.1f%%', {rate}))"


def format_percent_bar(rate: str) -> str:
    """Format a percentage as a text bar."""
    return f"repeat('{BAR_BLOCK}', CAST(floor({rate} / {POINTS_PER_BLOCK}) AS INT))"
