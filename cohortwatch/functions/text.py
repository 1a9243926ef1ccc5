"""Normalisation of Spanish text for case- and accent-insensitive comparison."""

from __future__ import annotations

from cohortwatch.functions.sql import literal

ACCENTED, PLAIN = "áéíóúüñ", "aeiouun"
COMBINING_MARKS = r"\p{M}++"


def fold_case_and_accents(text: str) -> str:
    """Lowercase text and strip accents, handling both precomposed characters and combining marks."""
    return f"translate(regexp_replace(lower({text}), {literal(COMBINING_MARKS)}, ''), '{ACCENTED}', '{PLAIN}')"
