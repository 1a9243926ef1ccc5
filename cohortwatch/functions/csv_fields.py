"""Strict parsing of CSV lines and field values.

Spark's `from_csv` repairs stray quotes and accepts values such as ` 7` or `+7`. Ingestion must
detect these errors to quarantine invalid lines, so these expressions return null for them.
"""

from __future__ import annotations

from collections.abc import Iterable

from cohortwatch.functions.sql import literal
from cohortwatch.functions.times import ISO_TIME_PATTERN

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
VALID_LINE_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
VALUE_PATTERNS = {
    "int": r"\A-?[0-9]++\z",
    "bigint": r"\A-?[0-9]++\z",
    "double": r"\A-?[0-9]++(\.[0-9]++)?([eE][-+]?[0-9]++)?\z",
    "boolean": r"\A(?i:true|false)\z",
    "timestamp_ntz": ISO_TIME_PATTERN,
}


def split_fields(line: str) -> str:
    """Split a line into fields, preserving quotes; null if the line is null or has malformed quoting."""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',') """
        f"WHEN {line} RLIKE {literal(VALID_LINE_PATTERN)} "
        f"THEN regexp_extract_all(concat({line}, ','), {literal(f'({FIELD_PATTERN}),')}, 1) END"
    )


def unquote_field(field: str) -> str:
    """Unquote and unescape a field; null if it is empty."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return (
        f"""CASE WHEN {field} IN ('', '""') THEN NULL """
        f"""WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""
    )


def try_cast_strict(text: str, data_type: str) -> str:
    """Cast a string to the given type; null unless it is a valid value in that type's exact format."""
    if data_type == "string":
        return text
    return f"IF({text} RLIKE {literal(VALUE_PATTERNS[data_type])}, try_cast({text} AS {data_type}), NULL)"


def infer_type(text: str, candidates: Iterable[str]) -> str:
    """Return the first candidate type that a value strictly casts to, or else 'string'; null for null input."""
    cases = " ".join(
        f"WHEN {try_cast_strict(text, dtype)} IS NOT NULL THEN '{dtype}'"
        for dtype in candidates
    )
    # `true` and `false` are the only non-string values that start with a letter, so most text skips regex matching.
    is_plain_text = f"{text} >= 'A' AND octet_length({text}) > 5"
    return f"CASE WHEN {text} IS NULL THEN NULL WHEN {is_plain_text} THEN 'string' {cases} ELSE 'string' END"
