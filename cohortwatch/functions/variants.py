"""Helpers that access VARIANT objects by map key rather than JSON path, so any field name is supported."""

from __future__ import annotations

from collections.abc import Sequence

from cohortwatch.functions.sql import literal

FIELD_MAP_TYPE = "MAP<STRING, VARIANT>"


def variant_to_map(variant: str) -> str:
    """Cast a VARIANT object to a map of its fields; null for non-object values."""
    return f"try_cast({variant} AS {FIELD_MAP_TYPE})"


def get_nested_field(fields: str, path: Sequence[str]) -> str:
    """Return the VARIANT at a key path in a field map; null only if the field is missing."""
    value = f"try_element_at({fields}, {literal(path[0])})"
    return get_nested_field(variant_to_map(value), path[1:]) if path[1:] else value


def drop_nested_field(fields: str, path: Sequence[str], unless: str = "false") -> str:
    """Drop the field at `path` from a field map, and any parent object left empty. No-op where `unless` is true."""
    key = f"key_{len(path)}"
    value = f"value_{len(path)}"
    is_target = f"{key} = {literal(path[0])} AND NOT ({unless})"
    if not path[1:]:
        return f"map_filter({fields}, ({key}, {value}) -> NOT ({is_target}))"
    remaining = drop_nested_field(variant_to_map(value), path[1:])
    contains_target = f"{is_target} AND {get_nested_field(variant_to_map(value), path[1:])} IS NOT NULL"
    pruned = f"IF({contains_target}, IF(size({remaining}) > 0, to_variant_object({remaining}), NULL), {value})"
    return f"map_filter(transform_values({fields}, ({key}, {value}) -> {pruned}), (key, value) -> value IS NOT NULL)"


def format_variant(variant: str) -> str:
    """Flatten an object to a string like `a.b=4, c=true`, sorted by path; empty for null. Arrays remain JSON."""
    fields = variant_to_map("leaf.value")
    child = "struct(concat_ws('.', leaf.path, field.key) AS path, field.value AS value)"
    children = f"transform(map_entries({fields}), field -> {child})"
    next_level = f"flatten(transform(leaves, leaf -> IF(size({fields}) > 0, {children}, array(leaf))))"
    root = f"CAST(array(struct(NULL, {variant})) AS ARRAY<STRUCT<path STRING, value VARIANT>>)"
    max_depth = f"regexp_count(to_json({variant}), '[{{]')"
    leaves = (
        f"aggregate(sequence(1, {max_depth}), {root}, (leaves, level) -> {next_level})"
    )
    pairs = f"sort_array(transform({leaves}, leaf -> array(leaf.path, coalesce(CAST(leaf.value AS STRING), 'null'))))"
    return f"coalesce(array_join(transform({pairs}, pair -> array_join(pair, '=')), ', '), '')"
