"""Deterministic pseudorandom values derived from a seed and a key.

Results are independent of partitioning and stable across task retries.
"""

from __future__ import annotations

from cohortwatch.functions.sql import literal

DEFAULT_SEED = 42


def uniform(key: str, salt: str, seed: int) -> str:
    """Return a uniform value in [0, 1) from the first 32 bits of the MD5 of `seed:salt:key`."""
    digest = f"md5(concat({literal(f'{seed}:{salt}:')}, CAST({key} AS STRING)))"
    return f"(CAST(conv(left({digest}, 8), 16, 10) AS BIGINT) / {2**32}D)"


def integer_between(low: int, high: int, key: str, salt: str, seed: int) -> str:
    """Return a pseudorandom integer between `low` and `high`, inclusive."""
    return f"({low} + CAST({uniform(key, salt, seed)} * {high - low + 1} AS INT))"
