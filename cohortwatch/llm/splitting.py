"""Pre-tokenization: split text into the pieces that byte-level BPE encodes separately.

What counts as a letter or digit depends on the Unicode version, and `regex` and tiktoken each bundle
their own tables. Characters too new for Python's tables are therefore split using tiktoken's classification.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import chain

import numpy as np
import regex
import tiktoken

# The split pattern of the GPT-2 family: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maps each character class in the pattern to a representative that appears in no contraction.
CLASS_REPRESENTATIVES = {r"\p{L}": "A", r"\p{N}": "0", r"[^\p{L}\p{N}]": "#"}


def split_words(words: Sequence[str]) -> list[str]:
    """Return the matches of `SPLIT_PATTERN` in each word, in order."""
    pattern = regex.compile(SPLIT_PATTERN)
    code_points = np.flatnonzero(
        np.bincount(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"))
    ).tolist()
    replacements = {
        code: _get_class_representative(chr(code))
        for code in code_points
        if unicodedata.category(chr(code)) == "Cn"
    }
    if not replacements:
        return list(chain.from_iterable(map(pattern.findall, words)))
    return [
        word[slice(*match.span())]
        for word in words
        for match in pattern.finditer(word.translate(replacements))
    ]


def _get_class_representative(character: str) -> str:
    return next(
        representative
        for char_class, representative in CLASS_REPRESENTATIVES.items()
        if _build_probe_encoding(char_class).encode_ordinary(character)
    )


@cache
def _build_probe_encoding(members: str) -> tiktoken.Encoding:
    """Build an encoding without merges that emits tokens only for the character class `members`."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    return tiktoken.Encoding(
        members, pat_str=members, mergeable_ranks=byte_ranks, special_tokens={}
    )
