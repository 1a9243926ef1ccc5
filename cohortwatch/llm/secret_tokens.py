"""Texts as tokens with the features by which secrets are told, for use inside tasks.

A token is a run of letters and digits, or any other visible character by itself. Tokens that touch form a
string, unless a delimiter such as a quote parts them, so `key-1f/Zq` is one string of five tokens.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cohortwatch.llm.arrays import (
    WORD_CHARS,
    NEXT_WORD_PATTERN,
    as_byte_view,
    ragged_ranges,
)
from cohortwatch.llm.chains import TokenSequence, viterbi_decode_chunked

TAGS = OUTSIDE, BEGIN, INSIDE = range(3)
FEATURE_BITS = 18
WEIGHT_ROWS = len(TAGS) + 2**FEATURE_BITS

# The classes of a byte, one bit each. White space has none.
LOWER, UPPER, DIGIT, FOREIGN, NOT_HEX, JOINER, SYMBOL, DELIMITER = (
    1 << bit for bit in range(8)
)
CHAR_CLASS_MEMBERS = {
    LOWER: string.ascii_lowercase.encode(),
    UPPER: string.ascii_uppercase.encode(),
    DIGIT: string.digits.encode(),
    FOREIGN: bytes(range(128, 256)),
    NOT_HEX: (string.ascii_lowercase[6:] + string.ascii_uppercase[6:]).encode(),
    JOINER: b"+-./_",
    SYMBOL: b"!#$%*^~",
    DELIMITER: b"\"&'(),:;<=>?@[\\]`{|}",
}
CHAR_CLASS_TABLE = bytes(
    sum(bit for bit, members in CHAR_CLASS_MEMBERS.items() if byte in members)
    for byte in range(256)
)
ALPHANUMERIC = LOWER | UPPER | DIGIT | FOREIGN

LENGTH_BUCKETS = np.searchsorted(
    [2, 3, 5, 8, 12, 16, 20, 24, 32, 40, 64], np.arange(65), "right"
)
PREFIX_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64).view(
    np.int64
)
HASH_MULTIPLIER = 0x2545F4914F6CDD1D

# Features see three words back and one ahead. Two windows share that much, and meet where the group ends.
REST_OF_STRING = f"[{WORD_CHARS}{re.escape((CHAR_CLASS_MEMBERS[JOINER] + CHAR_CLASS_MEMBERS[SYMBOL]).decode())}]*+"
WINDOW_BOUNDARY = re.compile(
    f"{REST_OF_STRING}({NEXT_WORD_PATTERN * 3}{REST_OF_STRING}){NEXT_WORD_PATTERN}"
)


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts as one `chain`. `starts` and `ends` count code points through the batch."""

    chain: TokenSequence
    starts: np.ndarray
    ends: np.ndarray

    @property
    def _origins(self) -> np.ndarray:
        return self.ends[self.chain.boundaries]

    def tags_of(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """The tags that mark some spans of the texts. A token that a span touches belongs to it."""
        origins = self._origins[rows]
        limits = self._origins[rows + 1] - 1
        first = np.searchsorted(self.ends, origins + np.maximum(starts, 0), "right")
        counts = np.maximum(
            np.searchsorted(self.starts, np.minimum(origins + ends, limits)) - first, 0
        )
        tags = np.full(len(self.starts), OUTSIDE)
        tags[ragged_ranges(first, counts).values] = INSIDE
        tags[first[counts > 0]] = BEGIN
        return tags

    def spans_of(self, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, start and end of each tagged span. An inside tag after an outside one begins a span too."""
        continues = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
        first = np.flatnonzero((tags != OUTSIDE) & ~continues)
        last = np.flatnonzero((tags != OUTSIDE) & ~np.roll(continues, -1))
        rows = np.searchsorted(self.chain.boundaries, first) - 1
        return (
            rows,
            self.starts[first] - self._origins[rows],
            self.ends[last] - self._origins[rows],
        )


def tokenize(
    texts: pa.Array, file_types: np.ndarray, density: float | None = None
) -> Tokens:
    """Tokens with features of their shape, of the words and marks around them, and of their file.

    No feature reaches beyond its own text. `file_types` holds a hash of each text's file extension. For a window of
    a longer text, `density` is the share of delimiters among the tokens of the whole.
    """
    raw = as_byte_view(texts)
    data = np.insert(raw.values, raw.offsets, ord("\n")).tobytes()
    classes = np.frombuffer(data.translate(CHAR_CLASS_TABLE), np.uint8).copy()
    breaks = raw.offsets + np.arange(len(raw.offsets))
    classes[breaks] = DELIMITER

    cases = classes & ALPHANUMERIC
    previous = np.roll(cases, 1)
    runs_on = (cases > 0) & (previous > 0)
    switches = runs_on & (cases != previous) & (cases | previous < FOREIGN)
    starts = np.flatnonzero((classes > 0) & ~runs_on)
    ends = np.flatnonzero((classes > 0) & ~np.roll(runs_on, -1)) + 1
    boundaries = np.searchsorted(starts, breaks)
    humps = np.flatnonzero((cases == UPPER) & (previous == LOWER))
    last_parts = starts.copy()
    np.maximum.at(last_parts, np.searchsorted(starts, humps) - 1, humps)

    eight_bytes_at = np.ndarray(len(data), "<i8", data.lower() + bytes(7), strides=1)
    features = _extract_features(
        spelling=eight_bytes_at[starts] & PREFIX_MASKS[np.minimum(ends - starts, 8)],
        last_part=eight_bytes_at[last_parts]
        & PREFIX_MASKS[np.minimum(ends - last_parts, 8)],
        classes=np.bitwise_or.reduceat(classes, starts),
        lengths=ends - starts,
        switches=np.add.reduceat(switches, starts, dtype=np.int32),
        touches=starts == np.roll(ends, 1),
        boundaries=boundaries,
        file_types=file_types,
        density=density,
    )
    trailing_bytes = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
    return Tokens(
        TokenSequence(features, boundaries),
        *(at - np.searchsorted(trailing_bytes, at) for at in (starts, ends)),
    )


def tokenize_in_windows(text: str, file_type: int, window: int) -> Iterator[Tokens]:
    """The tokens and features that `tokenize` gives one text, for about `window` characters at a time."""
    seams, cuts = [], []
    while seam := WINDOW_BOUNDARY.match(text, (cuts[-1] if cuts else 0) + window):
        seams.append(seam)
        cuts.append(seam.end(1))
    density = _compute_delimiter_density(
        text[start:end] for start, end in pairwise([0, *cuts, len(text)])
    )
    with_context = zip(
        [0, *(seam.start(1) for seam in seams)],
        [*(seam.end() for seam in seams), len(text)],
    )
    # The text's two boundary tokens lie just outside it, and move all others on by one.
    own = pairwise([0, *(cut + 1 for cut in cuts), len(text) + 2])
    for (start, end), limits in zip(with_context, own):
        tokens = tokenize(pa.array([text[start:end]]), np.array([file_type]), density)
        first, past = np.searchsorted(tokens.starts + start, limits)
        boundaries = np.array(
            [at - first for at in tokens.chain.boundaries if first <= at < past],
            np.intp,
        )
        chain = TokenSequence(tokens.chain.features[:, first:past], boundaries)
        yield Tokens(
            chain, tokens.starts[first:past] + start, tokens.ends[first:past] + start
        )


def decode_windowed_spans(
    windows: Iterable[Tokens], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of one text's best spans. The features of one window are dropped before the next."""
    places = []

    def chains() -> Iterator[TokenSequence]:
        for tokens in windows:
            places.append(np.array([tokens.starts, tokens.ends], np.int32))
            yield tokens.chain

    tags = viterbi_decode_chunked(chains(), weights)
    featureless = TokenSequence(np.empty((0, len(tags))), np.array([0, len(tags) - 1]))
    return Tokens(featureless, *np.hstack(places)).spans_of(tags)[1:]


def _compute_delimiter_density(parts: Iterable[str]) -> float:
    """The share of delimiters among the tokens of a text that comes in parts, its first boundary included."""
    n_delimiters = n_tokens = 1
    for part in parts:
        classes = np.frombuffer(part.encode().translate(CHAR_CLASS_TABLE), np.uint8)
        in_word = classes & ALPHANUMERIC > 0
        n_delimiters += np.count_nonzero(classes == DELIMITER)
        n_tokens += np.count_nonzero(classes) - np.count_nonzero(
            in_word[1:] & in_word[:-1]
        )
    return n_delimiters / n_tokens


def _extract_features(
    spelling: np.ndarray,
    last_part: np.ndarray,
    classes: np.ndarray,
    lengths: np.ndarray,
    switches: np.ndarray,
    touches: np.ndarray,
    boundaries: np.ndarray,
    file_types: np.ndarray,
    density: float | None,
) -> np.ndarray:
    """A row of the weights for each template and token. `switches` counts changes between cases and digits.

    To its neighbours, a word in camel case is its `last_part`, so `dbPassword` announces what `db_password` does.
    """
    is_word = classes & ALPHANUMERIC > 0
    delimits = classes == DELIMITER
    begins = ~touches | delimits | np.roll(delimits, 1)
    place = begins + 2 * np.roll(begins, -1)
    outline = np.where(is_word, 0, spelling) * 2 + touches
    outline[boundaries] = -1

    first = np.flatnonzero(begins)
    string_of = np.cumsum(begins) - 1
    after = np.append(first[1:], first[-1])
    text = np.searchsorted(boundaries, first, "right") - 1
    whole = (
        np.bitwise_or.reduceat(classes, first),
        np.add.reduceat(lengths, first),
        np.add.reduceat(switches, first),
    )
    shape = _encode_shape(*whole)
    # Whether a string is short, middling or long, and whether it switches more than words do.
    looks = np.where(
        delimits[first],
        -1,
        2 * np.searchsorted([6, 16], whole[1], "right") + (whole[2] > 1),
    )
    jumbled = (looks > 1) & (3 * whole[2] > whole[1])

    named = is_word.copy()
    named[boundaries] = True
    words = last_part[named]
    words_before = np.cumsum(named) - named
    earlier = [
        words[np.maximum(words_before[first] - back, words_before[boundaries][text])]
        for back in (1, 2, 3)
    ]
    lead_in = [outline[np.maximum(first - back, boundaries[text])] for back in (1, 2)]

    # Code and settings are dense in delimiters, and prose is not.
    densities = np.add.reduceat(delimits, boundaries, dtype=np.int64) / np.diff(
        boundaries, append=len(classes)
    )
    if density is not None:
        densities[:-1] = density
    layout = np.searchsorted([0.1, 0.2, 0.35], densities)[text]

    of_strings = (
        (shape,),
        (looks, spelling[first] & PREFIX_MASKS[3]),
        *((looks, word) for word in earlier),
        (looks, *lead_in),
        (looks > 1, earlier[0], lead_in[0]),
        (jumbled, earlier[0]),
        (looks, words[words_before[after]]),
        (looks, outline[after]),
        (np.roll(shape, 1), outline[first], looks, outline[after]),
        (looks, layout),
        (looks, np.append(file_types, 0)[text]),
    )
    of_tokens = (
        (spelling,),
        (_encode_shape(classes, lengths, switches), place),
        (np.roll(outline, 1), outline, np.roll(outline, -1), looks[string_of]),
    )
    rows = np.empty((len(of_strings) + len(of_tokens), len(classes)), np.int32)
    for template, parts in enumerate((*of_strings, *of_tokens)):
        hashed = _hash_parts(template + 1, *parts)
        hashed = (
            _hash_parts(hashed[string_of], begins)
            if template < len(of_strings)
            else hashed
        )
        rows[template] = (hashed.view(np.uint64) >> 64 - FEATURE_BITS) + len(TAGS)
    return rows


def _encode_shape(
    classes: np.ndarray, lengths: np.ndarray, switches: np.ndarray
) -> np.ndarray:
    return (
        LENGTH_BUCKETS[np.minimum(lengths, 64)] * 4
        + np.minimum(8 * switches // lengths, 3)
    ) * 256 + classes


def _hash_parts(seed: int | np.ndarray, *parts: np.ndarray) -> np.ndarray:
    hashed = np.atleast_1d(seed) * HASH_MULTIPLIER
    for part in parts:
        hashed = ((hashed >> 29 ^ hashed) + part) * HASH_MULTIPLIER
    return hashed
