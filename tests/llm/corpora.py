"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortwatch.runtime import literal_table
from tests.support import get_data_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "One",
    "one",
    "ÉCOLE École école",
    "tab\tand\vfeed\f no\xa0break\x85here \x1c\x00 end",
    "😀 emoji 👩‍👩‍👧 and 漢字かな交じり文 é",
    "it's  two   spaces \n\n and they'll trail  ",
    "x" * 3000,
]
# Column names that the operators use internally, plus some that need careful quoting.
CONFLICTING_COLUMNS = "key row size node label kept score spans copies ids words value rate training host p a.b KEY_".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing only A-Z."""
    return split_words((text or "").translate(ASCII_LOWERCASE_TABLE))


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences in which about a third of the words are English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.33:
            return rng.choice("the of and to in is a".split())
        return "".join(
            rng.choices(
                "ba re mi to lu ken sa vor ni del ar pu".split(), k=rng.randint(2, 4)
            )
        )

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(n_words)
    ).strip()


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace `n_replacements` randomly chosen words with random strings."""
    rng = random.Random(seed)
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=7))
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence, ids=None, sources=None, langs=None
) -> DataFrame:
    """Build a documents DataFrame, with sequential ids from 0 unless `ids` is given."""
    columns = (
        ids or range(len(texts)),
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
    )
    return literal_table(
        spark,
        [(*row, len(row[1] or "")) for row in zip(*columns, strict=True)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in `CONFLICTING_COLUMNS`."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_label_table(spark: SparkSession, labels) -> DataFrame:
    """Build a labels DataFrame from (doc_id, quality) pairs."""
    return literal_table(spark, labels, "doc_id long, quality int")


def records(df: DataFrame, sort_col: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by `sort_col`, nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[sort_col] is None, row[sort_col])
    )


def read_shared_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a shared test table as a list of dicts."""
    return pq.read_table(f"{get_data_dir(scale)}/{table_name}.parquet").to_pylist()


def brute_force_clusters(sets: Sequence[set], threshold_pct: int) -> list[int]:
    """Label each set with the lowest index in its connected component at Jaccard similarity >= `threshold_pct`%."""
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[i]) + len(sets[j]) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
