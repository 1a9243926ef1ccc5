"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory, and processes the
full output of the previous stage. All stages except the last return the columns of `documents`.

Those stages pass extra columns through regardless of name, treat a null id, source or language as an
ordinary value, and return empty output for empty input. The first stage drops texts with no words,
and the second drops duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.llm.byte_pairs import encode_texts
from cohortwatch.llm.jobs import BYTE_RANKS, SOURCE_WEIGHTS, read_table
from cohortwatch.llm.minhash import drop_near_duplicates
from cohortwatch.llm.mixing import mix_sources
from cohortwatch.llm.personal_data import redact_personal_data
from cohortwatch.llm.quality_classifier import filter_by_quality
from cohortwatch.llm.vocabularies import resolve_tokenizer_path
from cohortwatch.runtime import materialize, temporary_steps


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and drop the documents it rejects."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type."""
    return redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep their `doc_id`."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, its token count and the SHA-256 digest of the decoded bytes."""
    encoded_df = encode_texts(docs, resolve_tokenizer_path(BYTE_RANKS), decode=True)
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to the shared directory."""
    docs = read_table(spark, sf_dir)
    with temporary_steps() as retain:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return retain(docs)
