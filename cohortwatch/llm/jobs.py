"""Predefined corpus jobs that run each operator with its production settings on the tables in a data directory.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`, `n_chars`), `labels.parquet`
(`doc_id`, `quality`), `pages.parquet` (`page_id`, `url`, `html`) and `benchmark.parquet` (`text`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.llm.byte_pairs import encode_texts
from cohortwatch.llm.html_text import extract_text
from cohortwatch.llm.importance import rank_by_importance
from cohortwatch.llm.language_model import score_texts
from cohortwatch.llm.minhash import BayesianMinHash, near_duplicates
from cohortwatch.llm.mixing import plan_mix
from cohortwatch.llm.personal_data import SEED_RULES, find_personal_data
from cohortwatch.llm.quality_classifier import classify_quality
from cohortwatch.llm.quality_rules import apply_quality_rules
from cohortwatch.llm.secret_examples import generate_synthetic_examples
from cohortwatch.llm.secret_scan import RULES, TAGGED_KIND, find_secrets, train_tagger
from cohortwatch.llm.token_counts import count_tokens
from cohortwatch.llm.vocabularies import resolve_tokenizer_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)
TRAINING_FILTER = "crc32(CAST(doc_id AS STRING)) % 7 IS DISTINCT FROM 2"
SIMILARITY_THRESHOLD = 0.85


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using the 32k SentencePiece vocabulary."""
    return count_tokens(
        read_table(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    return score_texts(read_table(spark, data_dir), TRAINING_FILTER)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    encoded_df = encode_texts(
        read_table(spark, data_dir),
        resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir),
        decode=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return plan_mix(read_table(spark, data_dir), SOURCE_WEIGHTS)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the seed-rule spans, plus a list of all spans."""
    spans_df = find_personal_data(read_table(spark, data_dir))
    return _build_span_report(
        spans_df, SEED_RULES, "NOT span.learned", n_learned="span.learned"
    )


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality, using source as the host and language as the path."""
    return classify_quality(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a similarity threshold of 0.85."""
    return near_duplicates(
        read_table(spark, data_dir), BayesianMinHash(SIMILARITY_THRESHOLD)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule statistics and verdict, using thresholds certified for its language."""
    return apply_quality_rules(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest of the rule-based spans, plus a list of all spans."""
    docs = read_table(spark, data_dir)
    spans_df = find_secrets(docs, train_tagger(generate_synthetic_examples(docs)))
    tagged_predicate = f"span.kind = '{TAGGED_KIND}'"
    covered_predicate = (
        "exists(strict, rule -> rule.start <= span.start AND span.end <= rule.end)"
    )
    return _build_span_report(
        spans_df,
        RULES,
        f"NOT {tagged_predicate}",
        n_tagged=tagged_predicate,
        n_beyond_rules=f"{tagged_predicate} AND NOT {covered_predicate}",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight relative to the benchmark texts, and rank the sampled 5%."""
    return rank_by_importance(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def _build_span_report(
    spans_df: DataFrame,
    kinds: Iterable[str],
    strict_predicate: str,
    **count_predicates: str,
) -> DataFrame:
    """Return per-kind counts and a digest of the strict-rule spans, plus all spans serialized as text.

    Each entry in `count_predicates` adds a column counting the spans that match it.
    """

    def serialize_spans(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return spans_df.selectExpr(
        "*", f"filter(spans, span -> {strict_predicate}) AS strict"
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(strict, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({serialize_spans('strict')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
        *(
            f"CAST(size(filter(spans, span -> {predicate})) AS BIGINT) AS {name}"
            for name, predicate in count_predicates.items()
        ),
    )
