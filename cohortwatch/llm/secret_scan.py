"""Detect passwords, keys and tokens in text with strict regex rules and a linear-chain conditional random field (CRF).

The CRF assigns each token a BIO tag: begin, inside or outside a secret (see `secret_tokens` and `chains`). It is
trained by parameter mixing (Mann et al. 2009): Spark partitions the examples into shards of bounded size, each task
fits one shard, and an aggregation averages their weights. Inference is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from cohortwatch.functions.sql import exprs, literal
from cohortwatch.llm.arrays import (
    WINDOW_BYTES,
    to_numpy_columns,
    mask_long_texts,
    split_batches,
)
from cohortwatch.llm.corpus import DOC_ID_EXPR, TEXT_EXPR
from cohortwatch.llm.secret_tokens import (
    TAGS,
    WEIGHT_ROWS,
    decode_windowed_spans,
    tokenize,
    tokenize_in_windows,
)
from cohortwatch.llm.spans import redacted
from cohortwatch.runtime import materialize_with_metrics, temporary_steps
from cohortwatch.sources.folders import literal_path, write_table

# Rule name -> (pattern, minimum length of the last capture group, or of the whole match if there are no groups).
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
}
TAGGED_KIND = "tagged"
KINDS = (*RULES, TAGGED_KIND)

NULL_PATH = "CAST(NULL AS STRING)"
TAG_COLUMNS = ("outside", "begin", "inside")
WEIGHT_SCALE = 100_000
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a tagger.

    Attributes:
        shard_bytes: Approximate size of the training text per task, in bytes.
        ridge: L2 regularization strength for each shard.
        steps: Maximum number of L-BFGS iterations per shard.
    """

    shard_bytes: int = 150_000
    ridge: float = 0.1
    steps: int = 50


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF. Feature hashing keeps its integer `weights` at 3 MB regardless of the training data."""

    weights: np.ndarray

    @classmethod
    def of_table(cls, weights_df: DataFrame) -> SecretTagger:
        """Build a tagger by summing the weights in `TAG_COLUMNS` per `feature`."""
        sum_exprs = exprs(*(f"sum({name}) AS {name}" for name in TAG_COLUMNS))
        features, *tag_weights = to_numpy_columns(
            weights_df.groupBy("feature").agg(*sum_exprs).toArrow(),
            "feature",
            *TAG_COLUMNS,
        )
        weights = np.zeros((WEIGHT_ROWS, len(TAGS)), np.int32)
        weights[features] = np.column_stack(tag_weights)
        return cls(weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SecretTagger:
        """Load a tagger written by `save`."""
        return cls.of_table(spark.read.parquet(literal_path(folder)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Store the weights as a Parquet table."""
        nonzero_features = np.flatnonzero(self.weights.any(axis=1))
        write_table(
            spark.createDataFrame(
                _build_weight_table(nonzero_features, self.weights[nonzero_features])
            ),
            folder,
        )


def train_tagger(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SecretTagger:
    """Train a tagger on any number of examples, each with a `text`, a nullable file `path` and its secret `spans`.

    A span has a `start` and an exclusive `end` in code points; null spans are ignored. Examples are deduplicated,
    and an empty input yields a tagger that detects nothing. `secret_examples` generates examples from a raw corpus.
    """
    valid_spans_expr = "filter(spans, span -> span.start < span.end)"
    labelled_df = examples.selectExpr(
        f"{TEXT_EXPR} AS text",
        f"{_file_type_expr('path')} AS file_type",
        f"transform({valid_spans_expr}, span -> struct(span.start AS start, span.end AS end)) AS spans",
    )
    with temporary_steps():
        keyed_df = labelled_df.distinct().selectExpr("*", "xxhash64(*) AS key")
        materialized_df, metrics = materialize_with_metrics(
            keyed_df, "secret-examples", size="coalesce(sum(octet_length(text)), 0)"
        )
        n_shards = metrics["size"] // config.shard_bytes + 1

        def fit_shard(shard: pa.Table) -> pa.Table:
            text, file_type, spans, _ = (
                column.combine_chunks() for column in shard.sort_by("key").columns[:4]
            )
            tokens = tokenize(text, file_type.to_numpy())
            span_columns = (
                column.to_numpy()
                for column in (spans.value_parent_indices(), *spans.flatten().flatten())
            )
            features, weights = tokens.chain.fit(
                tokens.tags_of(*span_columns), len(TAGS), config.ridge, config.steps
            )
            return _build_weight_table(
                features, np.rint(weights * WEIGHT_SCALE / n_shards)
            )

        sharded_df = materialized_df.selectExpr(
            "*", f"pmod(key, {n_shards}) AS shard"
        ).repartitionByRange(n_shards, "shard")
        schema = ", ".join(f"{name} long" for name in ("feature", *TAG_COLUMNS))
        return SecretTagger.of_table(
            sharded_df.groupBy("shard").applyInArrow(fit_shard, schema)
        )


def find_secrets(
    docs: DataFrame, tagger: SecretTagger, path_expr: str = NULL_PATH
) -> DataFrame:
    """Return each `doc_id` with its detected secret `spans`, as structs of `kind`, `start` and `end`.

    `path_expr` is an SQL expression for the document's file name, whose extension is a feature. Offsets are
    zero-based code points with an exclusive end. Spans are sorted by start, then in `KINDS` order; overlapping spans
    of different kinds are all kept. Tag ties resolve to outside. A null or empty text yields an empty array.

    Texts are tagged in full, in linear time. Long texts are processed in windows, which gives identical tags and
    needs about 25 bytes per token on top of the text itself. Only segments with no spaces or delimiters, or with no
    words, cannot be split.
    Null and duplicate ids are preserved, other columns are ignored, and empty input yields empty output.
    """
    return docs.select(
        expr(f"{DOC_ID_EXPR} AS doc_id"), _build_spans_column(tagger, path_expr)
    )


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, path_expr: str = NULL_PATH
) -> DataFrame:
    """Replace the spans detected by `find_secrets` with `<SECRET>`, keeping all rows and columns regardless of name.

    `n_chars`, if present, is recomputed for redacted texts. Other rows are unchanged.
    """
    spans_df = docs.select(
        expr("struct(*) AS row"), _build_spans_column(tagger, path_expr)
    )
    relabelled_spans_expr = "transform(spans, span -> struct('secret' AS kind, span.start AS start, span.end AS end))"
    return redacted(spans_df.selectExpr("row", f"{relabelled_spans_expr} AS spans"))


def find_rule_matches(kind: str, text: str) -> Iterator[re.Match]:
    """Return the leftmost, non-overlapping matches of a rule that meet its minimum length."""
    pattern, min_length = RULES[kind]
    return (
        match
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex or 0]) >= min_length
    )


def _build_spans_column(tagger: SecretTagger, path_expr: str) -> Column:
    def scan_batch(batch: pa.RecordBatch) -> pa.Array:
        texts = batch["text"]
        spans_by_row = [[] for _ in range(len(batch))]
        for kind_idx, (kind, (pattern, _)) in enumerate(RULES.items()):
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                spans_by_row[row] += [
                    (match.start(), kind_idx, match.end())
                    for match in find_rule_matches(kind, texts[row].as_py())
                ]
        short_texts, long_rows = mask_long_texts(texts, WINDOW_BYTES)
        file_types = batch["file_type"].to_numpy()
        tokens = tokenize(short_texts, file_types)
        for row, start, end in zip(
            *tokens.spans_of(tokens.chain.viterbi(tagger.weights))
        ):
            spans_by_row[row].append((start, KINDS.index(TAGGED_KIND), end))
        for row in long_rows:
            windows = tokenize_in_windows(
                texts[row].as_py(), file_types[row], WINDOW_BYTES
            )
            for start, end in zip(*decode_windowed_spans(windows, tagger.weights)):
                spans_by_row[row].append((start, KINDS.index(TAGGED_KIND), end))
        return pa.array(
            [
                [
                    (KINDS[kind_idx], start, end)
                    for start, kind_idx, end in sorted(spans)
                ]
                for spans in spans_by_row
            ],
            SPANS_TYPE,
        )

    @arrow_udf("array<struct<kind string, start int, end int>>")
    def scan(text: pa.Array, file_type: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": text, "file_type": file_type})], WINDOW_BYTES
        )
        return pa.concat_arrays([pa.array([], SPANS_TYPE), *map(scan_batch, batches)])

    return scan(*exprs(TEXT_EXPR, _file_type_expr(path_expr))).alias("spans")


def _file_type_expr(path_expr: str) -> str:
    return f"xxhash64(lower(regexp_extract(coalesce({path_expr}, ''), {literal(r'[.]([^./]*)$')}, 1)))"


def _build_weight_table(features: np.ndarray, weights: np.ndarray) -> pa.Table:
    return pa.table(
        [features.astype(np.int64), *weights.T.astype(np.int64)],
        ["feature", *TAG_COLUMNS],
    )
