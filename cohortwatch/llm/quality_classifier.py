"""Document quality classifier with a hierarchical empirical Bayes prior based on the document's site.

A logistic regression on text statistics and word features gives each document a log-likelihood ratio. The
predicted probabilities are then summed over all documents per host, and per path within each host.
Each level is a beta-binomial model whose prior strength is estimated from the between-site variance, so a
sparse path is shrunk towards its host, and a sparse host towards the corpus. A document's posterior
combines its log-likelihood ratio with the leave-one-out rate of its path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs, literal
from cohortwatch.llm.arrays import (
    WHITESPACE,
    RaggedArray,
    as_byte_view,
    hash_words,
    to_numpy_columns,
    hash_shingles,
    split_batches,
)
from cohortwatch.llm.corpus import (
    ROW_KEY,
    TEXT_KEY,
    wrap_rows_in_struct,
    texts,
    verdicts,
    workspace,
)
from cohortwatch.operators.skew import LookupTable, lookup_join
from cohortwatch.runtime import materialize, materialize_with_metrics

LEVELS = ("host", "path")
RIDGE_PENALTY = 1.0
# Bounds on a level's prior strength, in documents. The lower bound keeps site rates away from 0 and 1.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6
WORD_BUCKETS = 1 << 17
WORD_FOLDS = 4
WORD_FOLD = f"pmod({TEXT_KEY}, {WORD_FOLDS}) AS fold"
# Pseudocount for each word, split between the classes in proportion to their total word counts.
WORD_SMOOTHING = 4.0
PUNCTUATION = b".,;:?'\"()-"


@dataclass(frozen=True)
class QualityModel:
    """Site grouping, threshold and sampling settings for the quality classifier.

    Attributes:
        host, path: SQL expressions for a document's site and its section of that site. Nulls form their own group.
        threshold: Minimum posterior probability of being good required to keep a document.
        sample_rows: Maximum number of labelled documents, sampled by hash, used to fit each of the word log ratios
            and the logistic regression. Site rates are always computed from all documents.
    """

    host: str = "source"
    path: str = "lang"
    threshold: float = 0.5
    sample_rows: int = 100_000

    @classmethod
    def for_urls(cls, column: str = "url", **kwargs) -> QualityModel:
        """Create a model that groups by the host and first path segment of a URL column."""
        segment_expr = (
            f"regexp_extract(try_parse_url({column}, 'PATH'), '^/([^/]*)/', 1)"
        )
        return cls(f"lower(try_parse_url({column}, 'HOST'))", segment_expr, **kwargs)


def classify_quality(
    docs: DataFrame, labels: DataFrame, model: QualityModel = QualityModel()
) -> DataFrame:
    """Train on `labels` (`doc_id`, `quality` 0 or 1) and classify every document.

    Returns `doc_id`, `text_probability` (from the text alone), `host_rate` and `path_rate` (the smoothed
    fractions of good documents), `posterior` and `kept`. A text without words has probability 0 and is rejected.
    Null labels are ignored, and duplicates are resolved by majority vote, with ties counted as good. Unless both
    classes are labelled, all texts with words are treated as good. A text needs about 20 times its size in memory.
    Null and duplicate ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    with workspace(docs.sparkSession) as persist_result:
        return persist_result(
            _score_documents(docs, labels, model).drop("key"), "quality"
        )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, model: QualityModel = QualityModel()
) -> DataFrame:
    """Return the rows that `classify_quality` keeps, with all columns regardless of name. Empty input produces empty output."""
    with workspace(docs.sparkSession) as persist_result:
        rejected_keys = persist_result(
            _score_documents(docs, labels, model)
            .where("NOT kept")
            .select("key")
            .distinct(),
            "rejected",
        )
    return lookup_join(
        wrap_rows_in_struct(docs, _key(model)), rejected_keys, ["key"], "left_anti"
    ).select("row.*")


def _site_key_exprs(model: QualityModel) -> tuple[str, str]:
    host_key = f"xxhash64(CAST({model.host} AS STRING))"
    return host_key, f"xxhash64({host_key}, CAST({model.path} AS STRING))"


def _key(model: QualityModel) -> str:
    return f"xxhash64({ROW_KEY}, {_site_key_exprs(model)[-1]})"


def _score_documents(
    docs: DataFrame, labels: DataFrame, model: QualityModel
) -> DataFrame:
    keyed_df = texts(
        docs,
        f"{_key(model)} AS key",
        *(f"{expr} AS {level}" for expr, level in zip(_site_key_exprs(model), LEVELS)),
    )
    schema = "doc_id long, key long, host long, path long, has_words boolean, features array<float>"
    word_log_ratios = _compute_word_log_ratios(docs, labels, model.sample_rows)
    features_df = keyed_df.selectExpr("*", WORD_FOLD).mapInArrow(
        lambda batches: _describe(batches, word_log_ratios), schema
    )
    materialized_df = materialize(features_df, "text-features")
    log_odds_expr, prior_log_odds = _fit_logistic_regression(
        _collect_training_sample(materialized_df, labels, model.sample_rows)
    )

    scored_df = materialized_df.selectExpr(
        "doc_id", "key", *LEVELS, "has_words", f"{log_odds_expr} AS log_odds"
    )
    scored_df = scored_df.selectExpr(
        "*", f"IF(has_words, {_sigmoid('log_odds')}, 0) AS p"
    )
    path_stats = scored_df.groupBy(*LEVELS).agg(
        *exprs("count(*) AS path_n", "sum(p) AS path_good")
    )
    path_stats = LookupTable.of(path_stats, "paths")
    host_stats = path_stats.rows.groupBy("host").agg(
        *exprs("sum(path_n) AS host_n", "sum(path_good) AS host_good")
    )
    host_stats = LookupTable.of(host_stats, "hosts")

    ((corpus_rate,),) = host_stats.rows.selectExpr(
        "coalesce((sum(host_good) + 1) / (sum(host_n) + 2), 0.5D)"
    ).collect()
    host_strength = _estimate_prior_strength(
        host_stats.rows, "host", literal(corpus_rate)
    )
    host_rate_expr = _smoothed_rate_expr(
        "host_good", "host_n", literal(corpus_rate), host_strength
    )
    path_strength = _estimate_prior_strength(
        host_stats.onto(path_stats.rows, "host"), "path", host_rate_expr
    )

    joined_df = path_stats.select("path", "path_n", "path_good").onto(
        host_stats.onto(scored_df, "host"), "path"
    )
    log_likelihood_ratio = f"log_odds - {literal(prior_log_odds)}"
    return joined_df.selectExpr(
        "doc_id",
        "key",
        "p AS text_probability",
        f"{_smoothed_rate_expr('host_good - p', 'host_n - 1', literal(corpus_rate), host_strength)} AS host_rate",
        f"{_smoothed_rate_expr('path_good - p', 'path_n - 1', 'host_rate', path_strength)} AS path_rate",
        f"IF(has_words, {_sigmoid(f'{log_likelihood_ratio} + ln(path_rate / (1 - path_rate))')}, 0) AS posterior",
        f"has_words AND posterior >= {literal(model.threshold)} AS kept",
    )


def _sigmoid(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"


def _smoothed_rate_expr(
    n_good: str, n_total: str, parent_rate: str, prior_strength: float
) -> str:
    """Build SQL for a site's posterior rate under a beta prior centred on its parent's rate, clamped inside (0, 1)."""
    rate_expr = f"({n_good} + {literal(prior_strength)} * {parent_rate}) / ({n_total} + {literal(prior_strength)})"
    return f"least(greatest({rate_expr}, 1e-9), 1 - 1e-9)"


def _estimate_prior_strength(
    site_stats: DataFrame, level: str, parent_rate: str
) -> float:
    """Estimate the prior's effective sample size, in documents, by the method of moments.

    With mean rate r, a beta-binomial count has variance n r (1 - r) (1 + (n - 1) / (strength + 1)).
    """
    site_stats = site_stats.selectExpr(
        f"{level}_n AS n", f"{level}_good AS good", f"{parent_rate} AS rate"
    ).where("n > 1")
    excess_variance = "sum(pow(good - n * rate, 2) / n - rate * (1 - rate))"
    ((correlation,),) = site_stats.selectExpr(
        f"try_divide({excess_variance}, sum((n - 1) * rate * (1 - rate)))"
    ).collect()
    if correlation is None or correlation <= 0:
        return MAX_STRENGTH
    return min(max(1 / correlation - 1, MIN_STRENGTH), MAX_STRENGTH)


def _bucketize_words(word_hashes: RaggedArray) -> RaggedArray:
    return RaggedArray(
        (word_hashes.values % WORD_BUCKETS).astype(np.int32), word_hashes.offsets
    ).as_sets()


def _compute_word_log_ratios(
    docs: DataFrame, labels: DataFrame, limit: int
) -> np.ndarray:
    """Compute each hashed word's out-of-fold log ratio of good to bad, using the other folds' labelled texts.

    This prevents label leakage: neither a text nor its duplicates are scored with ratios fitted on its own label.
    """
    shape = (WORD_FOLDS, 2, WORD_BUCKETS)

    def count_word_buckets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in split_batches(batches):
            buckets = _bucketize_words(hash_words(batch["text"]))
            np.add.at(
                totals,
                (
                    *map(buckets.spread, to_numpy_columns(batch, "fold", "good")),
                    buckets.values,
                ),
                1,
            )
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    label_sample = LookupTable.of(
        _take_lowest_keys(
            verdicts(labels).selectExpr("*", "xxhash64(doc_id) AS key"), limit
        ),
        "word-labels",
    )
    labelled_df = label_sample.onto(texts(docs), "doc_id", "inner").selectExpr(
        "text", "CAST(good AS INT) AS good", WORD_FOLD
    )
    partial_counts = labelled_df.mapInArrow(count_word_buckets, "cell long, n long")
    flat_indices, totals = to_numpy_columns(
        partial_counts.groupBy("cell").agg(*exprs("sum(n) AS n")).toArrow(), "cell", "n"
    )
    counts = np.zeros(shape)
    counts.flat[flat_indices] = totals

    oof_counts = counts.sum(axis=0) - counts
    class_priors = (oof_counts.sum(axis=2, keepdims=True) + 1) / (
        oof_counts.sum(axis=(1, 2), keepdims=True) + 2
    )
    log_bad, log_good = np.log(oof_counts / class_priors + WORD_SMOOTHING).swapaxes(
        0, 1
    )
    return (log_good - log_bad).astype(np.float32)


def _describe(
    batches: Iterable[pa.RecordBatch], word_log_ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Extract features: full-text statistics largely independent of language and length, and the mean word log ratio."""
    ascii_bytes = bytes(range(128))
    symbols = bytes(
        byte
        for byte in ascii_bytes.translate(None, WHITESPACE + PUNCTUATION)
        if not chr(byte).isalnum()
    )
    char_classes = (
        symbols,
        PUNCTUATION,
        ascii_bytes[ord("A") : ord("Z") + 1],
        b"0123456789",
        WHITESPACE,
    )
    tables = [
        bytes(byte in char_class for byte in range(256)) for char_class in char_classes
    ]
    for batch in split_batches(batches):
        text_bytes, words = as_byte_view(batch["text"]), hash_words(batch["text"])
        data = text_bytes.values.tobytes()
        # The smoothing constants shrink the ratios of very short texts, which are noisy, towards zero.
        ratios = [
            text_bytes.sums(np.frombuffer(data.translate(table), np.uint8))
            / (text_bytes.lengths + 20)
            for table in tables
        ]
        for shingle_size in (1, 2, 5):
            shingles = hash_shingles(words, shingle_size)
            ratios.append(
                (shingles.lengths - shingles.as_sets().lengths) / (shingles.lengths + 2)
            )
        is_adjacent_repeat = (words.values == np.roll(words.values, 1)) & (
            words.places() > 0
        )
        ratios.append(words.sums(is_adjacent_repeat) / (words.lengths + 2))

        buckets = _bucketize_words(words)
        log_ratios = word_log_ratios[
            buckets.spread(batch["fold"].to_numpy()), buckets.values
        ]
        mean_log_ratio = buckets.sums(log_ratios, np.float64) / (buckets.lengths + 10)

        features = np.column_stack([*ratios, *np.sqrt(ratios), mean_log_ratio]).astype(
            np.float32
        )
        feature_vectors = pa.FixedSizeListArray.from_arrays(
            features.ravel(), features.shape[1]
        ).cast(pa.list_(pa.float32()))
        passthrough_columns = {name: batch[name] for name in ("doc_id", "key", *LEVELS)}
        yield pa.record_batch(
            passthrough_columns
            | {"has_words": words.lengths > 0, "features": feature_vectors}
        )


def _collect_training_sample(
    features_df: DataFrame, labels: DataFrame, limit: int
) -> pa.Table:
    """Collect the features and labels of up to `limit` labelled documents with the lowest hash keys."""
    valid_df = features_df.where("has_words AND doc_id IS NOT NULL").select(
        "doc_id", "key", "features"
    )
    labelled_df = valid_df.dropDuplicates(["key"]).join(verdicts(labels), "doc_id")
    return _take_lowest_keys(labelled_df, limit).select("features", "good").toArrow()


def _take_lowest_keys(df: DataFrame, limit: int) -> DataFrame:
    df, metrics = materialize_with_metrics(df, "labelled", n="count(*)")
    if metrics["n"] > 2 * limit:
        # Keys are uniformly distributed, so this prefilter leaves only about 2 * limit rows for the final merge.
        df = df.where(f"key < {int(2**64 * 2 * limit / metrics['n']) - 2**63}")
    return df.orderBy("key").limit(limit)


def _fit_logistic_regression(sample: pa.Table) -> tuple[str, float]:
    """Fit a ridge logistic regression by Newton's method. Return SQL for the log odds, and the labels' prior log odds."""
    y = sample["good"].to_numpy().astype(float)
    if len(set(y)) < 2:
        return "40D", 0.0
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(y), -1)
    )
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.02)
    design_matrix = np.column_stack((np.ones(len(y)), (features - mean) / scale))
    penalty = np.diag([1e-6] + [RIDGE_PENALTY] * len(mean))
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(50):
        probs = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2)
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + penalty
        step = np.linalg.solve(
            hessian, design_matrix.T @ (y - probs) - penalty @ weights
        )
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    coefficients = weights[1:] / scale
    terms = [
        f"{literal(coefficient)} * features[{i}]"
        for i, coefficient in enumerate(coefficients)
    ]
    terms.append(literal(weights[0] - coefficients @ mean))
    return " + ".join(terms), float(np.log(y.mean() / (1 - y.mean())))
