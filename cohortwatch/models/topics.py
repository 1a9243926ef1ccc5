"""Extract topics from free-text sign-up answers and summarise student outcomes by topic.

All words in all answers are included, weighted by TF-IDF. Short answers on the same topic often share no words,
so they are first projected onto the leading singular vectors of the document-term matrix, where co-occurring
words have similar directions. K-means then clusters the normalised projections. The vectors are computed by
subspace iteration and stored in a table with one row per word, so there is no limit on vocabulary size.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortwatch.course import STANDARD_PROGRAMME, SURVEY_FLAGS, Programme
from cohortwatch.functions.draws import DEFAULT_SEED
from cohortwatch.functions.sql import exprs, literal_list, literal
from cohortwatch.functions.text import fold_case_and_accents
from cohortwatch.operators.columns import LIST_SEPARATOR
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.progress import with_score
from cohortwatch.operators.skew import LookupTable, lookup_join
from cohortwatch.runtime import (
    run_in_parallel,
    materialize,
    materialize_with_metrics,
    temporary_steps,
)

logger = logging.getLogger(__name__)

WORD = r"\p{L}++"
WORDS_PER_TOPIC = 8

# Oversample a few vectors beyond the topic count so the leading ones converge in few passes.
OVERSAMPLING_VECTORS = 4
MAX_PASSES = 20
CONVERGENCE_TOLERANCE = 0.03

# A single k-means run can converge to a local optimum that splits one topic and merges two others.
K_MEANS_STARTS = 3
NO_TOPIC = 0


def answer_topics(
    roster: DataFrame,
    logs: Logs,
    programme: Programme = STANDARD_PROGRAMME,
    n_topics: int = 6,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return the most distinctive words, student count and mean completion for each topic in `pregunta_2`.

    Topic 0 holds students whose answer is missing or contains no words. `score_gap` is the topic's mean
    score minus the mean score of the whole roster.
    """
    assigned = assign_topics(roster, n_topics, max_passes=max_passes)
    scored = with_score(roster.select("id", *SURVEY_FLAGS), logs, programme)
    students = scored.join(assigned.select("id", "topic"), "id", "left")
    agg_exprs = exprs(
        "count(*) AS n_students",
        "avg(done_sessions) AS mean_sessions",
        "avg(done_assignments) AS mean_assignments",
        "avg(score) AS mean_score",
        "count(score) AS n_scored",
    )
    return (
        students.fillna({"topic": NO_TOPIC})
        .groupBy("topic")
        .agg(*agg_exprs)
        .join(_get_top_words(assigned), "topic", "left")
        .selectExpr(
            "topic",
            "coalesce(top_words, '') AS top_words",
            "* EXCEPT (topic, top_words, n_scored)",
            "mean_score - try_divide(sum(mean_score * n_scored) OVER (), sum(n_scored) OVER ()) AS score_gap",
        )
    )


def assign_topics(
    roster: DataFrame,
    n_topics: int,
    seed: int = DEFAULT_SEED,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return the `id`, distinct `words` and 1-based `topic` of every student whose answer contains a word.

    If the word vectors do not converge within `max_passes`, logs a warning and uses those from the last pass.
    """
    words_expr = f"sort_array(array_distinct(regexp_extract_all({fold_case_and_accents('pregunta_2')}, {literal(WORD)}, 0)))"
    with temporary_steps() as keep:
        answers = materialize(
            roster.selectExpr("id", f"{words_expr} AS words"), "answers"
        ).where("size(words) > 0")
        answers = answers.selectExpr("*", "xxhash64(words) AS wording")
        matrix, metrics = materialize_with_metrics(
            _build_term_matrix(answers), "word-matrix", entries="count(*)"
        )
        if metrics["entries"] and n_topics > 1:
            answers = LookupTable.of(
                _cluster_answers(matrix, n_topics, seed, max_passes), "clusters"
            ).onto(answers, "wording")
        else:
            answers = answers.selectExpr("*", "0 AS prediction")
        return keep(
            materialize(
                answers.selectExpr("id", "words", "prediction + 1 AS topic"), "topics"
            )
        )


def _build_term_matrix(answers: DataFrame) -> DataFrame:
    """Build a sparse document-term matrix with a `value` for each `word` in each distinct `wording`.

    A wording's `weight` grows logarithmically with its duplicate count, so copy-pasted text does not form its
    own topic. That weight is split among its words in proportion to IDF. Rows and columns are then normalised by
    their totals, as in spectral co-clustering, so small topics are as prominent as dominant ones. Each word's
    total is regularised by adding the mean, which keeps a few rare words from being amplified too.
    """
    wordings = answers.groupBy("wording", "words").agg(
        *exprs("1 + ln(count(*)) AS weight")
    )
    wordings, totals = materialize_with_metrics(
        wordings, "wordings", weight="coalesce(sum(weight), 0)"
    )
    occurrences = wordings.selectExpr("wording", "weight", "explode(words) AS word")
    idf = occurrences.groupBy("word").agg(
        *exprs(f"ln({literal(1 + totals['weight'])} / sum(weight)) AS idf")
    )
    term_weights = LookupTable.of(idf, "word-rarity").onto(occurrences, "word")
    term_weights = term_weights.selectExpr(
        "*", "weight * idf / sum(idf) OVER (PARTITION BY wording) AS share"
    )
    word_totals = LookupTable.of(
        term_weights.groupBy("word").agg(*exprs("sum(share) AS word_total")),
        "word-totals",
    )
    value_expr = f"share / sqrt(weight * (word_total + {literal(totals['weight'] / max(word_totals.count, 1))})) AS value"
    return word_totals.onto(term_weights, "word").selectExpr(
        "wording", "weight", "word", value_expr
    )


def _cluster_answers(
    matrix: DataFrame, n_topics: int, seed: int, max_passes: int
) -> DataFrame:
    """Assign each `wording` to a cluster, returned in the `prediction` column."""
    axes = range(n_topics + OVERSAMPLING_VECTORS)
    init_expr = f"transform(array({literal_list(axes)}), axis -> xxhash64({seed}, axis, word) / {2**63}D) AS vector"
    initial_vectors = LookupTable.of(
        matrix.select("word").distinct().selectExpr("word", init_expr), "word-vectors"
    )

    def per_axis_expr(template: str, selected_axes: range = axes) -> str:
        return f"array({', '.join(template.format(axis) for axis in selected_axes)})"

    vectors = initial_vectors.rows
    gram_rows = ", ".join(
        per_axis_expr(f"sum(vector[{row}] * vector[{{}}])") for row in axes
    )
    eigenvalues = np.zeros(n_topics)
    for _ in range(max_passes):
        product = (
            lookup_join(matrix, vectors, ["word"], small=initial_vectors.small)
            .selectExpr(
                "word",
                "value",
                f"{per_axis_expr('sum(value * vector[{}]) OVER (PARTITION BY wording)')} AS point",
            )
            .groupBy("word")
            .agg(*exprs(f"{per_axis_expr('sum(value * point[{}])')} AS vector"))
        )
        product, metrics = materialize_with_metrics(
            product, "word-vectors", gram=f"array({gram_rows})"
        )
        vectors = product.selectExpr(
            "word",
            f"{_orthonormalize_expr('vector', np.array(metrics['gram']))} AS vector",
        )
        prev_eigenvalues = eigenvalues
        eigenvalues = np.linalg.eigvalsh(metrics["gram"])[-n_topics:]
        if np.allclose(
            prev_eigenvalues,
            eigenvalues,
            rtol=CONVERGENCE_TOLERANCE,
            atol=1e-9 * eigenvalues[-1],
        ):
            break
    else:
        logger.warning(
            "The word vectors have not settled after %d passes, so the topics may be blurred",
            max_passes,
        )

    projected = array_to_vector(
        expr(per_axis_expr("sum(value * vector[{}])", range(n_topics)))
    ).alias("projected")
    points = (
        lookup_join(matrix, vectors, ["word"], small=initial_vectors.small)
        .groupBy("wording", "weight")
        .agg(projected)
    )
    points = materialize(
        Normalizer(inputCol="projected", outputCol="features").transform(points),
        "wording-points",
    )
    # Spark's k-means fails when asked for more clusters than there are distinct points.
    n_clusters = points.select("features").distinct().limit(n_topics).count()
    if n_clusters < 2:
        return points.selectExpr("wording", "0 AS prediction")

    def fit(attempt: int) -> KMeansModel:
        return KMeans(k=n_clusters, weightCol="weight", seed=seed + attempt).fit(points)

    models = run_in_parallel(matrix.sparkSession, fit, range(K_MEANS_STARTS))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .select("wording", "prediction")
    )


def _orthonormalize_expr(vector_col: str, gram: np.ndarray) -> str:
    """Build SQL mapping a word vector to orthonormal axes, largest eigenvalue first, given the current Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    whitening = (
        eigenvectors / np.sqrt(np.maximum(eigenvalues, 1e-12 * eigenvalues[-1]))
    ).T[::-1]
    rows = ", ".join(f"array({literal_list(row)})" for row in whitening)
    dot_product = (
        f"aggregate(zip_with(axis, {vector_col}, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    )
    return f"transform(array({rows}), axis -> {dot_product})"


def _get_top_words(assigned: DataFrame) -> DataFrame:
    """Return each topic's top words, favouring those that are frequent in the topic and rare outside it."""
    word_counts = (
        assigned.selectExpr("topic", "explode(words) AS word")
        .groupBy("topic", "word")
        .agg(*exprs("count(*) AS n"))
    )
    top_words_expr = f"array_join(sort_array(collect_list(struct(place, word))).word, '{LIST_SEPARATOR}') AS top_words"
    return (
        word_counts.selectExpr(
            "*", "sqrt(n) * pow(n / sum(n) OVER (PARTITION BY word), 2) AS telling"
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY topic ORDER BY telling DESC, word) AS place",
        )
        .where(f"place <= {WORDS_PER_TOPIC}")
        .groupBy("topic")
        .agg(*exprs(top_words_expr))
    )
