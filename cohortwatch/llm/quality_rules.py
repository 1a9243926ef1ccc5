"""Quality rules whose cutoffs come with a guarantee on how many good documents they reject.

Each rule has a customary limit, and a stratum's cutoffs are those limits times one leniency, taken from
a ladder that is fixed before any label is seen. All labelled documents are therefore a holdout. For each
rung, an exact binomial test asks whether its rate of false rejection could exceed the allowed risk
(Angelopoulos and others, "Learn then test", 2021). Rungs are nested, so testing them in sequence needs no
correction; Bonferroni's covers the strata. Of the rungs that pass, the one with the fewest labelled
errors is chosen.

All steps are built-in functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs, literal
from cohortwatch.llm.corpus import (
    TEXT_KEY,
    WORD_PATTERN,
    let,
    texts,
    verdicts,
    workspace,
)
from cohortwatch.operators.skew import LookupTable
from cohortwatch.runtime import materialize

FAILS_BASE_RULES = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
WINDOW_WORDS = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule's signal, and the limit that is customary for web text.
RULES = {
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.1),
    "duplicate_lines": ("n_dup_lines / greatest(n_lines, 1)", 0.3),
    "repeated_passages": ("n_repeat_words / greatest(n_words, 1)", 0.12),
    "long_words": ("word_chars / greatest(n_words, 1)", 10.0),
}
SEVERITIES = {name: f"{signal} / {limit}D" for name, (signal, limit) in RULES.items()}

# Rung r has the leniency 2 ** (r / RUNGS_PER_DOUBLING).
STRICTEST_RUNG = -8
LOOSEST_RUNG = 24
RUNGS_PER_DOUBLING = 4


@dataclass(frozen=True)
class RiskControl:
    """With probability `1 - doubt`, the cutoffs reject at most the share `risk` of good documents in every stratum.

    The share is of the good documents that pass the base rules, and labels must be a random sample.
    `stratum` is a SQL expression, of which null is a value. Strata with too few good labels for any
    guarantee are pooled and get one for the pool; if the pool has too few also, only the base rules apply.
    """

    stratum: str = "lang"
    risk: float = 0.05
    doubt: float = 0.05

    def __post_init__(self):
        if not (0 < self.risk < 1 and 0 < self.doubt < 0.5):
            raise ValueError(
                "risk must lie between 0 and 1, and doubt between 0 and 0.5"
            )


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Measure and judge every document, with cutoffs certified on `labels` (`doc_id`, `quality` 0 or 1).

    Returns `doc_id` and:
        n_words, word_chars: The words, and the code points in them.
        n_symbols: The characters among `#*$%&|<>`.
        n_dup_lines: The lines with a word that equal an earlier line.
        n_repeat_words: The words in any run of eight that occurs more than once.
        base_failed: There are under 20 words, or over 30% are repeated. A null text has no words.
        kept: The document passes the base rules, and no signal is above its stratum's cutoff.
        broken_rules: The names of the rules whose cutoff it exceeds.
        cutoffs: Whether its stratum's are its `own`, `pooled`, or `uncertified`, so that only the base rules apply.

    Of rungs with equally many errors, the most lenient is chosen. A text's words are held and sorted in memory.
    Null labels are ignored, repeated ones vote, and copies of a text count as one holdout document.
    Null and repeated ids are carried along, other columns are ignored, and no rows give no rows.
    """
    with workspace(docs.sparkSession) as result:
        measures = materialize(_measures(docs, control), "text-measures")
        strata, cutoffs = _certify_cutoffs(measures, labels, control)
        broken = (
            f"IF({_cutoff_level_expr(severity)} > rung, '{name}', NULL)"
            for name, severity in SEVERITIES.items()
        )
        judged = cutoffs.select("pool", "rung").onto(
            _assign_pools(measures, strata), "pool"
        )
        judged = judged.selectExpr(
            "*", f"array_compact(array({', '.join(broken)})) AS broken_rules"
        )
        verdict = "NOT base_failed AND size(broken_rules) = 0 AS kept"
        origin = "CASE WHEN rung IS NULL THEN 'uncertified' WHEN pool = 0 THEN 'pooled' ELSE 'own' END AS cutoffs"
        columns = (
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            verdict,
            "broken_rules",
            origin,
        )
        return result(judged.selectExpr(*columns), "quality-rules")


def get_certified_cutoffs(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """The cutoffs that `apply_quality_rules` uses, with their evidence.

    One row per certified `stratum`, or for the `pooled` ones: its `n_good` holdout documents, its
    `false_rejections` and `missed` bad documents, the test's `p_value`, and `max_<rule>` for each rule.
    """
    with workspace(docs.sparkSession) as result:
        strata, cutoffs = _certify_cutoffs(_measures(docs, control), labels, control)
        named = strata.select("stratum_key AS pool", "stratum", "false AS pooled").onto(
            cutoffs.rows, "pool"
        )
        limits = (
            f"{limit}D * pow(2, rung / {RUNGS_PER_DOUBLING}) AS max_{name}"
            for name, (_, limit) in RULES.items()
        )
        evidence = ("n_good", "false_rejections", "missed", "p_value")
        return result(
            named.selectExpr(
                "stratum", "coalesce(pooled, true) AS pooled", *evidence, *limits
            ),
            "cutoffs",
        )


def _measures(docs: DataFrame, control: RiskControl) -> DataFrame:
    stratum = f"CAST({control.stratum} AS STRING)"
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(text, {literal('[#*$%&|<>]')})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(size(words) > {WINDOW_WORDS}, {_repeated_word_count_expr('words')}, 0)",
    }
    measured = let(
        f"struct({', '.join(f'CAST({count} AS BIGINT) AS {name}' for name, count in counts.items())})",
        words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})",
    )
    return (
        texts(
            docs,
            f"{TEXT_KEY} AS text_key",
            f"{stratum} AS stratum",
            f"xxhash64({stratum}) AS stratum_key",
        )
        .selectExpr(
            "doc_id", "text_key", "stratum", "stratum_key", f"inline(array({measured}))"
        )
        .selectExpr("*", f"{FAILS_BASE_RULES} AS base_failed")
    )


def _repeated_word_count_expr(words: str) -> str:
    """The number of words covered by repeated windows. Sorting the windows' hashes brings repeats together."""
    repeated = (
        "w.hash <=> get(by_hash, i - 1).hash OR w.hash <=> get(by_hash, i + 1).hash"
    )
    newly_covered = f"transform(starts, (start, i) -> least({WINDOW_WORDS}, start - get(starts, i - 1)))"
    covered = let(
        f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
        by_hash="sort_array(transform(windows, (h, i) -> struct(h AS hash, i AS start)))",
        starts=f"sort_array(transform(filter(by_hash, (w, i) -> {repeated}), w -> w.start))",
    )
    starts = f"sequence(1, size({words}) - {WINDOW_WORDS - 1})"
    return let(
        f"IF(size(array_distinct(windows)) = size(windows), 0, {covered})",
        windows=f"transform({starts}, start -> xxhash64(slice({words}, start, {WINDOW_WORDS})))",
    )


def _cutoff_level_expr(severity: str) -> str:
    """The strictest rung that tolerates a multiple of a customary limit; one past the ladder if none does."""
    exact = f"ceil({RUNGS_PER_DOUBLING} * log2({severity}))"
    return f"least(greatest({exact}, {STRICTEST_RUNG}), {LOOSEST_RUNG + 1})"


def _assign_pools(rows: DataFrame, strata: LookupTable) -> DataFrame:
    """Rows with their `pool`: their stratum's key if it is tested alone, and otherwise 0."""
    alone = strata.select("stratum_key", "true AS alone").onto(rows, "stratum_key")
    return alone.selectExpr(*rows.columns, "IF(alone, stratum_key, 0) AS pool")


def _certify_cutoffs(
    measures: DataFrame, labels: DataFrame, control: RiskControl
) -> tuple[LookupTable, LookupTable]:
    """The strata that are tested alone, and the chosen `rung` of each `pool` that has one."""
    severity = f"greatest({', '.join(SEVERITIES.values())})"
    passing = measures.where("NOT base_failed").selectExpr(
        "doc_id",
        "text_key",
        "stratum",
        "stratum_key",
        f"{_cutoff_level_expr(severity)} AS needs",
    )
    holdout = (
        LookupTable.of(verdicts(labels), "verdicts")
        .onto(passing, "doc_id", "inner")
        .groupBy("stratum", "stratum_key", "needs", "good")
        .agg(*exprs("count(DISTINCT text_key) AS n"))
    )
    holdout = materialize(holdout, "holdout")

    sizes = (
        holdout.where("good")
        .groupBy("stratum", "stratum_key")
        .agg(*exprs("sum(n) AS n"))
    )
    most_tests = sizes.where(f"n >= {_min_required_labels(control, 1)}").count() + 1
    strata = LookupTable.of(
        sizes.where(f"n >= {_min_required_labels(control, most_tests)}"), "strata"
    )

    tested = (
        _assign_pools(holdout, strata)
        .selectExpr("*", f"explode(sequence({STRICTEST_RUNG}, {LOOSEST_RUNG})) AS rung")
        .groupBy("pool", "rung")
        .agg(
            *exprs(
                "sum(IF(good, n, 0)) AS n_good",
                "sum(IF(good AND needs > rung, n, 0)) AS false_rejections",
                "sum(IF(NOT good AND needs <= rung, n, 0)) AS missed",
            )
        )
        # At or above the expected count, the tail is over one half and cannot pass.
        .where(f"false_rejections < n_good * {literal(control.risk)}")
        .selectExpr(
            "*",
            f"{binomial_cdf_expr('false_rejections', 'n_good', control.risk)} AS p_value",
        )
    )
    evidence = "struct(rung, n_good, false_rejections, missed, p_value)"
    fewest_errors = f"min_by({evidence}, struct(false_rejections + missed, -rung))"
    chosen = tested.where(
        f"p_value <= {literal(control.doubt / (strata.count + 1))}"
    ).groupBy("pool")
    return strata, LookupTable.of(
        chosen.agg(*exprs(f"{fewest_errors} AS best")).select("pool", "best.*"), "rungs"
    )


def _min_required_labels(control: RiskControl, tests: int) -> int:
    """The good documents, none of them rejected, that it takes to pass one of so many tests."""
    return math.ceil(math.log(control.doubt / tests) / math.log1p(-control.risk))


def binomial_cdf_expr(successes: str, trials: str, chance: float) -> str:
    """The exact probability of at most so many successes, summed in logarithms so that no term underflows."""
    first = f"{trials} * {literal(math.log1p(-chance))}"
    step = let(
        "struct(term AS term, greatest(sums.total, term) + log1p(exp(-abs(sums.total - term))) AS total)",
        term=f"sums.term + ln(({trials} - k + 1) / k * {literal(chance / (1 - chance))})",
    )
    terms = f"filter(sequence(0L, {successes}), k -> k > 0)"
    start = f"CAST(struct({first}, {first}) AS STRUCT<term: DOUBLE, total: DOUBLE>)"
    return f"aggregate({terms}, {start}, (sums, k) -> {step}, sums -> exp(sums.total))"
