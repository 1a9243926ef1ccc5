"""Finding personal data by bootstrapped contextual extraction.

Strict rules find the seeds: emails, IP addresses, card numbers and international phone numbers, and keys
that are assigned to a word such as `token`. Every identifier-like string of the corpus, however short, is an
instance, and is tied to the lexical patterns that it occurs in: the words before it, the words around it, and its
own shape. Trust then flows over that graph.

1. A pattern's confidence in a kind is the trust of its distinct instances of that kind, over the number
   of all its instances. Kinds thus compete, and a context that any identifier can follow wins nothing.
2. An instance is trusted as much as its most confident accepted pattern.

Each pass can carry trust one pattern further from the seeds. All steps are built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cohortwatch.functions.sql import exprs, is_in, literal_list, literal
from cohortwatch.llm.corpus import (
    DOC_ID_EXPR,
    TEXT_KEY,
    wrap_rows_in_struct,
    let,
    texts,
    workspace,
)
from cohortwatch.llm.spans import regex_spans_expr, running_max_end_expr, redacted
from cohortwatch.operators.skew import LookupTable, lookup_join
from cohortwatch.runtime import materialize

DIGITS = "regexp_replace(value, '[^0-9]', '')"
LUHN_SUM = (
    f"aggregate(transform(split(reverse({DIGITS}), ''), (digit, place) -> CAST(digit AS INT) * (1 + place % 2)), "
    "0, (total, term) -> total + IF(term > 9, term - 9, term))"
)

# For each kind of seed, a pattern and the test that a matched `value` must pass. The lookbehinds and
# possessive repeats change no match; they keep long runs from taking quadratic time or a deep stack.
SEED_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    "card": (
        r"[0-9](?:[\x20-]?[0-9])++",
        f"IF(length({DIGITS}) BETWEEN 14 AND 19, {LUHN_SUM} % 10 = 0, false)",
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", f"length({DIGITS}) BETWEEN 10 AND 15"),
}

# A further seed: a value of at least 12 characters, not all of them digits, that is assigned to a word for a secret.
KEY_KIND = "key"
KEY_VALUE = r"^(?=.*\p{L}).{12}"
KEY_CONTEXT = r"""(?:password|passwd|secret|token|key)["']?\x20?[:=]\x20?["']?$"""

MARKER_CHARS = "[0-9@_]"
TOKEN_CHARS = r"[\p{L}0-9@_.%+-]"
PLAIN_WORD = (
    rf"(?<!{TOKEN_CHARS})(?![\p{{L}}.%+-]*+{MARKER_CHARS})[\p{{L}}.%+-]*\p{{L}}"
)
CONTEXT_WORDS = 3


@dataclass(frozen=True)
class BootstrapConfig:
    """Where trust starts besides the strict rules, and how far it spreads.

    Attributes:
        passes: The most passes over the graph. They end sooner once one accepts no further pattern.
        confidence: What a pattern needs to be accepted.
        doubt: Imagined untrusted instances of every pattern, so that a few coincidences prove nothing.
        examples: Known identifiers by kind, such as some customer numbers or revoked keys. They are fully
            trusted wherever they stand by themselves, and their spans count as learned.
        group_digits: The most digits in one group of a number that is written in groups. A longer run is an
            instance of its own.
    """

    passes: int = 4
    confidence: float = 0.6
    doubt: float = 3.0
    examples: Mapping[str, Sequence[str]] = field(default_factory=dict)
    group_digits: int = 7

    @property
    def kinds(self) -> list[str]:
        """The kinds of the strict rules, and then the further ones of the examples."""
        return list(dict.fromkeys([*SEED_RULES, KEY_KIND, *self.examples]))

    @property
    def unmarked_examples(self) -> list[str]:
        """The examples without a digit, an at sign or an underscore."""
        return [
            value
            for values in self.examples.values()
            for value in values
            if not re.search(MARKER_CHARS, value)
        ]

    @property
    def instance_rules(self) -> list[str]:
        """What an instance is: a number in groups, a token with a marker, or an example; and a plain word.

        The two sorts have separate patterns, so that `call 550177` doesn't vouch for `call back`. Only a plain
        example can lend trust to a plain word, so without one they need not be looked at.
        """
        group = rf"\(?[0-9]{{1,{self.group_digits}}}\)?(?![.-]?[\p{{L}}@_]|[0-9])"
        examples = {value for values in self.examples.values() for value in values}
        several_tokens = (
            value for value in examples if re.search(r"[^\w@.%+-]|[\W_]\Z", value)
        )
        forms = [
            rf"{re.escape(value)}(?![\p{{L}}0-9])"
            for value in sorted(several_tokens, reverse=True)
        ]
        forms.append(rf"\+?{group}(?:[\x20.-]{group})++(?![.-][0-9])")
        forms.append(rf"(?=[\p{{L}}.%+-]*+{MARKER_CHARS}){TOKEN_CHARS}*[\p{{L}}0-9]")
        return [
            f"(?<!{TOKEN_CHARS})(?:{'|'.join(forms)})",
            *([PLAIN_WORD] if self.unmarked_examples else []),
        ]


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Each `doc_id` with its `spans`: structs of `kind`, `start`, `end` and whether the span was `learned`.

    Positions count code points from 0, with the end exclusive. Spans are in order of start, then of
    `bootstrap.kinds`. Seeds of different kinds may overlap, and all are kept; a learned span that adds
    nothing to the spans before it is not. An empty or null text has an empty array. Copies of a text
    count once towards a pattern, and of kinds with equal confidence the later one wins. A text takes time in
    proportion to its length, and about ten times its size in memory.
    Null and repeated ids are carried along, other columns are ignored, and no rows give no rows.
    """
    keyed = docs.selectExpr(f"{DOC_ID_EXPR} AS doc_id", f"{TEXT_KEY} AS key")
    found = lookup_join(keyed, _find_spans_by_text(docs, bootstrap), ["key"])
    return found.selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def redact_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """The same rows, with marks such as `<EMAIL>` in place of what `find_personal_data` finds.

    Where a text changes, `n_chars` follows if there is such a column. Other rows stay exactly as they are.
    All columns pass through, whatever their names, and no rows give no rows.
    """
    return redacted(
        lookup_join(
            wrap_rows_in_struct(docs, TEXT_KEY),
            _find_spans_by_text(docs, bootstrap),
            ["key"],
        )
    )


def _find_spans_by_text(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """The `spans` of each text `key` that has any."""
    if bootstrap.passes < 1:
        raise ValueError("Bootstrapping needs at least one pass")
    with workspace(docs.sparkSession) as result:
        keyed = texts(docs, f"{TEXT_KEY} AS key")
        if not bootstrap.unmarked_examples:
            # Every seed and every instance then holds a marker.
            keyed = keyed.where(f"text RLIKE {literal(MARKER_CHARS)}")
        of_sorts = (
            _mentions_expr(bootstrap, sort)
            for sort in range(len(bootstrap.instance_rules))
        )
        parsed = keyed.selectExpr(
            "key",
            f"{_seed_spans_expr()} AS seeds",
            f"concat({', '.join(of_sorts)}) AS mentions",
        )
        parsed = materialize(parsed.dropDuplicates(["key"]), "mentions")
        mentions = parsed.selectExpr("key", "inline(mentions)")
        in_patterns = mentions.selectExpr("*", "explode(patterns) AS pattern")
        # The strict rules miss a seed that runs into another number, but as an instance it is fully trusted.
        of_seeds = mentions.where("seed_kind IS NOT NULL").selectExpr(
            "key", "start", "end", "1D", "seed_kind"
        )

        learned = (
            _learn_patterns(in_patterns, bootstrap)
            .onto(in_patterns, "pattern", "inner")
            .select("key", "start", "end", "confidence", "kind")
            .union(of_seeds)
            .groupBy("key", "start", "end")
            .agg(*exprs("max(struct(confidence, kind)).kind AS kind"))
            .groupBy("key")
            .agg(
                *exprs(
                    "collect_list(struct(start, true AS learned, kind, end)) AS additions"
                )
            )
        )
        kind = f"array({literal_list(bootstrap.kinds)})[s.kind]"
        span = f"struct({kind} AS kind, s.start AS start, s.end AS end, s.learned AS learned)"
        spans = let(
            f"transform(in_order, s -> {span})",
            every="sort_array(concat(seeds, coalesce(additions, array())))",
            reach=running_max_end_expr("every"),
            useful="filter(every, (s, i) -> NOT s.learned OR s.end > reach[i])",
            in_order="sort_array(transform(useful, s -> struct(s.start, s.kind, s.end, s.learned)))",
        )
        found = parsed.join(learned, "key", "left").where(
            "size(seeds) > 0 OR size(additions) > 0"
        )
        return result(found.selectExpr("key", f"{spans} AS spans"), "personal-spans")


def _seed_spans_expr() -> str:
    """The spans of `text` that the strict rules find. A `kind` is its place in `SEEDS`."""
    of_kinds = (
        f"transform(filter({regex_spans_expr('text', pattern)}, m -> {let(test, value='m.value')}), "
        f"m -> struct(m.start AS start, false AS learned, {kind} AS kind, m.end AS end))"
        for kind, (pattern, test) in enumerate(SEED_RULES.values())
    )
    return f"concat({', '.join(of_kinds)})"


def _mentions_expr(bootstrap: BootstrapConfig, sort: int) -> str:
    """One sort of instances in `text`, each with its place, its hashed patterns, and its `seed_kind` if it is a seed.

    Context words are whole, in lower case and with 9 for every digit. White space and instances' edges part them.
    """

    def first_words(text: str, n: int) -> str:
        words = f"slice(array_remove(split({text}, '\\\\s++', {n + 2}), ''), 1, {n})"
        return f"transform({words}, word -> translate(word, '012345678', '999999999'))"

    is_seed = [
        f"WHEN IF(value RLIKE {literal(f'^(?:{pattern})$')}, {test}, false) THEN {kind}"
        for kind, (pattern, test) in enumerate(SEED_RULES.values())
    ]
    for name, values in bootstrap.examples.items():
        is_seed.append(
            f"WHEN {is_in('value', values)} THEN {bootstrap.kinds.index(name)}"
        )
    is_assigned = f"array_join(reverse(before), ' ') RLIKE {literal(KEY_CONTEXT)} AND value RLIKE {literal(MARKER_CHARS)}"
    is_seed.append(
        f"WHEN value RLIKE {literal(KEY_VALUE)} AND {is_assigned} THEN {bootstrap.kinds.index(KEY_KIND)}"
    )
    # Where a rule's own test has ruled on a number, looking alike is no evidence. Nor is it among plain words.
    says_nothing = f"value RLIKE {literal(f'^(?:{SEED_RULES["ip"][0]}|{SEED_RULES["card"][0]}|[^0-9@_]++)$')}"
    shape = r"regexp_replace(regexp_replace(value, '\\p{L}+', 'a'), '[0-9]', '9')"
    lengths = range(1, CONTEXT_WORDS + 1)
    patterns = (
        *(
            f"IF(size(before) < {n}, NULL, xxhash64({sort}, 'before', slice(before, 1, {n})))"
            for n in lengths
        ),
        f"IF(size(after) = 0, NULL, xxhash64({sort}, 'around', coalesce(get(before, 0), ''), after))",
        f"IF({says_nothing}, NULL, xxhash64('shape', {shape}))",
    )
    earlier = (
        f"get(all_found, at - {back}).{part}"
        for back in reversed(lengths)
        for part in ("value", "after")
    )
    # Only the first instance's `before` is not also the `after` of another.
    lead_in = f"concat_ws(' ', IF(at < {CONTEXT_WORDS}, all_found[0].before, NULL), {', '.join(earlier)})"
    mention = let(
        "struct(m.start AS start, m.end AS end, xxhash64(value) AS instance, "
        f"CASE {' '.join(is_seed)} END AS seed_kind, "
        f"array_compact(array({', '.join(patterns)})) AS patterns)",
        value="m.value",
        before=f"transform({first_words(f'reverse({lead_in})', CONTEXT_WORDS)}, word -> lower(reverse(word)))",
        after=first_words(
            "lower(concat_ws(' ', m.after, get(all_found, at + 1).value))", 1
        ),
    )
    return let(
        f"transform(all_found, (m, at) -> {mention})",
        all_found=regex_spans_expr("text", bootstrap.instance_rules[sort]),
    )


def _learn_patterns(mentions: DataFrame, bootstrap: BootstrapConfig) -> LookupTable:
    """Each `pattern` that earns enough `confidence` in a `kind`."""
    ties = mentions.groupBy("pattern", "instance").agg(
        *exprs("min(seed_kind) AS seed_kind")
    )
    graph = materialize(ties, "pattern-graph")
    accepted = _select_confident_patterns(
        graph.selectExpr("pattern", "seed_kind AS kind", "1D AS trust"), bootstrap
    )
    for _ in range(bootstrap.passes - 1):
        discovered = accepted.onto(
            graph.where("seed_kind IS NULL"), "pattern", "inner"
        ).groupBy("instance")
        discovered = discovered.agg(
            *exprs("max(struct(confidence, kind)) AS best")
        ).select("instance", "best.*")
        edges = LookupTable.of(discovered, "discovered-instances").onto(
            graph, "instance"
        )
        edges = edges.selectExpr(
            "pattern",
            "coalesce(seed_kind, kind) AS kind",
            "coalesce(confidence, 1D) AS trust",
        )
        before = accepted.count
        accepted = _select_confident_patterns(edges, bootstrap)
        if accepted.count == before:
            break
    return accepted


def _select_confident_patterns(
    edges: DataFrame, bootstrap: BootstrapConfig
) -> LookupTable:
    """Score patterns by their instances, of which those without a `kind` lend no `trust`."""
    # Decimals add up exactly, so that the order of rows cannot tip a pattern over the threshold.
    support = "sum(IF(kind IS NULL, 0, CAST(trust AS DECIMAL(8, 7)))) AS support"
    scored = (
        edges.groupBy("pattern", "kind")
        .agg(*exprs(support, "count(*) AS instances"))
        .groupBy("pattern")
        .agg(
            *exprs("max(struct(support, kind)) AS best", "sum(instances) AS instances")
        )
        .selectExpr(
            "pattern",
            "best.kind",
            f"best.support / (instances + {bootstrap.doubt}D) AS confidence",
        )
    )
    accepted = scored.where(
        f"kind IS NOT NULL AND confidence >= {literal(bootstrap.confidence)}"
    )
    return LookupTable.of(accepted, "accepted-patterns")
