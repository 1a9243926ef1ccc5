"""Synthetic training examples for the secret tagger, generated from an unlabelled corpus.

Corpus passages provide realistic background text, and the strict rules label any secrets they detect in it.
Random credentials and hard negatives are then injected using code, config and prose templates, so that the
tagger generalizes beyond the rules. None of the generated credentials is real.
"""

from __future__ import annotations

import base64
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwatch.llm.corpus import ROW_KEY, texts
from cohortwatch.llm.secret_scan import RULES, find_rule_matches

ALPHANUMERIC = string.ascii_letters + string.digits
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

# Variable names for secret and non-secret values, and qualifiers used to prefix them.
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "secret",
    "token",
    "key",
    "apikey",
    "api_key",
    "access_key",
    "secret_key",
    "private_key",
    "auth",
    "credential",
    "credentials",
)
NON_SECRET_NAMES = (
    "id",
    "uuid",
    "commit",
    "revision",
    "sha256",
    "md5",
    "checksum",
    "hash",
    "etag",
    "version",
    "path",
    "url",
    "host",
    "name",
    "user",
    "email",
    "date",
    "class",
    "order",
)
QUALIFIERS = (
    "db",
    "app",
    "api",
    "client",
    "admin",
    "session",
    "service",
    "build",
    "mail",
    "request",
)
# Provider-specific API key prefixes.
KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
)

# Assignment templates by file type.
ASSIGNMENTS = {
    "py": ('{name} = "{value}"', "{name}='{value}',", 'connect({name}="{value}")'),
    "env": ("{NAME}={value}", 'export {NAME}="{value}"'),
    "json": ('"{name}": "{value}",', '{{"{name}":"{value}"}}'),
    "yml": ("{name}: {value}", "{name}: '{value}'", "- name: {NAME}\n  value: {value}"),
    "conf": ("{name} = {value}", "{name} {value};", "Server={word};{Name}={value};"),
    "js": ("const {name} = '{value}';", "{name}: `{value}`,"),
    "java": ('String {name} = "{value}";', '{word}.set{Name}("{value}");'),
    "go": ('{name} := "{value}"', '{Name}: "{value}",'),
    "php": ("'{name}' => '{value}',", "define('{NAME}', '{value}');"),
    "xml": ("<{name}>{value}</{name}>", '<add name="{name}" value="{value}"/>'),
    "sh": (
        "--{name} {value}",
        "--{name}={value}",
        "https://{word}.example/{word}?{name}={value}&page=2",
    ),
    "txt": (
        "the {name} is {value}",
        "my {name} is {value}.",
        "use {name} {value},",
        "{Name}: {value}",
    ),
}
# Contexts that imply a value is a secret, followed by contexts that carry no signal.
CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://{word}:{value}@{word}:5432/db",
)
NEUTRAL_TEMPLATES = ("{value}", "{value}.", '"{value}"', "({value})")
CODE_TEMPLATES = (
    "{name} = {value}",
    "{value} = {word}",
    "{name}={value}({word})",
    "return {value}",
    "# {value}",
)


def generate_synthetic_examples(
    docs: DataFrame, sample_rows: int = 4000, passage_chars: int = 200, seed: int = 0
) -> DataFrame:
    """Generate `sample_rows` labelled examples (`text`, `path`, `spans`) in the format `train_tagger` expects.

    Each example is built from a passage of up to `passage_chars` characters. Documents and passages are sampled by
    hash, and are reused if the corpus is small.
    """
    n_offsets_expr = f"greatest(length(text) - {passage_chars}, 0) + 1"
    passages_df = texts(docs, f"xxhash64({ROW_KEY}, {seed}) AS key").selectExpr(
        "key",
        f"substring(text, CAST(pmod(key, {n_offsets_expr}) AS INT) + 1, {passage_chars}) AS passage",
    )
    n_docs = docs.count()
    if n_docs > 2 * sample_rows:
        # Keys are uniformly distributed, so this prefilter leaves only about 2 * sample_rows rows for the final merge.
        passages_df = passages_df.where(
            f"key < {2**64 * 2 * sample_rows // n_docs - 2**63}"
        )

    def generate_examples(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = [
                _ExampleGenerator(f"{row['key']}:{row['use']}").example(row["passage"])
                for row in batch.to_pylist()
            ]
            schema = pa.schema(
                {"text": pa.string(), "path": pa.string(), "spans": SPANS_TYPE}
            )
            yield pa.RecordBatch.from_pylist(examples, schema)

    oversampled_df = passages_df.selectExpr(
        "*", f"explode(sequence(0, {(sample_rows - 1) // max(n_docs, 1)})) AS use"
    )
    sample_df = oversampled_df.orderBy("use", "key").limit(sample_rows)
    return sample_df.mapInArrow(
        generate_examples,
        "text string, path string, spans array<struct<start int, end int>>",
    )


class _ExampleGenerator(Random):
    def example(self, passage: str) -> dict:
        """Inject up to three values between a passage's words and return the example with its secret spans."""
        self._words = re.findall(r"[^\W\d_]+", passage) or list(NON_SECRET_NAMES)
        file_type = self.choice(list(ASSIGNMENTS))
        separator = self.choice(" \n")
        insert_offsets = [
            0,
            *(match.end() for match in re.finditer(r"(?<![=:])\s+(?![=:])", passage)),
            len(passage),
        ]
        text, spans, cursor = "", [], 0
        for offset in sorted(self.choices(insert_offsets, k=self.randint(1, 3))):
            statement, value, is_secret = self._statement(file_type)
            prefix, suffix = statement.split("\0")
            text += passage[cursor:offset] * (self.random() < 0.8)
            text = f"{text.rstrip()}{separator}{prefix}".lstrip()
            spans += [(len(text), len(text) + len(value))] * is_secret
            text = text + value + suffix + separator
            cursor = offset
        text = (text + passage[cursor:] * (self.random() < 0.8)).rstrip()

        # Skip the hex rule: long hex strings are too often hash digests to be reliable labels.
        for rule_name in RULES.keys() - {"hex"}:
            for secret in (
                match[match.lastindex or 0]
                for match in find_rule_matches(rule_name, passage)
            ):
                spans += [(text.find(secret), text.find(secret) + len(secret))] * (
                    secret in text
                )
        return {
            "text": text,
            "path": self.choice([None, f"file.{file_type}"]),
            "spans": sorted(spans),
        }

    def _statement(self, file_type: str) -> tuple[str, str, bool]:
        """Return a random statement with a NUL placeholder, the value to substitute, and whether it is a secret."""
        assignments = ASSIGNMENTS[file_type]
        pem_templates = ("-----BEGIN {NAME}-----\n{value}\n-----END {NAME}-----",)
        weights, scenarios = zip(
            (30, (assignments, SECRET_NAMES, self._credential, True)),
            (
                14,
                (
                    assignments + CREDENTIAL_TEMPLATES[2:],
                    SECRET_NAMES,
                    self._short_password,
                    True,
                ),
            ),
            (6, (CREDENTIAL_TEMPLATES, SECRET_NAMES, self._credential, True)),
            (
                8,
                (
                    NEUTRAL_TEMPLATES + assignments,
                    NON_SECRET_NAMES,
                    self._marked_key,
                    True,
                ),
            ),
            (
                2,
                (
                    pem_templates,
                    ("private key", "rsa private key", "ec private key"),
                    self._key_lines,
                    True,
                ),
            ),
            (24, (assignments, NON_SECRET_NAMES, self._look_alike, False)),
            (16, (NEUTRAL_TEMPLATES, NON_SECRET_NAMES, self._look_alike, False)),
            (
                24,
                (
                    NEUTRAL_TEMPLATES + CODE_TEMPLATES,
                    NON_SECRET_NAMES + SECRET_NAMES,
                    self._piece_of_code,
                    False,
                ),
            ),
            (
                6,
                (
                    NEUTRAL_TEMPLATES + assignments,
                    NON_SECRET_NAMES,
                    self._format,
                    False,
                ),
            ),
            (
                14,
                (
                    assignments + CREDENTIAL_TEMPLATES[:2],
                    SECRET_NAMES,
                    self._placeholder,
                    False,
                ),
            ),
        )
        templates, names, generate_value, is_secret = self.choices(scenarios, weights)[
            0
        ]
        name = self.choice(names)
        if templates is not pem_templates and self.random() < 0.4:
            name = self.choice([*QUALIFIERS, self._word()]) + self.choice("__-.") + name
        cased_name = self.choice(
            [name, name, re.sub(r"[_.-](.)", lambda match: match[1].upper(), name)]
        )
        case_variants = {
            "name": cased_name,
            "Name": cased_name[0].upper() + cased_name[1:],
            "NAME": name.upper(),
        }
        return (
            self.choice(templates).format(
                value="\0", word=self._word(), **case_variants
            ),
            generate_value(),
            is_secret,
        )

    def _word(self) -> str:
        return self.choice(self._words)

    def _letters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _hex(self) -> str:
        digits = self.randbytes(self.choice([8, 12, 16, 20, 32])).hex()
        return self.choice([digits, digits, digits.upper()])

    def _key_lines(self) -> str:
        return (
            base64.encodebytes(self.randbytes(self.randint(100, 250))).decode().strip()
        )

    def _marked_key(self) -> str:
        jwt = ".".join(
            prefix + self._letters(ALPHANUMERIC + "-_", 20, 50)
            for prefix in ("eyJ", "eyJ", "")
        )
        aws_access_key = self.choice(["AKIA", "ASIA"]) + self._letters(
            string.ascii_uppercase + "234567", 16, 16
        )
        prefixed_key = self.choice(KEY_PREFIXES) + self._letters(ALPHANUMERIC, 20, 48)
        return self.choice(
            [jwt, aws_access_key, prefixed_key, prefixed_key, prefixed_key]
        )

    def _short_password(self) -> str:
        return self._letters(ALPHANUMERIC, 8, 16)

    def _credential(self) -> str:
        return self.choice(
            [
                self._marked_key(),
                self._hex(),
                self._letters(ALPHANUMERIC, 10, 48),
                base64.b64encode(self.randbytes(self.randint(12, 48))).decode(),
                self._letters(ALPHANUMERIC + "!#$%*^_-", 8, 20)
                + self.choice(ALPHANUMERIC),
                self._word().capitalize()
                + str(self.randrange(10, 9999))
                + self._word()
                + self.choice(["", "!"]),
            ]
        )

    def _look_alike(self) -> str:
        words = [self._word() for _ in range(3)]
        numbers = [str(self.randrange(256)) for _ in range(4)]
        emphasis = self.choice("!#$%*^~_-.") * self.randint(1, 3)
        return self.choice(
            [
                self._hex(),
                str(uuid.UUID(bytes=self.randbytes(16))),
                self._letters(string.digits, 4, 19),
                ".".join(numbers[: self.randint(3, 4)]),
                f"+{numbers[0]} ({numbers[1]}) {numbers[2]}-{self._letters(string.digits, 4, 4)}",
                f"20{self.randint(10, 30)}-0{self.randint(1, 9)}-{self.randint(10, 28)}T{self.randint(10, 23)}:00:00Z",
                f"{words[0]}.{words[1]}{numbers[0]}@{words[2]}{numbers[1]}.example",
                f"https://{words[0]}.example/{words[1]}/{numbers[0]}/{words[2]}.html",
                f"/usr/lib/{words[0]}{numbers[0]}/{words[1]}_v{numbers[1]}.so",
                words[0]
                + "".join(map(str.capitalize, words[1:]))
                + self.choice(["", "64", "V2"]),
                self.choice("_-.").join(words),
                self.choice(["", emphasis])
                + "".join(words[: self.randint(1, 3)])
                + emphasis,
            ]
        )

    def _identifier(self) -> str:
        words = [
            self.choice([self._word(), self.choice(QUALIFIERS + NON_SECRET_NAMES)])
            for _ in range(self.randint(1, 4))
        ]
        pascal_case = "".join(map(str.capitalize, words))
        snake_case = "_".join(words)
        acronym = self._letters(string.ascii_uppercase, 2, 4)
        case_variants = [
            pascal_case,
            self._word() + pascal_case,
            acronym + pascal_case,
            snake_case,
            snake_case.upper(),
        ]
        return self.choice(
            ["", "", "", "_", "__", self._word().capitalize() + "_"]
        ) + self.choice(case_variants)

    def _piece_of_code(self) -> str:
        """Generate an identifier, hex literal or separator line: long non-secret strings common in source code."""
        attribute = ".".join(self._identifier() for _ in range(self.randint(2, 3)))
        hex_literal = "0x" + self._letters(
            self.choice(["0123456789abcdef", "0123456789ABCDEF"]), 2, 16
        )
        separator_line = self.choice("====-*#~^_") * self.randint(3, 60)
        return self.choice(
            [
                self._identifier(),
                self._identifier(),
                attribute,
                attribute,
                hex_literal,
                separator_line,
            ]
        )

    def _format(self) -> str:
        widths = self.choices(["", "", "2", "02", "04", "08"], k=self.randint(2, 5))
        return self.choice(["", "-", ":", "."]).join(
            f"%{width}{self.choice('ddsxfYH')}" for width in widths
        )

    def _placeholder(self) -> str:
        name = self.choice(SECRET_NAMES)
        placeholders = [
            f"${{{name.upper()}}}",
            f"${name.upper()}",
            f"<your-{name}>",
            f"settings.{name}",
            "x" * 12,
        ]
        return self.choice(
            [
                *placeholders,
                "********",
                "None",
                "required",
                self._word(),
                self._word(),
                self._word(),
            ]
        )
