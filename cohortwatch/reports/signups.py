"""Duplicate sign-up detection by fuzzy name matching against the roster."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cohortwatch.functions.sql import exprs, literal
from cohortwatch.functions.text import COMBINING_MARKS
from cohortwatch.operators.columns import with_exprs
from cohortwatch.operators.similarity import nearest_texts
from cohortwatch.operators.skew import LookupTable, lookup_join
from cohortwatch.runtime import materialize, temporary_steps

MAX_EDITS = 2


def match_signup_names(
    roster: DataFrame, forms: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Match each form to the roster accounts with the nearest name, up to an edit distance of `max_edits`.

    Matching ignores accents, case and extra spaces; a form missing its first or last name has no match.
    Returns `solicitud_id`, `estudiante_id`, `match_id` (the lowest matching id), `edit_distance`, `n_nearest`
    (all matching accounts, even if they share a name) and `own_account` (whether the form's account is a match).
    """
    form_names = forms.selectExpr(
        "solicitud_id", "estudiante_id", "concat(nombre, ' ', apellido) AS query"
    )
    applicants = materialize(_normalise_text(form_names, "query"), "form-names")
    accounts = LookupTable.of(
        _normalise_text(roster.selectExpr("id AS estudiante_id", "name"), "name"),
        "roster-names",
    )
    with temporary_steps() as retain:
        name_groups = accounts.rows.groupBy(*exprs("name AS nearest"))
        name_groups = LookupTable.of(
            name_groups.agg(*exprs("min(estudiante_id) AS id", "count(*) AS n")),
            "namesakes",
        )
        pairs = nearest_texts(
            applicants.select("query"), name_groups.rows.select("nearest"), max_edits
        )
        agg_exprs = exprs(
            "min(id) AS match_id",
            "min(distance) AS edit_distance",
            "sum(n) AS n_nearest",
        )
        matches = LookupTable.of(
            name_groups.onto(pairs, "nearest", "inner")
            .groupBy("query")
            .agg(*agg_exprs),
            "name-matches",
        )
        retain(matches.rows)

    matched = matches.onto(applicants, "query")
    return lookup_join(
        matched,
        accounts.rows,
        ["estudiante_id"],
        small=accounts.small,
        origin=applicants,
    ).selectExpr(
        "solicitud_id",
        "estudiante_id",
        "match_id",
        "edit_distance",
        "coalesce(n_nearest, 0) AS n_nearest",
        f"(name <> '' AND levenshtein(query, name, {max_edits}) = edit_distance) IS TRUE AS own_account",
    )


def _normalise_text(df: DataFrame, column: str) -> DataFrame:
    """Normalise a text column: apply NFD, strip combining marks, lowercase, and collapse and trim spaces."""

    # Spark has no built-in function for Unicode decomposition.
    @arrow_udf("string")
    def decompose_unicode(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    normalised_expr = f"trim(regexp_replace(lower(regexp_replace({column}, {literal(COMBINING_MARKS)}, '')), ' +', ' '))"
    return with_exprs(
        df.withColumn(column, decompose_unicode(column)), {column: normalised_expr}
    )
