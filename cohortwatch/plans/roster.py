"""Roster maintenance: generate account handles, apply sign-up forms and update survey flags."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwatch.course import ANSWER_COLUMNS, ROSTER_TYPES, SURVEY_FLAGS
from cohortwatch.functions.draws import DEFAULT_SEED, integer_between
from cohortwatch.functions.sql import exprs, literal_list, quoted
from cohortwatch.operators.columns import cast_columns, require_columns, with_exprs
from cohortwatch.operators.tallies import join_to_roster
from cohortwatch.runtime import materialize_with_metrics, temporary_steps
from cohortwatch.sources.stores import KeyedTable

EMAIL_DOMAINS = (
    "correo.example",
    "buzon.example",
    "aula.example",
    "campus.example",
    "red.example",
)
USERNAME_NUMBERS = (10, 999)

# Maps each survey name used in submissions to its roster flag column.
SURVEYS = dict(zip(("inicial", "final"), SURVEY_FLAGS))

# Defaults for a stored row's state columns, before any form or survey has been applied.
INITIAL_STATE_EXPRS = {
    "_form_rank": "CAST(NULL AS STRUCT<enviado: timestamp_ntz, solicitud_id: bigint>)",
    "_withdrawn": "false",
    **{f"_sent_{survey}": "false" for survey in SURVEYS},
    **{f"_sent_{survey}_at": "CAST(NULL AS TIMESTAMP_NTZ)" for survey in SURVEYS},
}

# Column updates that a `form` applies to a roster row. `_known` marks existing students.
FORM_UPDATE_EXPRS = {
    **{name: f"form.{name}" for name in ("name", *ANSWER_COLUMNS)},
    **{flag: f"IF(_known, {flag}, 0)" for flag in SURVEY_FLAGS},
}


def derive_handles(
    forms: DataFrame, domains: Sequence[str] = EMAIL_DOMAINS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Derive a display name, username and email for every form that has both a given and a family name.

    A username is the lowercased initial and family name followed by a number. The number and domain are
    derived from the form id, so they are deterministic across runs. Usernames are not guaranteed to be unique.
    """
    number_expr = integer_between(*USERNAME_NUMBERS, "solicitud_id", "number", seed)
    domain_expr = f"element_at(array({literal_list(domains)}), {integer_between(1, len(domains), 'solicitud_id', 'domain', seed)})"
    return (
        forms.selectExpr(
            "solicitud_id",
            "estudiante_id",
            "trim(nombre) AS given",
            "trim(apellido) AS family",
        )
        .where("given <> '' AND family <> ''")
        .selectExpr(
            "solicitud_id",
            "estudiante_id",
            "concat(given, ' ', family) AS name",
            "replace(lower(concat(left(given, 1), family)), ' ', '') AS stem",
        )
        .selectExpr("*", f"concat(stem, {number_expr}) AS username")
        .selectExpr("*", f"concat(username, '@', {domain_expr}) AS email")
    )


def get_latest_forms(forms: DataFrame) -> DataFrame:
    """Return each student's latest form, ordering by submission time (nulls first), then by form id."""
    fields = [
        "struct(enviado, solicitud_id) AS rank",
        "baja",
        "concat(nombre, ' ', apellido) AS name",
        *ANSWER_COLUMNS,
    ]
    agg_exprs = exprs(f"max(struct({', '.join(fields)})) AS form")
    return (
        forms.where("estudiante_id IS NOT NULL")
        .groupBy(*exprs("estudiante_id AS id"))
        .agg(*agg_exprs)
    )


def merge_forms_into_roster(roster: DataFrame, forms: DataFrame) -> DataFrame:
    """Merge each student's latest form into the roster, inserting, updating or deleting their row."""
    joined_df = roster.selectExpr("*", "true AS _known").join(
        get_latest_forms(forms), "id", "full"
    )
    update_exprs = {
        name: f"IF(form IS NULL, {name}, {value})"
        for name, value in FORM_UPDATE_EXPRS.items()
    }
    return with_exprs(joined_df.where("form.baja IS NOT TRUE"), update_exprs).drop(
        "form", "_known"
    )


def with_survey_flags(roster: DataFrame, submissions: DataFrame) -> DataFrame:
    """Return the roster with each survey flag set to 1 for students who submitted that survey.

    Also adds the first submission timestamps, `inicial_at` and `final_at`, and a `changed` indicator.
    """
    return _with_submissions(roster, submissions).drop(
        *(f"_{survey}" for survey in SURVEYS)
    )


def _with_submissions(roster: DataFrame, submissions: DataFrame) -> DataFrame:
    survey_status_df = (
        submissions.where(f"encuesta IN ({literal_list(SURVEYS)})")
        .groupBy("estudiante_id")
        .agg(
            *exprs(
                *(f"bool_or(encuesta = '{survey}') AS _{survey}" for survey in SURVEYS)
            ),
            *exprs(
                *(
                    f"min(IF(encuesta = '{survey}', timestamp, NULL)) AS {survey}_at"
                    for survey in SURVEYS
                )
            ),
        )
    )
    flag_exprs = {flag: f"IF(_{survey}, 1, {flag})" for survey, flag in SURVEYS.items()}
    changed_expr = " OR ".join(
        f"NOT ({value} <=> {flag})" for flag, value in flag_exprs.items()
    )
    return with_exprs(
        join_to_roster(roster, survey_status_df), flag_exprs | {"changed": changed_expr}
    )


def _with_source_snapshot(roster: DataFrame) -> DataFrame:
    """Cast the roster columns and add `_given`, a struct of the row hash and the source survey flags."""
    require_columns(roster, ROSTER_TYPES, "roster")
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in map(quoted, roster.columns)
    )
    snapshot_expr = f"struct(xxhash64({hash_inputs}) AS digest, {', '.join(SURVEY_FLAGS)}) AS _given"
    return cast_columns(roster, ROSTER_TYPES).selectExpr("*", snapshot_expr)


class StoredRoster:
    """A persisted roster, updated atomically by each batch of forms or survey submissions.

    Each row tracks the last form applied to it, and withdrawals are soft deletes, so applying
    batches of forms is idempotent and order-independent.
    Rows also store survey state and a source snapshot, so the table can be synced with its source roster.
    """

    def __init__(self, folder: str, initial: DataFrame, follow: bool = False):
        """Open the roster in `folder`, creating it from `initial` if it does not exist.

        With `follow`, sync inserts, deletes and updates from `initial` into an existing roster, preserving
        changes made by forms and surveys.
        """
        source_df = _with_source_snapshot(initial)
        initial_state_df = with_exprs(source_df, INITIAL_STATE_EXPRS)
        self._table = KeyedTable(
            initial.sparkSession, folder, initial_state_df.schema, key=["id"]
        )
        if self._table.is_new:
            self._table.replace("start", initial_state_df)
        elif follow:
            self._follow(source_df)

    def read(self) -> DataFrame:
        """Return the current roster."""
        return self._enrolled().drop("_given", *INITIAL_STATE_EXPRS)

    def survey_flags(self) -> DataFrame:
        """Return each student's flags, first submission times, and whether any flag has `changed` from the source."""
        changed_expr = " OR ".join(
            f"NOT {flag} <=> IF(_given IS NULL, 0, _given.{flag})"
            for flag in SURVEY_FLAGS
        )
        time_exprs = (f"_sent_{survey}_at AS {survey}_at" for survey in SURVEYS)
        return self._enrolled().selectExpr(
            "id", *SURVEY_FLAGS, *time_exprs, f"{changed_expr} AS changed"
        )

    def apply_forms(self, forms: DataFrame) -> None:
        """Enrol, update or withdraw each student according to their latest form.

        A form sets the name and the sign-up answers. New students start with a null username and email,
        and with survey flags set to 0.
        """
        existing_df = self._table.read().selectExpr("*", "true AS _known")
        newer_forms_df = (
            get_latest_forms(forms)
            .join(existing_df, "id", "left")
            .where("_form_rank IS NULL OR form.rank > _form_rank")
        )
        update_exprs = FORM_UPDATE_EXPRS | {
            "_form_rank": "form.rank",
            "_withdrawn": "form.baja IS TRUE",
        }
        self._table.upsert(
            f"forms-{uuid.uuid4().hex}", with_exprs(newer_forms_df, update_exprs)
        )

    def merge_surveys(self, submissions: DataFrame) -> DataFrame:
        """Set the flags for submitted surveys and return the roster in the format of `with_survey_flags`."""
        merged_df = _with_submissions(self._enrolled(), submissions)
        state_exprs = {
            f"_sent_{survey}": f"greatest(_sent_{survey}, _{survey})"
            for survey in SURVEYS
        }
        state_exprs |= {
            f"_sent_{survey}_at": f"least(_sent_{survey}_at, {survey}_at)"
            for survey in SURVEYS
        }
        needs_update = " OR ".join(
            [
                "changed",
                *(f"NOT {name} <=> {value}" for name, value in state_exprs.items()),
            ]
        )
        self._table.upsert(
            f"surveys-{uuid.uuid4().hex}",
            with_exprs(merged_df.where(needs_update), state_exprs),
        )
        return merged_df.drop(
            "_given", *INITIAL_STATE_EXPRS, *(f"_{survey}" for survey in SURVEYS)
        )

    def _enrolled(self) -> DataFrame:
        return self._table.read().where("NOT _withdrawn")

    def _follow(self, source_df: DataFrame) -> None:
        joined_df = self._table.read().join(
            source_df.selectExpr("id", "struct(*) AS _now"), "id", "full"
        )
        update_exprs = {
            name: f"_now.{quoted(name)}" for name in source_df.columns if name != "id"
        }
        update_exprs |= {
            name: f"IF(_form_rank IS NULL, _now.{name}, {name})"
            for name in ("name", *ANSWER_COLUMNS)
        }
        update_exprs |= {
            flag: f"IF(_sent_{survey}, 1, IF(_now IS NULL, 0, _now.{flag}))"
            for survey, flag in SURVEYS.items()
        }
        update_exprs["_withdrawn"] = "_withdrawn IS TRUE"
        changed_df = with_exprs(
            joined_df.where("NOT _given <=> _now._given"), update_exprs
        ).drop("_now")
        with temporary_steps():
            changed_df, metrics = materialize_with_metrics(
                changed_df, "roster-changes", n="count(*)"
            )
            if metrics["n"]:
                self._table.upsert(
                    f"roster-{uuid.uuid4().hex}",
                    changed_df,
                    "_given IS NULL AND _form_rank IS NULL",
                )
