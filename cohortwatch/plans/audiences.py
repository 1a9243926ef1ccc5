"""Persisted participant sets for each item, used to build exact mailing audiences for tutors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import ASSIGNMENTS, SESSIONS, STANDARD_PROGRAMME, Programme
from cohortwatch.functions.sql import literal, map_lookup
from cohortwatch.operators.idsets import (
    IdSet,
    all_of,
    any_of,
    to_members,
    to_bitmap_words,
    evaluate,
)
from cohortwatch.operators.logs import IS_SUBMISSION, IS_VALID, Logs
from cohortwatch.operators.progress import filter_to_programme
from cohortwatch.runtime import materialize_with_metrics, temporary_steps
from cohortwatch.sources.manifest import FileManifest, new_run_id
from cohortwatch.sources.stores import BatchName, KeyedTable
from cohortwatch.sources.tables import LOGS, CourseTables

ROSTER = IdSet.named("roster")
EARLY_ITEMS = 3


def attended(session: int) -> IdSet:
    """Return the set of accounts with any live or recorded attendance row for the session."""
    return IdSet.named(SESSIONS.item_name(session))


def submitted(assignment: int) -> IdSet:
    """Return the set of accounts with any row for the assignment."""
    return IdSet.named(ASSIGNMENTS.item_name(assignment))


def standard_audiences(programme: Programme = STANDARD_PROGRAMME) -> dict[str, IdSet]:
    """Return the standard mailing audiences. `last_step` requires at least one session and two assignments."""
    sessions = [attended(number) for number in programme.items(SESSIONS)]
    assignments = [submitted(number) for number in programme.items(ASSIGNMENTS)]
    started = any_of(sessions + assignments)
    audiences = {
        "never_started": ROSTER - started,
        "lapsed": started - any_of(sessions[EARLY_ITEMS:] + assignments[EARLY_ITEMS:]),
        "watches_only": any_of(sessions) - any_of(assignments),
        "submits_only": any_of(assignments) - any_of(sessions),
        "all_delivered": all_of(ROSTER, *assignments),
    }
    if sessions and len(assignments) > 1:
        audiences["last_step"] = (sessions[-1] & assignments[-2]) - assignments[-1]
    return audiences


class ParticipantSets:
    """Exact sets of account IDs, stored as bitmaps with one partition per programme item.

    Accounts are stored whether or not they are on the roster. The roster filter is applied at query time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        programme: Programme = STANDARD_PROGRAMME,
    ):
        self._programme = programme
        programme_folder = (
            f"{folder}/programme-{programme.sessions}x{programme.assignments}"
        )
        self._files = FileManifest(spark, f"{programme_folder}/files")
        schema = "name string, word bigint, bits bigint"
        self._table = KeyedTable(
            spark, f"{programme_folder}/sets", schema, key=["name", "word"], part="name"
        )

    def merge(self, batch: BatchName, logs: Logs) -> None:
        """Add the participants in `logs`, upserting only the bitmap words that change. Replaying rows is idempotent."""
        if self._table.is_new:
            self._table.replace(batch, self._words(logs))
        elif not self._table.has_batch(batch):
            with temporary_steps():
                incoming_df, metrics = materialize_with_metrics(
                    self._words(logs), "arrived-words", names="collect_set(name)"
                )
                existing_df = self._table.read(
                    incoming_df.drop("bits"), metrics["names"]
                ).withColumnRenamed("bits", "old")
                changed_df = (
                    incoming_df.join(existing_df, self._table.key, "left")
                    .fillna(0, "old")
                    .where("(bits | old) <> old")
                )
                self._table.upsert(
                    batch, changed_df.selectExpr("name", "word", "bits | old AS bits")
                )

    def catch_up(self, tables: CourseTables) -> None:
        """Merge new log files. Merging cannot remove members, so a rewritten or deleted file triggers a full rebuild."""
        changes = self._files.changes(tables.files(*LOGS))
        run_id = new_run_id()
        if not changes:
            return
        if any(change.before for change in changes):
            self._table.replace(run_id, self._words(tables.logs()))
        else:
            self.merge(run_id, tables.logs_in(changes))
        self._files.commit(run_id, [change.consumed_by(run_id) for change in changes])

    def draw(self, audiences: Mapping[str, IdSet], roster: DataFrame) -> DataFrame:
        """Return one row per `audience` and matching roster `id`, with the `audience_size`. Only referenced sets are read.

        Raises:
            ValueError: If an audience references an item that is not in the programme.
        """
        required_sets = any_of(audiences.values()).names - ROSTER.names
        if unknown_sets := required_sets.difference(self._programme.item_names()):
            raise ValueError(
                f"There is no set of participants for {', '.join(sorted(unknown_sets))}"
            )
        roster_bitmap = to_bitmap_words(
            roster.selectExpr(f"{literal(*ROSTER.names)} AS name", "id")
        )
        bitmaps = self._table.read(parts=required_sets).unionByName(roster_bitmap)
        audience_bitmaps = evaluate(
            bitmaps, {name: audience & ROSTER for name, audience in audiences.items()}
        )

        count_exprs = (
            f"coalesce(sum(IF(name = {literal(name)}, bit_count(bits), 0)), 0)"
            for name in audiences
        )
        audience_bitmaps, metrics = materialize_with_metrics(
            audience_bitmaps, "audiences", sizes=f"array({', '.join(count_exprs)})"
        )
        size_expr = f"CAST({map_lookup('name', dict(zip(audiences, metrics['sizes'])))} AS BIGINT)"
        return to_members(audience_bitmaps).selectExpr(
            "name AS audience", "id", f"{size_expr} AS audience_size"
        )

    def _words(self, logs: Logs) -> DataFrame:
        programme_events = (
            logs.typed()
            .map(lambda log, track: filter_to_programme(log, track, self._programme))
            .stacked()
        )
        participation_events = programme_events.where(f"{IS_SUBMISSION} OR {IS_VALID}")
        return to_bitmap_words(
            participation_events.selectExpr(
                "concat(kind, '_', item_num) AS name", "estudiante_id AS id"
            )
        )
