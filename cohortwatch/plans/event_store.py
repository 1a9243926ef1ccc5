"""A deduplicated event table, loaded from log batches that may overlap, repeat or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import STANDARD_PROGRAMME, Programme
from cohortwatch.operators.columns import with_exprs
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.rules import (
    STUDENT_ERROR_RULES,
    content_error_rules,
    build_roster_lookup,
)
from cohortwatch.operators.skew import LookupTable, lookup_join
from cohortwatch.plans.arrivals import monthly_batches
from cohortwatch.runtime import materialize_with_metrics, temporary_steps
from cohortwatch.sources.folders import pin_settings
from cohortwatch.sources.manifest import FileManifest, new_run_id
from cohortwatch.sources.stores import BatchName, EventTable, KeyedTable
from cohortwatch.sources.tables import LOGS, ROSTER, CourseTables, is_table_file

SCHEMA = """kind string, evento_id string, estudiante_id bigint, item_num int, tipo_asistencia string,
            event_time timestamp_ntz, recibido timestamp_ntz, verdict string, _if_enrolled string"""
STUDENT_STATUS_SCHEMA = "estudiante_id bigint, on_roster boolean, revised boolean"


class EventStore:
    """Stores deduplicated events, each with a `verdict` of `ok` or its first validation error.

    Rows that share an `evento_id` must be exact duplicates. A batch's clean and rejected events are committed
    together, in separate folders. When a student enrols or withdraws later, the store records their new enrolment
    status, which overrides the verdicts on their earlier events without reading or moving any events. Batches are
    validated against the same status table, reading only the buckets that contain their students.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        programme: Programme = STANDARD_PROGRAMME,
    ):
        pin_settings(
            spark,
            folder,
            sessions=programme.sessions,
            assignments=programme.assignments,
        )
        self._table = EventTable(spark, folder, SCHEMA)
        self._files = FileManifest(spark, f"{folder}/files")
        self._standing = KeyedTable(
            spark, f"{folder}/standing", STUDENT_STATUS_SCHEMA, key=["estudiante_id"]
        )
        self._programme = programme

    def catch_up(self, tables: CourseTables) -> None:
        """Sync enrolment status if the roster files changed, and merge new or modified log files in monthly batches."""
        changes = self._files.changes(tables.files(ROSTER, *LOGS))
        run_id = new_run_id()
        # After an interrupted run or a `merge` call, the status table may not match the roster in the manifest.
        status_in_sync = not set(self._files.runs()).isdisjoint(
            self._standing.batches()[-1:]
        )
        if status_in_sync and not changes:
            return
        if not status_in_sync or any(
            is_table_file(ROSTER, change) for change in changes
        ):
            self._follow(tables.roster(), run_id, confirm=not status_in_sync)
        with temporary_steps():
            for name, batch in monthly_batches(tables.logs_in(changes)).items():
                self._merge(name, batch)
        self._files.commit(run_id, [change.consumed_by(run_id) for change in changes])

    def merge(self, batch: BatchName, logs: Logs, roster: DataFrame) -> None:
        """Sync enrolment status, then validate and store the batch's new events. A committed batch is skipped."""
        self._follow(roster, new_run_id())
        with temporary_steps():
            self._merge(batch, logs)

    def read(self) -> DataFrame:
        """Return all events, clean or rejected, with verdicts based on the most recently supplied roster."""
        events = self._table.read()
        if len(self._standing.batches()) > 1:
            with_status = lookup_join(
                events, self._standing.read().where("revised"), ["estudiante_id"]
            )
            verdict_expr = "CASE on_roster WHEN true THEN _if_enrolled WHEN false THEN 'unknown_student' ELSE verdict END"
            events = with_exprs(with_status, {"verdict": verdict_expr}).select(
                *events.columns
            )
        return events.drop("_if_enrolled")

    def clean(self) -> DataFrame:
        """Return the events that passed validation."""
        return self.read().where("verdict = 'ok'").drop("verdict")

    def quarantine(self) -> DataFrame:
        """Return the rejected events with their `verdict`."""
        return self.read().where("verdict <> 'ok'")

    def _merge(self, batch: BatchName, logs: Logs) -> None:
        if self._table.has_batch(batch):
            return
        input_events = logs.typed().stacked()
        student_status = self._standing.read(
            input_events.select("estudiante_id").distinct()
        )
        enrolled = LookupTable.of(
            student_status.where("on_roster").drop("revised"), "enrolled"
        )
        new_events = self._table.unseen(input_events)
        with_status = lookup_join(
            new_events,
            enrolled.rows,
            ["estudiante_id"],
            small=enrolled.small,
            origin=input_events,
        )
        content_verdict_expr = _first_error_expr(
            content_error_rules(self._programme), "'ok'"
        )
        validated = with_status.selectExpr(
            "*",
            "timestamp AS event_time",
            f"{content_verdict_expr} AS _if_enrolled",
            f"{_first_error_expr(STUDENT_ERROR_RULES, '_if_enrolled')} AS verdict",
        )
        self._table.append(batch, validated, quarantine_if="verdict <> 'ok'")

    def _follow(self, roster: DataFrame, run_id: str, confirm: bool = False) -> None:
        """Upsert enrolments and withdrawals. With `confirm`, commit a batch even if nothing changed."""
        if self._standing.is_new:
            self._standing.replace(
                run_id, build_roster_lookup(roster, "false AS revised"), roster.count()
            )
            return
        previously_enrolled = (
            self._standing.read()
            .where("on_roster")
            .selectExpr("estudiante_id", "true AS was_enrolled")
        )
        changed = previously_enrolled.join(
            build_roster_lookup(roster), "estudiante_id", "full"
        ).where("NOT was_enrolled <=> on_roster")
        updates = changed.selectExpr(
            "estudiante_id", "on_roster IS TRUE AS on_roster", "true AS revised"
        )
        with temporary_steps():
            updates, metrics = materialize_with_metrics(
                updates, "standing", n="count(*)"
            )
            if metrics["n"] or confirm:
                self._standing.upsert(run_id, updates, n_rows=metrics["n"])


def _first_error_expr(error_rules: dict[str, str], default_expr: str) -> str:
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in error_rules.items()
    )
    return f"CASE {cases} ELSE {default_expr} END"
