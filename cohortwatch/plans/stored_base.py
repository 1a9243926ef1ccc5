"""A persisted monitoring base, updated incrementally from batches or a stream without rereading old events."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cohortwatch.course import STANDARD_PROGRAMME, TRACKS, Programme
from cohortwatch.functions.sql import quoted, build_schema_ddl
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.tallies import merge_measures_expr, aggregate_combined_logs
from cohortwatch.plans.arrivals import AggregateBatch, BatchJournal
from cohortwatch.plans.monitoring import (
    base_measures,
    select_base_roster_columns,
    select_base_columns,
)
from cohortwatch.runtime import literal_table, materialize_with_metrics, temporary_steps
from cohortwatch.sources.folders import pin_settings
from cohortwatch.sources.stores import BatchName, KeyedTable
from cohortwatch.sources.tables import ROSTER, CourseTables, is_table_file


class StoredBase:
    """Monitoring base rows, stored with the aggregates they were derived from.

    New rows can be merged into the aggregates in any order, so a late event can still revert a completed session.
    Accounts not on the roster are aggregated but hidden, and appear with their full history if enrolled later.

    A large base is bucketed by student, and a batch reads only the buckets it affects. Only the first batch reads
    the roster; after that, students keep their stored details until `sync_roster` is called.
    """

    def __init__(
        self, folder: str, roster: DataFrame, programme: Programme = STANDARD_PROGRAMME
    ):
        spark = roster.sparkSession
        pin_settings(
            spark,
            folder,
            sessions=programme.sessions,
            assignments=programme.assignments,
        )
        self._students = select_base_roster_columns(roster).selectExpr(
            "*", "true AS _on_roster"
        )
        self._programme = programme
        self._measures_by_track = base_measures(programme.all_items)
        self._measures = [
            measure
            for track_measures in self._measures_by_track.values()
            for measure in track_measures
        ]
        empty_logs = Logs(
            *(
                literal_table(spark, [], build_schema_ddl(track.log_types))
                for track in TRACKS
            )
        )
        self._no_tallies = self.tally(empty_logs)
        self._table = KeyedTable(
            spark, folder, self._rows(self._no_tallies, "full").schema, key=["id"]
        )

    def tally(self, logs: Logs) -> DataFrame:
        """Aggregate batch or streaming logs into the format that this base stores."""
        return aggregate_combined_logs(logs.typed(), self._measures_by_track)

    def catch_up(
        self, tables: CourseTables, journal: BatchJournal, verify: bool = False
    ) -> None:
        """Ingest file changes month by month, for the course that this base's roster belongs to.

        With `verify`, read every file to detect rewrites with the same size and modification time. Only rows that
        differ from those already recorded are applied.
        """
        weighted_measures = {
            track: [
                (
                    measure._replace(value=f"copies * {measure.value}")
                    if measure.fold == "sum"
                    else measure
                )
                for measure in measures
            ]
            for track, measures in self._measures_by_track.items()
        }
        changes = journal.changes(tables, doubt_all=verify)
        if any(is_table_file(ROSTER, change) for change in changes):
            self.sync_roster()
        journal.record(
            changes,
            tables,
            lambda logs: aggregate_combined_logs(logs, weighted_measures, by=["month"]),
        )
        for batch in journal.after(self._table.has_batch, self._no_tallies.schema):
            self.apply(batch)

    def apply_batch(self, batch_name: BatchName, logs: Logs) -> None:
        """Merge a batch of log rows into the affected students' aggregates. Skip batches already committed."""
        if not self._table.has_batch(batch_name):
            with temporary_steps():
                aggregates_df, metrics = materialize_with_metrics(
                    self.tally(logs), "batch-tallies", n="count(*)"
                )
                self.apply(AggregateBatch(str(batch_name), aggregates_df, metrics["n"]))

    def apply(self, batch: AggregateBatch) -> None:
        """Upsert the students in a batch of aggregates. The first batch also inserts the rest of the roster."""
        if self._table.is_new:
            n_rows = max(batch.n_students, self._students.count())
            self._table.replace(batch.name, self._rows(batch.tallies, "full"), n_rows)
            return
        incoming_df = _pack_aggregates(batch.tallies, "_arrived")
        joined_df = incoming_df.join(
            self._table.read(incoming_df.select("id")), "id", "left"
        )
        aggregate_expr = (
            "_arrived"
            if batch.complete
            else merge_measures_expr(self._measures, "_tally", "_arrived")
        )
        updated_df = self._finished(
            joined_df.selectExpr(
                *map(quoted, self._students.columns), f"{aggregate_expr} AS _tally"
            )
        )
        self._table.upsert(batch.name, updated_df, n_rows=batch.n_students)

    def sync_roster(self) -> None:
        """Upsert the rows of students who have enrolled, withdrawn or changed on the roster."""
        if self._table.is_new:
            return
        details_expr = f"struct({', '.join(map(quoted, self._students.columns))})"
        stored_df = (
            self._table.read()
            .where("_on_roster")
            .selectExpr("id", f"{details_expr} AS _old")
        )
        joined_df = stored_df.join(
            self._students.selectExpr("id", f"{details_expr} AS _new"), "id", "full"
        )
        with temporary_steps():
            changed_ids_df, metrics = materialize_with_metrics(
                joined_df.where("NOT _old <=> _new").select("id"),
                "roster-changes",
                n="count(*)",
            )
            if metrics["n"]:
                stored_aggregates_df = self._table.read(changed_ids_df).selectExpr(
                    "id", "_tally.*"
                )
                aggregates_df = changed_ids_df.join(
                    stored_aggregates_df, "id", "left"
                ).withColumnRenamed("id", "estudiante_id")
                self._table.upsert(
                    f"roster-{uuid.uuid4().hex}",
                    self._rows(aggregates_df, "left"),
                    n_rows=metrics["n"],
                )

    def read(self, students: DataFrame | None = None) -> DataFrame:
        """Return the base, equivalent to running `build_monitoring_base` over all rows applied so far.

        With `students`, return only the rows matching their `id`s and read only their buckets.
        """
        ids_df = None if students is None else students.select("id")
        if self._table.is_new:
            stored_df = self._rows(self._no_tallies, "full")
            stored_df = (
                stored_df
                if ids_df is None
                else stored_df.join(ids_df, "id", "left_semi")
            )
        else:
            stored_df = self._table.read(ids_df)
        return stored_df.where("_on_roster").drop("_on_roster", "_tally")

    def _rows(self, aggregates_df: DataFrame, join_type: str) -> DataFrame:
        return self._finished(
            _pack_aggregates(aggregates_df, "_tally").join(
                self._students, "id", join_type
            )
        )

    def _finished(self, students: DataFrame) -> DataFrame:
        return select_base_columns(
            students.selectExpr("*", "_tally.*"),
            [*self._students.columns, "_tally"],
            self._programme,
        )


def _pack_aggregates(aggregates_df: DataFrame, struct_col: str) -> DataFrame:
    return aggregates_df.selectExpr(
        "estudiante_id AS id", f"struct(* EXCEPT (estudiante_id)) AS {struct_col}"
    )
