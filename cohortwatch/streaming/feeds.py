"""Streaming jobs for a deduplicated event feed and live counts per item and per window."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming import StreamingQuery

from cohortwatch.course import LIVE, RECORDED
from cohortwatch.functions.rates import percent
from cohortwatch.functions.sql import exprs
from cohortwatch.operators.logs import (
    IS_POSITIVE,
    IS_SESSION,
    IS_SUBMISSION,
    Logs,
    union_all,
)
from cohortwatch.operators.rules import build_roster_lookup
from cohortwatch.operators.skew import lookup_join
from cohortwatch.operators.tallies import roster_ids
from cohortwatch.sources.folders import pin_settings
from cohortwatch.sources.stores import AppendTable, EventTable, KeyedTable
from cohortwatch.streaming.job import StreamJob, cached

ITEM_KEY = ("kind", "item_num")
WINDOW_COUNTS = {
    "n_sessions": IS_SESSION,
    "n_live": f"tipo_asistencia = '{LIVE}'",
    "n_recorded": f"tipo_asistencia = '{RECORDED}'",
    "n_submissions": IS_SUBMISSION,
}


class EventFeed(StreamJob[Logs]):
    """Stores both streams as one deduplicated feed. Usernames are joined from the current roster on read."""

    stateful = False

    def __init__(self, folder: str, roster: DataFrame):
        super().__init__(roster.sparkSession, folder)
        self._students = build_roster_lookup(roster, "username")
        schema = """kind string, evento_id string, estudiante_id bigint, item_num int, event_time timestamp_ntz,
                    recibido timestamp_ntz"""
        self._table = EventTable(self.spark, f"{folder}/feed", schema)

    def changes(self, source: Logs) -> DataFrame:
        return (
            source.stacked()
            .withColumnRenamed("timestamp", "event_time")
            .drop("tipo_asistencia", "entregado")
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self._table.append(batch_id, self._table.unseen(rows))

    def read(self) -> DataFrame:
        events_df = self._table.read()
        enriched_df = lookup_join(events_df, self._students, ["estudiante_id"])
        return enriched_df.selectExpr(
            *events_df.columns, "on_roster IS TRUE AS on_roster", "username"
        )


class ParticipationBoard(StreamJob[Logs]):
    """Tracks each item's positive rows: their count, percentage of the roster size, and distinct enrolled students.

    Streaming aggregations do not support distinct counts. Instead, the state counts rows per item and tracks each
    (item, student) pair, and the board adds up the pairs seen for the first time. These participants are also
    stored, enrolled or not, so that each run can start by recounting them against its current roster.
    """

    def __init__(self, folder: str, roster: DataFrame):
        super().__init__(roster.sparkSession, folder)
        self._students = roster_ids(roster)
        schema = "kind string, item_num int, cnt bigint, pct double, n_students bigint"
        self._table = KeyedTable(self.spark, f"{folder}/board", schema, key=ITEM_KEY)
        self._members = AppendTable(
            self.spark,
            f"{folder}/members",
            "kind string, item_num int, estudiante_id bigint",
        )

    def start(
        self, source: Logs, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Apply any roster changes since the last run, then start the stream."""
        if not self._table.is_new:
            # A micro-batch interrupted after writing its participants will count them when it is replayed.
            board_df = self._board(
                self.read().drop("n_students"),
                self._members.read(*self._table.batches()),
            )
            with cached(board_df):
                if not board_df.exceptAll(self.read()).isEmpty():
                    self._table.replace(f"roster-{uuid.uuid4().hex}", board_df)
        return super().start(source, trigger_interval)

    def changes(self, source: Logs) -> DataFrame:
        item_student_key = [*ITEM_KEY, "estudiante_id"]
        # In a stream, `current_timestamp` is the micro-batch timestamp, which is stable across replays. So a
        # group is new in a micro-batch exactly when all its rows have the same timestamp.
        is_new_expr = "min(batch_time) = max(batch_time) AS is_new"
        return (
            source.stacked()
            .where(f"item_num IS NOT NULL AND {IS_POSITIVE}")
            .selectExpr(*item_student_key, "current_timestamp() AS batch_time")
            .groupingSets([ITEM_KEY, item_student_key], *item_student_key)
            .agg(
                *exprs(
                    "grouping(estudiante_id) = 1 AS is_total",
                    "count(*) AS cnt",
                    is_new_expr,
                )
            )
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        new_participants_df = rows.where("is_new AND estudiante_id IS NOT NULL")
        self._members.append(batch_id, new_participants_df)
        counts_df = union_all(
            [self.read(), rows.where("is_total").select(*ITEM_KEY, "cnt")]
        )
        self._table.replace(batch_id, self._board(counts_df, new_participants_df))

    def read(self) -> DataFrame:
        return self._table.read()

    def _board(self, counts_df: DataFrame, uncounted_df: DataFrame) -> DataFrame:
        """Take each item's maximum `cnt`, and add the enrolled participants in `uncounted_df` to its `n_students`."""
        enrolled_df = uncounted_df.join(self._students, "estudiante_id", "left_semi")
        return (
            union_all(
                [counts_df, enrolled_df.selectExpr(*ITEM_KEY, "1L AS n_students")]
            )
            .groupBy(*ITEM_KEY)
            .agg(
                *exprs("max(cnt) AS cnt", "coalesce(sum(n_students), 0) AS n_students")
            )
            .selectExpr(
                *ITEM_KEY,
                "cnt",
                f"{percent('cnt', self._students.count())} AS pct",
                "n_students",
            )
        )


class SlidingActivity(StreamJob[Logs]):
    """Counts distinct attendance and submission events per sliding event-time window.

    Each new event updates every window that contains it, however late it arrives.
    """

    stateful = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, folder)
        pin_settings(spark, folder, length=length, slide=slide)
        self._window = window("timestamp", length, slide)
        event_schema = "kind string, evento_id string, tipo_asistencia string, timestamp timestamp_ntz"
        self._seen = EventTable(spark, f"{folder}/events", event_schema)
        window_schema = ", ".join(
            [
                "window_start timestamp_ntz",
                *(f"{name} bigint" for name in WINDOW_COUNTS),
            ]
        )
        self._table = KeyedTable(
            spark, f"{folder}/windows", window_schema, key=["window_start"]
        )

    def changes(self, source: Logs) -> DataFrame:
        timestamped_df = source.stacked().where("timestamp IS NOT NULL")
        return timestamped_df.select(
            "kind", "evento_id", "tipo_asistencia", "timestamp", "recibido"
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self._seen.append(batch_id, self._seen.unseen(rows))
        increments_df = (
            self._seen.read(batch_id)
            .groupBy(self._window)
            .agg(
                *exprs(
                    *(
                        f"count_if({condition}) AS {name}"
                        for name, condition in WINDOW_COUNTS.items()
                    )
                )
            )
            .selectExpr(
                "window.start AS window_start", *WINDOW_COUNTS, "true AS revised"
            )
        )
        sums = exprs(
            *(f"sum({name}) AS {name}" for name in WINDOW_COUNTS),
            "bool_or(revised) AS revised",
        )
        windows_df = (
            union_all([self._table.read(), increments_df])
            .groupBy("window_start")
            .agg(*sums)
        )
        self._table.upsert(batch_id, windows_df.where("revised"))

    def read(self) -> DataFrame:
        return self._table.read()
