"""Streaming jobs for sessionizing student activity and alerting on inactivity.

Both jobs store activity spans (see `operators.spans`) and merge each micro-batch into the existing
spans of the affected students, so a late event can extend a span or merge two spans.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.functions.sql import literal
from cohortwatch.operators.logs import IS_SESSION, IS_SUBMISSION, Logs, union_all
from cohortwatch.operators.spans import (
    VISIT_INACTIVITY_GAP,
    merge_spans,
    aggregate_spans_by_slot,
)
from cohortwatch.operators.tallies import roster_ids
from cohortwatch.runtime import materialize, materialize_with_metrics
from cohortwatch.sources.folders import pin_settings
from cohortwatch.sources.stores import EventTable, KeyedTable
from cohortwatch.streaming.job import StreamJob

INACTIVITY_THRESHOLD = timedelta(hours=168)

SPAN_SCHEMA = "estudiante_id bigint, span_start timestamp_ntz, span_end timestamp_ntz"
SPAN_KEY = ("estudiante_id", "span_start")

# Visits are partitioned by start day. The rare visits longer than a day go to a dedicated partition.
DAY_EXPR = "unix_date(CAST(span_start AS DATE))"
LONG_VISIT_PARTITION = -(2**31)


class StudyVisits(StreamJob[Logs]):
    """Sessionize each account's deduplicated events into visits, splitting on gaps longer than `silence`."""

    stateful = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        silence: timedelta = VISIT_INACTIVITY_GAP,
    ):
        super().__init__(spark, folder)
        pin_settings(spark, folder, silence=silence)
        self._silence = silence
        event_schema = "kind string, evento_id string, estudiante_id bigint, timestamp timestamp_ntz"
        self._seen = EventTable(spark, f"{folder}/events", event_schema)
        visit_schema = (
            f"{SPAN_SCHEMA}, n_sessions bigint, n_submissions bigint, day int"
        )
        self._visits = KeyedTable(
            spark, f"{folder}/visits", visit_schema, (*SPAN_KEY, "day"), part="day"
        )

    def changes(self, source: Logs) -> DataFrame:
        return source.activity().select(
            "kind", "evento_id", "estudiante_id", "timestamp", "recibido"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.append(batch_id, self._seen.unseen(batch_df))
        count_conditions = {"n_sessions": IS_SESSION, "n_submissions": IS_SUBMISSION}
        spans_df = aggregate_spans_by_slot(
            self._seen.read(batch_id), self._silence, count_conditions
        )
        incoming_df, metrics = materialize_with_metrics(
            spans_df, "arrived-spans", days=f"collect_set({DAY_EXPR})"
        )

        margin_days = 1 + math.ceil(2 * self._silence / timedelta(days=1))
        nearby_days = {
            day + offset
            for day in metrics["days"]
            for offset in range(-margin_days, margin_days + 1)
        }
        existing_df = self._visits.read(
            _distinct_students(incoming_df), parts={LONG_VISIT_PARTITION, *nearby_days}
        )
        merged_df = merge_spans(
            union_all([existing_df.drop("day"), incoming_df]), self._silence
        )
        partition_expr = f"IF(span_end - span_start > INTERVAL 24 HOURS, {LONG_VISIT_PARTITION}, {DAY_EXPR}) AS day"
        self._visits.revise(
            batch_id, existing_df, merged_df.selectExpr("*", partition_expr)
        )

    def read(self) -> DataFrame:
        visits_df = self._visits.read().drop("day")
        return visits_df.withColumnsRenamed(
            {"span_start": "visit_start", "span_end": "visit_end"}
        )


class InactivityAlerts(StreamJob[Logs]):
    """Emit an alert each time a student on the roster is inactive for longer than `silence`.

    The clock is the maximum event time across both streams. An alert opens when the clock passes
    `alert_at`, closes when the student returns, and is retracted if a late event fills the gap. Duplicate
    events cannot change an activity span, so the streaming query itself is stateless.

    Every account's spans are stored with the alert that follows each, even if it is not yet due. Alerts are filtered
    by clock and roster at read time, so a micro-batch reads only the buckets that hold its own students' spans.
    """

    stateful = False

    def __init__(
        self, folder: str, roster: DataFrame, silence: timedelta = INACTIVITY_THRESHOLD
    ):
        super().__init__(roster.sparkSession, folder)
        pin_settings(self.spark, folder, silence=silence)
        self._students = roster_ids(roster)
        self._silence = silence
        self._spells = KeyedTable(self.spark, f"{folder}/spells", SPAN_SCHEMA, SPAN_KEY)
        schema = "estudiante_id bigint, last_seen timestamp_ntz, alert_at timestamp_ntz, returned_at timestamp_ntz"
        self._alerts = KeyedTable(
            self.spark, f"{folder}/alerts", schema, key=["estudiante_id", "last_seen"]
        )
        self._clock = KeyedTable(
            self.spark, f"{folder}/clock", "clock timestamp_ntz", key=["clock"]
        )

    def changes(self, source: Logs) -> DataFrame:
        return source.activity().select("estudiante_id", "timestamp")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit alerts before spans, because the alerts are derived from the spans' previous state."""
        incoming_df, metrics = materialize_with_metrics(
            aggregate_spans_by_slot(batch_df, self._silence),
            "arrived-spans",
            n="count(*)",
        )
        if not metrics["n"]:
            return
        existing_df = materialize(
            self._spells.read(_distinct_students(incoming_df)), "touched-spells"
        )
        merged_df = materialize(
            merge_spans(union_all([existing_df, incoming_df]), self._silence),
            "merged-spells",
        )

        alerts_df = merged_df.selectExpr(
            "estudiante_id",
            "span_end AS last_seen",
            f"span_end + {literal(self._silence)} AS alert_at",
            "lead(span_start) OVER (PARTITION BY estudiante_id ORDER BY span_start) AS returned_at",
        )
        superseded_df = existing_df.join(
            merged_df, ["estudiante_id", "span_end"], "left_anti"
        )
        retracted_df = superseded_df.selectExpr(
            "estudiante_id", "span_end AS last_seen"
        )
        self._alerts.upsert(
            batch_id, union_all([alerts_df, retracted_df]), delete_if="alert_at IS NULL"
        )
        self._spells.revise(batch_id, existing_df, merged_df, metrics["n"])
        event_times_df = self._clock.read().union(incoming_df.select("span_end"))
        self._clock.replace(batch_id, event_times_df.selectExpr("max(clock) AS clock"))

    def read(self) -> DataFrame:
        clock_row = self._clock.read().first()
        due_alerts_df = self._alerts.read().where(
            f"alert_at < {literal(clock_row.clock)}" if clock_row else "false"
        )
        return due_alerts_df.join(self._students, "estudiante_id", "left_semi")


def _distinct_students(df: DataFrame) -> DataFrame:
    return df.select("estudiante_id").distinct()
