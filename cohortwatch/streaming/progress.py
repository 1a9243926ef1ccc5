"""Streaming jobs that track student progress.

Each job's state is a fixed-size aggregate per student, or per student and item. A
micro-batch writes only the rows whose aggregate changed and never reads the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortwatch.course import STANDARD_PROGRAMME, TRACKS, Programme
from cohortwatch.functions.scoring import earned_points
from cohortwatch.functions.sql import exprs, literal
from cohortwatch.operators.logs import IS_SESSION, IS_SUBMISSION, IS_VALID, Logs
from cohortwatch.operators.progress import (
    completion_measures,
    completion_time_exprs,
    filter_to_programme,
)
from cohortwatch.operators.tallies import roster_ids, aggregate_combined_logs
from cohortwatch.plans.arrivals import AggregateBatch
from cohortwatch.plans.stored_base import StoredBase
from cohortwatch.sources.folders import pin_settings
from cohortwatch.sources.stores import KeyedTable
from cohortwatch.streaming.job import StreamJob

MILESTONES = (25, 50, 75)
PROMPT_SUBMISSION_WINDOW = timedelta(hours=48)


class LiveBase(StreamJob[Logs]):
    """Incrementally update the monitoring base for students with new events."""

    def __init__(
        self, folder: str, roster: DataFrame, programme: Programme = STANDARD_PROGRAMME
    ):
        super().__init__(roster.sparkSession, folder)
        self.base = StoredBase(f"{folder}/base", roster, programme)

    def start(
        self, source: Logs, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Sync roster changes since the last run, then start the streaming query."""
        self.base.sync_roster()
        return super().start(source, trigger_interval)

    def changes(self, source: Logs) -> DataFrame:
        return self.base.tally(source)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.base.apply(
            AggregateBatch(str(batch_id), batch_df, batch_df.count(), complete=True)
        )

    def read(self) -> DataFrame:
        return self.base.read()


class ScoreMilestones(StreamJob[Logs]):
    """Track when each student on the roster first reached each score milestone, and their points at that time.

    An item's points count from its earliest event time. A late event can move a milestone earlier,
    and a late backdated absence can delay or retract it. Milestones are stored for every account and
    filtered by roster at read time, so a student who enrols later still has their full history.
    """

    def __init__(
        self,
        folder: str,
        roster: DataFrame,
        programme: Programme = STANDARD_PROGRAMME,
        milestones: Sequence[int] = MILESTONES,
    ):
        super().__init__(roster.sparkSession, folder)
        item_counts = {
            "sessions": programme.sessions,
            "assignments": programme.assignments,
        }
        pin_settings(self.spark, folder, milestones=sorted(milestones), **item_counts)
        self._students = roster_ids(roster)
        self._programme = programme
        self._milestones = milestones
        schema = "estudiante_id bigint, milestone int, reached_at timestamp_ntz, points double"
        self._table = KeyedTable(
            self.spark,
            f"{folder}/milestones",
            schema,
            key=["estudiante_id", "milestone"],
        )

    def changes(self, source: Logs) -> DataFrame:
        timestamped_logs = source.map(
            lambda log, track: filter_to_programme(log, track, self._programme)
        ).where("timestamp IS NOT NULL")
        return aggregate_combined_logs(
            timestamped_logs,
            {track: completion_measures(track, self._programme) for track in TRACKS},
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        milestone_exprs = [
            f"struct({milestone} AS milestone, min(IF(points >= {milestone}, done_at, NULL)) AS reached_at, "
            f"min(IF(points >= {milestone}, points, NULL)) AS points)"
            for milestone in self._milestones
        ]
        milestones_df = (
            self._running_points(batch_df)
            .groupBy("estudiante_id")
            .agg(*exprs(f"array({', '.join(milestone_exprs)}) AS outcomes"))
            .selectExpr("estudiante_id", "inline(outcomes)")
        )
        self._table.upsert(batch_id, milestones_df, delete_if="reached_at IS NULL")

    def read(self) -> DataFrame:
        return self._table.read().join(self._students, "estudiante_id", "left_semi")

    def _running_points(self, aggregates_df: DataFrame) -> DataFrame:
        """Return cumulative `points` per student and completed item, plus a zero-point row so every student appears."""
        item_exprs = [
            f"struct('{track.kind}' AS kind, {time_expr} AS done_at)"
            for track in TRACKS
            for time_expr in completion_time_exprs(track, self._programme)
        ]
        window_spec = "OVER (PARTITION BY estudiante_id ORDER BY done_at)"
        running_counts = [
            f"count_if({condition}) {window_spec}"
            for condition in (IS_SESSION, IS_SUBMISSION)
        ]
        return (
            aggregates_df.selectExpr(
                "estudiante_id", f"inline(array(NULL, {', '.join(item_exprs)}))"
            )
            .where("done_at IS NOT NULL OR kind IS NULL")
            .selectExpr(
                "estudiante_id",
                "done_at",
                f"{earned_points(*running_counts, self._programme)} AS points",
            )
        )


class AttendanceToSubmission(StreamJob[Logs]):
    """Track the first attendance and first submission per student and item, and classify the delay between them.

    Only the earliest time on each side matters, so this uses an aggregation. A stream-stream join would
    keep every event in state and pair all of a hot key's attendances with all of its submissions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        programme: Programme = STANDARD_PROGRAMME,
        prompt: timedelta = PROMPT_SUBMISSION_WINDOW,
    ):
        super().__init__(spark, folder)
        pin_settings(
            spark,
            folder,
            sessions=programme.sessions,
            assignments=programme.assignments,
            prompt=prompt,
        )
        self._programme = programme
        self._prompt = prompt
        schema = """estudiante_id bigint, item_num int, attended_at timestamp_ntz, submitted_at timestamp_ntz,
                    outcome string"""
        self._table = KeyedTable(
            spark, f"{folder}/matches", schema, key=["estudiante_id", "item_num"]
        )

    def changes(self, source: Logs) -> DataFrame:
        outcome_expr = f"""CASE WHEN submitted_at IS NULL THEN 'attended_only'
                           WHEN attended_at IS NULL THEN 'submitted_only'
                           WHEN submitted_at < attended_at THEN 'submitted_first'
                           WHEN submitted_at - attended_at <= {literal(self._prompt)} THEN 'prompt'
                           ELSE 'slow' END"""
        conditions = {"attended_at": IS_SESSION, "submitted_at": IS_SUBMISSION}
        return (
            source.map(
                lambda log, track: filter_to_programme(log, track, self._programme)
            )
            .activity()
            .where(f"{IS_SUBMISSION} OR {IS_VALID}")
            .groupBy("estudiante_id", "item_num")
            .agg(
                *exprs(
                    *(
                        f"min(IF({cond}, timestamp, NULL)) AS {name}"
                        for name, cond in conditions.items()
                    )
                )
            )
            .selectExpr("*", f"{outcome_expr} AS outcome")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self._table.read()
