"""Final daily participation metrics, published exactly once when each day closes.

The watermark uses the platform's receipt time, so a device with clock skew cannot close a day. An on-time event
opens a session window that lasts until its day closes, and its duplicates fall into the same window. In append mode
the watermark then emits all of a day's distinct events in one micro-batch and evicts them, so state holds only the
days that are still open.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr, session_window

from cohortwatch.course import TRACKS, Track
from cohortwatch.functions.sql import exprs, literal
from cohortwatch.functions.times import micros_between
from cohortwatch.operators.logs import IS_VALID, Logs, union_all
from cohortwatch.runtime import literal_table, temporary_steps
from cohortwatch.sources.folders import literal_path, pin_settings
from cohortwatch.sources.stores import AppendTable, EventTable, KeyedTable
from cohortwatch.streaming.job import StreamJob, cached

ALLOWED_LATENESS = timedelta(days=7)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

DAY_KEY = ("kind", "event_date", "closed_at")
EVENT_COLUMNS = (*DAY_KEY, "evento_id", "estudiante_id", "positive")
ON_TIME_METRICS = {
    "n_events": "count(*)",
    "n_positive": "count_if(positive)",
    "n_students": "count(DISTINCT estudiante_id)",
}
DAY_SCHEMA = "kind string, event_date date, closed_at timestamp_ntz"
LATE_EVENT_SCHEMA = f"""{DAY_SCHEMA}, evento_id string, estudiante_id bigint, item_num int, tipo_asistencia string,
                   entregado boolean, timestamp timestamp_ntz, recibido timestamp_ntz, reason string"""
# Each log's latest receipt time, and the watermark up to which days have been published.
WATERMARK_NAMES = (*(track.kind for track in TRACKS), "closed_through")


class DailyClose(StreamJob[Logs]):
    """Counts distinct on-time events, the positive ones, distinct students and late events per log and closed day.

    A day closes `wait` after it ends, and an event received from then on is late. Each log must arrive in receipt
    order, but one may run ahead of the other: a day closes when both have passed its closing time, or when one has
    and the job has caught up. A folder that was initialised with a different `wait` is rejected.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, wait: timedelta = ALLOWED_LATENESS
    ):
        if wait < timedelta(0) or wait.microseconds:
            raise ValueError("The waiting time must be whole seconds, and not negative")
        super().__init__(spark, folder)
        pin_settings(spark, folder, wait=wait)
        self._wait = wait
        metrics_schema = ", ".join(f"{name} bigint" for name in ON_TIME_METRICS)
        self._days = AppendTable(
            spark, f"{folder}/days", f"{DAY_SCHEMA}, {metrics_schema}"
        )
        self._aside = EventTable(spark, f"{folder}/set-aside", LATE_EVENT_SCHEMA)
        watermark_schema = ", ".join(
            f"{name} timestamp_ntz" for name in WATERMARK_NAMES
        )
        self._clocks = KeyedTable(
            spark, f"{folder}/clocks", watermark_schema, key=["closed_through"]
        )
        # Cache of the (batch ID, watermarks) that this job last wrote or read.
        self._last_clocks = (None, Row(**dict.fromkeys(WATERMARK_NAMES, EPOCH)))

    def changes(self, source: Logs) -> DataFrame:
        """Union the distinct events of the days being closed (flagged `closing`) with all newly arrived rows."""
        heartbeats = self.spark.readStream.schema("recibido timestamp_ntz")
        heartbeats = heartbeats.parquet(
            f"{literal_path(self.folder)}/heartbeats/*.parquet"
        )
        closed_at = f"CAST(event_date AS TIMESTAMP_NTZ) + {literal(DAY + self._wait)} AS closed_at"
        # A watermark needs a time-zone-aware timestamp. An epoch offset avoids depending on the session time zone.
        receipt_time = (
            f"timestamp_micros({micros_between(literal(EPOCH), 'recibido')}) AS clock"
        )

        def add_watermark(log_df: DataFrame, track: Track) -> DataFrame:
            return (
                union_all([log_df, heartbeats])
                .selectExpr("*", receipt_time)
                .withWatermark("clock", "0 seconds")
            )

        def add_event_columns(df: DataFrame) -> DataFrame:
            return df.selectExpr(
                "*",
                f"{IS_VALID} AS positive",
                "CAST(timestamp AS DATE) AS event_date",
                closed_at,
            )

        # Rows with a non-positive gap open no window. They are not filtered out, as they must advance the watermark.
        gap_duration = "make_interval(0, 0, 0, 0, 0, 0, coalesce(CAST(closed_at - recibido AS DECIMAL(18, 6)), 0))"
        events_df = add_event_columns(source.map(add_watermark).stacked("clock"))
        closing_df = events_df.groupBy(
            *EVENT_COLUMNS, session_window("clock", expr(gap_duration))
        ).count()
        closing_df = closing_df.selectExpr(
            *DAY_KEY, "estudiante_id", "positive", "true AS closing"
        )
        # The window aggregation drops rows behind the watermark, so excluded events need a separate branch.
        incoming_df = add_event_columns(
            source.map(lambda log_df, track: union_all([log_df, heartbeats])).stacked()
        )
        return union_all([closing_df, incoming_df.selectExpr("*", "false AS closing")])

    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Write the daily metrics, excluded events and watermarks of a micro-batch.

        Watermarks are committed last, because the exclusion reasons depend on their previous values. A single pass
        commits the streaming state, observes the latest receipt times and caches only the rows to be written.
        """
        if self._clocks.has_batch(batch_id):
            # A replayed batch must still commit its state, by computing every partition.
            rows.count()
            return
        previous = self._now()
        reason_expr = f"""CASE WHEN timestamp IS NULL THEN 'untimed'
                          WHEN recibido >= closed_at THEN 'late'
                          WHEN closed_at <= {literal(previous.closed_through)} THEN 'out_of_order' END"""
        tagged_df = rows.selectExpr(
            "*", f"IF(closing OR evento_id IS NULL, NULL, {reason_expr}) AS reason"
        )
        max_exprs = (
            f"max(IF(kind = '{track.kind}', recibido, NULL)) AS {track.kind}"
            for track in TRACKS
        )
        stats = Observation()
        observed_df = tagged_df.observe(
            stats,
            *exprs(
                "bool_or(closing) AS any_closing",
                "count(reason) AS n_aside",
                *max_exprs,
            ),
        )

        with cached(observed_df.where("closing OR reason IS NOT NULL")) as output_df:
            output_df.select().write.format("noop").mode("append").save()
            any_closing, n_excluded, *receipt_times = stats.get.values()
            if any_closing:
                metrics = exprs(
                    *(
                        f"{metric_expr} AS {name}"
                        for name, metric_expr in ON_TIME_METRICS.items()
                    )
                )
                self._days.append(
                    batch_id, output_df.where("closing").groupBy(*DAY_KEY).agg(*metrics)
                )
            if n_excluded:
                self._aside.append(
                    batch_id, self._aside.unseen(output_df.where("reason IS NOT NULL"))
                )
        # A micro-batch's watermark is the slower log's latest receipt time as of the previous micro-batch.
        watermarks = [
            *(max(old, new or old) for old, new in zip(previous, receipt_times)),
            min(previous[: len(TRACKS)]),
        ]
        self._clocks.replace(
            batch_id, literal_table(self.spark, [watermarks], self._clocks.schema)
        )
        self._last_clocks = (
            str(batch_id),
            Row(**dict(zip(WATERMARK_NAMES, watermarks))),
        )

    def catch_up(self, source: Logs) -> DataFrame:
        """Process all available data. The slower log is then drained, so a heartbeat can advance its watermark."""
        super().catch_up(source)
        min_watermark, max_watermark = sorted(self._now()[: len(TRACKS)])
        if (min_watermark - self._wait).date() < (max_watermark - self._wait).date():
            heartbeat_df = literal_table(
                self.spark, [[max_watermark]], "recibido timestamp_ntz"
            )
            heartbeat_df.write.mode("append").parquet(f"{self.folder}/heartbeats")
            super().catch_up(source)
        return self.read()

    def published(self) -> DataFrame:
        """Return the published on-time metrics for closed days with at least one on-time event."""
        return self._days.read()

    def set_aside(self) -> DataFrame:
        """Return the deduplicated events excluded from the on-time metrics, each with its `reason`.

        The reason is `late`, `untimed`, or `out_of_order` (received on time, but reached the stream after its day had
        closed). A closed day's state is evicted, so an `out_of_order` event may duplicate one that was counted.
        """
        return self._aside.read()

    def read(self) -> DataFrame:
        late_df = self.set_aside().where(
            f"reason = 'late' AND closed_at <= {literal(self._now().closed_through)}"
        )
        sums = exprs(
            *(
                f"coalesce(sum({name}), 0) AS {name}"
                for name in (*ON_TIME_METRICS, "n_late")
            )
        )
        return (
            union_all([self.published(), late_df.selectExpr(*DAY_KEY, "1L AS n_late")])
            .groupBy(*DAY_KEY)
            .agg(*sums)
        )

    def _on_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Call `store` without caching and counting first, since it computes the whole micro-batch itself."""
        with temporary_steps():
            self.store(rows, batch_id)

    def _now(self) -> Row:
        """Return the stored watermarks, reloading them only if another job on this folder has updated them."""
        batch_ids = self._clocks.batches()
        if batch_ids and batch_ids[-1] != self._last_clocks[0]:
            self._last_clocks = (batch_ids[-1], self._clocks.read().first())
        return self._last_clocks[1]
