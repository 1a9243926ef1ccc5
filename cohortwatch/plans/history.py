"""Store a course's history so that the monitoring base for any past day can be built without a shuffle.

For each student, item and day, a base needs only the first row and the aggregated measures. The logs are
pre-aggregated to that grain, then shuffled once into the same buckets as the roster. This avoids skew: even an account
with a third of a log's rows ends up with one row per item and day. Cutoffs fall on midnight, so they never split a
daily row. A base is then built in one stage, where each task filters, aggregates and joins one bucket of the three tables.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import TRACKS, Track
from cohortwatch.functions.sql import exprs, quoted
from cohortwatch.operators.columns import cast_columns
from cohortwatch.operators.logs import Logs
from cohortwatch.operators.pivots import cell_measures
from cohortwatch.operators.sizes import resolve_programme_and_items
from cohortwatch.operators.summaries import summary_measures
from cohortwatch.operators.tallies import join_to_roster, tally
from cohortwatch.plans.monitoring import select_base_roster_columns, select_base_columns
from cohortwatch.runtime import run_in_parallel
from cohortwatch.sources.buckets import bucket_count
from cohortwatch.sources.colocated import ColocatedCopy
from cohortwatch.sources.manifest import FileChange
from cohortwatch.sources.tables import ROSTER, CourseTables

MIN_BUCKETS = 8


class CourseHistory:
    """The roster and daily aggregates of both logs, bucketed by student. Supports any cutoff and programme size."""

    def __init__(
        self, spark: SparkSession, folder: str, fewest_buckets: int = MIN_BUCKETS
    ):
        self._spark = spark
        self._fewest_buckets = fewest_buckets
        self._roster = ColocatedCopy(spark, f"{folder}/{ROSTER}", "id")
        self._logs = {
            track: ColocatedCopy(spark, f"{folder}/{track.log_name}", "estudiante_id")
            for track in TRACKS
        }

    def catch_up(self, tables: CourseTables) -> None:
        """Sync the course's new, modified and deleted files. The bucket count doubles as needed as the roster grows.

        The three tables commit independently, so an interrupted run may leave them out of sync until the next run.
        """

        def load_roster(files: Sequence[FileChange]) -> DataFrame:
            return cast_columns(
                select_base_roster_columns(tables.rows_in(ROSTER, files)),
                {"id": "bigint"},
            )

        def sync_log(track: Track) -> None:
            load_log = partial(_read_rows_with_measures, tables, track)
            self._logs[track].follow(
                tables.files(track.log_name),
                n_buckets,
                load_log,
                partial(_aggregate_by_day, track),
            )

        roster_files = tables.files(ROSTER)
        current_n_buckets = self._roster.layout().n_buckets
        current_n_buckets = current_n_buckets or max(
            bucket_count(self._spark, tables.roster().count()), self._fewest_buckets
        )
        self._roster.follow(roster_files, current_n_buckets, load_roster)
        n_buckets = max(
            bucket_count(self._spark, self._roster.read().count()), current_n_buckets
        )
        steps = [partial(sync_log, track) for track in TRACKS]
        if n_buckets > current_n_buckets:
            steps.append(
                partial(self._roster.follow, roster_files, n_buckets, load_roster)
            )
        run_in_parallel(self._spark, operator.call, steps)

    def base(
        self,
        cutoff: date | str | None = None,
        sessions: int | None = None,
        assignments: int | None = None,
    ) -> DataFrame:
        """Return the `build_monitoring_base` result for these arguments and the last synced files, with 64-bit ids.

        Omitting a total requires an extra scan of the item numbers.
        """
        students = self._roster.read()
        daily_logs = Logs(*(table.read() for table in self._logs.values())).before(
            cutoff
        )
        programme, items = resolve_programme_and_items(
            daily_logs, sessions, assignments
        )

        def aggregate_by_student(log: DataFrame, track: Track) -> DataFrame:
            summaries = [
                measure._replace(value=quoted(measure.name))
                for measure in summary_measures(track)
            ]
            return tally(log, [*cell_measures(track, items[track]), *summaries]).hint(
                "merge"
            )

        return select_base_columns(
            join_to_roster(students, *daily_logs.map(aggregate_by_student)),
            students.columns,
            programme,
        )


def _read_rows_with_measures(
    tables: CourseTables, track: Track, files: Sequence[FileChange]
) -> DataFrame:
    """Read the given log files and add the row-level value of each summary measure."""
    measure_exprs = (
        f"{measure.value} AS {quoted(measure.name)}"
        for measure in summary_measures(track)
    )
    return tables.log_in(track, files).selectExpr(*track.log_types, *measure_exprs)


def _aggregate_by_day(track: Track, rows: DataFrame) -> DataFrame:
    """Return the first row and aggregated measures per student, item and day. Null timestamps are grouped as one day."""
    first_row_expr = f"min(struct(timestamp, evento_id, {track.value_column})) AS first"
    agg_exprs = (
        f"{measure.fold}({quoted(measure.name)}) AS {quoted(measure.name)}"
        for measure in summary_measures(track)
    )
    daily_groups = rows.groupBy(
        "estudiante_id", track.item_column, *exprs("CAST(timestamp AS DATE) AS day")
    )
    return daily_groups.agg(*exprs(first_row_expr, *agg_exprs)).selectExpr(
        "* EXCEPT (day, first)", "first.*"
    )
