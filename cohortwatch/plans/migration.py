"""Migrate legacy dense logs to the sparse format."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from cohortwatch.course import TRACKS, Track
from cohortwatch.functions.sql import exprs
from cohortwatch.operators.logs import Logs, validate_and_cast_log
from cohortwatch.runtime import run_in_parallel
from cohortwatch.sources.folders import write_table

logger = logging.getLogger(__name__)


class MigrationResult(NamedTuple):
    """The stored sparse logs, and the number of non-null timestamps that failed to parse in each log."""

    logs: Logs
    unreadable_times: dict[str, int]


def migrate_dense_logs(dense_logs: Logs, out_dir: str) -> MigrationResult:
    """Write the positive rows, with parsed timestamps and no extra columns, to `<out_dir>/<log>/escenario=<label>`.

    A rerun overwrites the previous output.
    """

    def migrate_log(source: tuple[DataFrame, Track]) -> tuple[DataFrame, int]:
        log, track = source
        observation = Observation()
        sparse_log = (
            validate_and_cast_log(
                log.selectExpr("*", "timestamp AS time_text"), track, legacy=True
            )
            .where(track.positive)
            .observe(
                observation,
                *exprs(
                    "count_if(timestamp IS NULL AND time_text IS NOT NULL) AS unreadable"
                ),
            )
            .selectExpr(*track.log_types, "escenario")
        )
        stored_log = write_table(
            sparse_log, f"{out_dir}/{track.log_name}", ["escenario"]
        )
        count = observation.get["unreadable"]
        logger.log(
            logging.WARNING if count else logging.INFO,
            "%s had %d unreadable times",
            track.log_name,
            count,
        )
        # Spark reads an empty-string partition value back as null.
        return stored_log.fillna({"escenario": ""}), count

    logs, parse_error_counts = zip(
        *run_in_parallel(
            dense_logs.sessions.sparkSession, migrate_log, dense_logs.by_track()
        )
    )
    return MigrationResult(
        Logs(*logs),
        {track.log_name: count for track, count in zip(TRACKS, parse_error_counts)},
    )
