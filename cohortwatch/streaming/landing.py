"""Streaming ingestion of event CSV files from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import TRACKS, Track
from cohortwatch.functions.sql import exprs, build_schema_ddl
from cohortwatch.operators.logs import Logs, union_all
from cohortwatch.runtime import run_in_parallel
from cohortwatch.sources.csv_lines import (
    RAW_LINE_COLUMNS,
    number_lines,
    filter_by_family,
    parse_lines,
)
from cohortwatch.sources.folders import literal_path
from cohortwatch.sources.stores import AppendTable
from cohortwatch.sources.tables import BYTES_PER_MICRO_BATCH
from cohortwatch.streaming.job import StreamJob

LINE_TYPES = {
    "archivo": "string",
    "linea": "bigint",
    "accepted": "boolean",
    "texto": "string",
    "fault": "string",
}
LEDGER_SCHEMA = """archivo string, n_lines bigint, n_accepted bigint, n_rejected bigint,
                   first_time timestamp_ntz, last_time timestamp_ntz"""


class CsvLandingJob(StreamJob[str]):
    """Ingests each `sesiones_*` and `trabajos_*` file in a landing folder once, and records it in a ledger.

    Lines are validated as in batch ingestion. A file must be complete when it appears, so write it
    under a temporary name and then rename it.
    """

    stateful = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        bytes_per_batch: int = BYTES_PER_MICRO_BATCH,
    ):
        super().__init__(spark, folder)
        self._bytes_per_batch = bytes_per_batch
        self._ledger = AppendTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)
        self._lines = {
            track: AppendTable(
                spark,
                f"{folder}/{track.log_name}",
                build_schema_ddl(track.log_types | LINE_TYPES),
            )
            for track in TRACKS
        }

    def changes(self, source: str) -> DataFrame:
        file_glob = "{" + ",".join(track.log_name for track in TRACKS) + "}_*"
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", self._bytes_per_batch
        )
        return reader.text(literal_path(source), pathGlobFilter=file_glob).selectExpr(
            *RAW_LINE_COLUMNS
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        if self._ledger.has_batch(batch_id):
            return
        lines_df = number_lines(rows)

        def load_log(track: Track) -> DataFrame:
            parsed_df = parse_lines(
                filter_by_family(lines_df, track.log_name), track.log_types
            )
            self._lines[track].append(batch_id, parsed_df, quarantine_if="NOT accepted")
            return self._lines[track].read(batch_id)

        # Header lines have a null `accepted`. They are included so that header-only files appear in the ledger.
        results_df = union_all(
            [
                *run_in_parallel(self.spark, load_log, TRACKS),
                lines_df.where("linea = 1").select("archivo"),
            ]
        )
        metrics = exprs(
            "count(accepted) AS n_lines",
            "count_if(accepted) AS n_accepted",
            "count_if(NOT accepted) AS n_rejected",
            "min(timestamp) AS first_time",
            "max(timestamp) AS last_time",
        )
        self._ledger.append(batch_id, results_df.groupBy("archivo").agg(*metrics))

    def read(self) -> DataFrame:
        return self._ledger.read()

    def logs(self) -> Logs:
        """Return all accepted lines as typed logs."""
        lines = Logs(*(table.read() for table in self._lines.values()))
        return lines.where("accepted").map(
            lambda log_df, track: log_df.selectExpr(*track.log_types)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their file, line number, raw text and rejection reason."""
        rejected_df = union_all(
            table.read().where("NOT accepted") for table in self._lines.values()
        )
        return rejected_df.select("archivo", "linea", "texto", "fault")
