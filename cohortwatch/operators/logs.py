"""The attendance and submission event logs, and the row-level transformations that prepare them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortwatch.course import ASSIGNMENTS, SESSIONS, TRACKS, Track
from cohortwatch.functions.sql import literal
from cohortwatch.functions.times import parse_cutoff, parse_iso_time, parse_time
from cohortwatch.operators.columns import cast_columns, require_columns, with_exprs

# Predicates for rows of `Logs.stacked()`, where the other track's value column is null. They never evaluate to null.
IS_POSITIVE = f"coalesce({SESSIONS.positive}, {ASSIGNMENTS.positive}, false)"
IS_VALID = f"coalesce({SESSIONS.valid}, {ASSIGNMENTS.valid}, false)"
IS_SESSION = f"kind = '{SESSIONS.kind}'"
IS_SUBMISSION = f"kind = '{ASSIGNMENTS.kind}'"

OPTIONAL_COLUMNS = ("recibido", "escenario")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def per_track_expr(build_expr: Callable[[Track], str | int]) -> str:
    """Return SQL that selects the expression for each row's track in `Logs.stacked()`."""
    return f"IF({IS_SESSION}, {build_expr(SESSIONS)}, {build_expr(ASSIGNMENTS)})"


def before_cutoff_expr(cutoff: date | str, column: str = "timestamp") -> str:
    """Return a predicate for rows strictly before the start of the cutoff day. Null timestamps never match."""
    return f"{column} < {literal(parse_cutoff(cutoff))}"


def validate_and_cast_log(
    log: DataFrame, track: Track, legacy: bool = False
) -> DataFrame:
    """Check that a log has the required columns and cast them to their declared types.

    String timestamps may use a `T` or space separator, and a malformed one fails the job. `legacy` logs are known
    to contain malformed values, so their non-ISO timestamps become null instead.
    """
    require_columns(log, track.log_types, f"{track.log_name} log")
    if dict(log.dtypes)["timestamp"] == "string":
        log = with_exprs(
            log,
            {
                "timestamp": (
                    parse_iso_time("timestamp") if legacy else parse_time("timestamp")
                )
            },
        )
    return cast_columns(log, track.log_types)


class Logs(NamedTuple):
    """An attendance log and its corresponding submission log, as batch or streaming DataFrames."""

    sessions: DataFrame
    assignments: DataFrame

    @classmethod
    def unstacked(cls, events: DataFrame, *extra_columns: str) -> Logs:
        """Split the output of `stacked` back into a log pair, keeping any `extra_columns`."""
        logs = cls(events.where(IS_SESSION), events.where(IS_SUBMISSION))
        optional_columns = [
            *(name for name in OPTIONAL_COLUMNS if name in events.columns),
            *extra_columns,
        ]
        return logs.map(
            lambda log, track: log.withColumnRenamed(
                "item_num", track.item_column
            ).select(*track.log_types, *optional_columns)
        )

    def of(self, track: Track) -> DataFrame:
        """Return the log for the given track."""
        return self.sessions if track == SESSIONS else self.assignments

    def by_track(self) -> list[tuple[DataFrame, Track]]:
        """Return each log paired with its track."""
        return list(zip(self, TRACKS))

    def map(self, transform: Callable[[DataFrame, Track], DataFrame]) -> Logs:
        """Apply a transformation to both logs."""
        return Logs(*(transform(log, track) for log, track in self.by_track()))

    def where(self, condition: str) -> Logs:
        """Filter both logs."""
        return Logs(*(log.where(condition) for log in self))

    def typed(self, legacy: bool = False) -> Logs:
        """Validate and cast both logs with `validate_and_cast_log`."""
        return self.map(lambda log, track: validate_and_cast_log(log, track, legacy))

    def before(self, cutoff: date | str | None) -> Logs:
        """Filter to events before the start of the cutoff day. Keep all events if `cutoff` is None."""
        return self if cutoff is None else self.where(before_cutoff_expr(cutoff))

    def positive(self) -> Logs:
        """Drop absences and unsubmitted assignments, turning dense logs into sparse ones."""
        return self.map(lambda log, track: log.where(track.positive))

    def stacked(self, *extra_columns: str) -> DataFrame:
        """Union both logs, replacing the item columns with `kind` and `item_num` and keeping any `extra_columns`."""
        return union_all(
            log.selectExpr(
                f"'{track.kind}' AS kind",
                "evento_id",
                "estudiante_id",
                f"{track.item_column} AS item_num",
                track.value_column,
                "timestamp",
                *(name for name in OPTIONAL_COLUMNS if name in log.columns),
                *extra_columns,
            )
            for log, track in self.by_track()
        )

    def activity(self) -> DataFrame:
        """Return the stacked rows with a non-null student id and timestamp, regardless of their other values."""
        return self.stacked().where(
            "estudiante_id IS NOT NULL AND timestamp IS NOT NULL"
        )
