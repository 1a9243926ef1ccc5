"""Parsing, formatting and arithmetic for timezone-naive timestamps.

`date_format`, `date_trunc` and `timestampdiff` convert these through the session time zone, which
shifts timestamps in a daylight saving gap. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from cohortwatch.functions.sql import MICROSECOND, literal

ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?)?\z"


def parse_cutoff(cutoff: date | str) -> date:
    """Parse a cutoff from a `date` or a `YYYY-MM-DD` string; raise `ValueError` for anything else."""
    if isinstance(cutoff, date) and not isinstance(cutoff, datetime):
        return cutoff
    try:
        return datetime.strptime(cutoff, "%Y-%m-%d").date()
    except (TypeError, ValueError):
        raise ValueError(
            f"The cutoff must be a date written YYYY-MM-DD, not {cutoff!r}"
        ) from None


def parse_iso_time(text: str) -> str:
    """Parse a `YYYY-MM-DDTHH:MM:SS` timestamp with optional fractional seconds; null if invalid."""
    return f"IF({text} RLIKE {literal(ISO_TIME_PATTERN)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_time(text: str) -> str:
    """Parse `YYYY-MM-DD` with an optional time after a `T` or a space. Return null if empty; raise if invalid."""
    parsed = f"IF({text} RLIKE {literal(DATETIME_PATTERN)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    return f"IF({text} <> '', coalesce({parsed}, raise_error(concat('Unreadable time: ', {text}))), NULL)"


def format_iso_time(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 with six fractional digits, omitted for whole seconds."""
    text = f"replace(CAST({timestamp} AS STRING), ' ', 'T')"
    return f"IF(contains({text}, '.'), rpad({text}, 26, '0'), {text})"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"


def whole_days_between(start: str, end: str) -> str:
    """Return the number of whole 24-hour periods from `start` to `end`."""
    return f"extract(DAY FROM {end} - {start})"


def truncate_to_week(timestamp: str) -> str:
    """Truncate a timestamp to the date of the Monday that starts its week."""
    return f"trunc(CAST({timestamp} AS DATE), 'WEEK')"


def time_bucket(timestamp: str, width: timedelta) -> str:
    """Return the index of the fixed-width time bucket that contains a timestamp.

    `width` is rounded down to whole seconds, and buckets are numbered from `datetime.min`.
    """
    seconds = width // MICROSECOND // 1_000_000
    if seconds < 1:
        raise ValueError("A time slot must last at least one second")
    return f"(CAST({timestamp} - {literal(datetime.min)} AS BIGINT) DIV {seconds})"
