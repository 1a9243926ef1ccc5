"""Expressions for the programme schedule. Items outside the programme evaluate to null."""

from __future__ import annotations

from datetime import timedelta

from cohortwatch.course import SESSIONS, Programme, Track
from cohortwatch.functions.sql import literal


def spread_session(assignment: str, programme: Programme) -> str:
    """Map an assignment to its session, distributing assignments evenly across sessions."""
    offset = f"({assignment} - 1) * {max(programme.sessions - 1, 0)} DIV {max(programme.assignments - 1, 1)}"
    return f"IF({assignment} BETWEEN 1 AND {programme.assignments}, CAST(1 + {offset} AS INT), NULL)"


def paired_session(assignment: str, programme: Programme) -> str:
    """Map an assignment to its session, assuming one assignment every second session."""
    return f"IF({assignment} BETWEEN 1 AND {programme.assignments}, 2 * {assignment}, NULL)"


def scheduled_time(track: Track, item: str, programme: Programme) -> str:
    """Return an item's scheduled timestamp. An assignment uses the timestamp of its session."""
    session = item if track == SESSIONS else spread_session(item, programme)
    offset = f"{literal(programme.end - programme.start)} * ({session} - 1) / {max(programme.sessions - 1, 1)}"
    return f"IF({item} BETWEEN 1 AND {programme.total(track)}, {literal(programme.start)} + {offset}, NULL)"


def session_window_margin(programme: Programme) -> timedelta:
    """Return the margin on each side of a session: the allowance, capped so adjacent windows don't overlap."""
    return min(
        programme.allowance,
        (programme.end - programme.start) / (2 * max(programme.sessions, 1)),
    )
