"""Expressions for a base's completed items, pending items and completion score."""

from __future__ import annotations

from cohortwatch.course import (
    LIVE,
    POINTS_PER_SURVEY,
    RECORDED,
    SESSIONS,
    SURVEY_FLAGS,
    TRACKS,
    Programme,
    Track,
)


def cell_is_done(track: Track, column: str) -> str:
    """Check whether an item column shows completion: attended live or by recording, or submitted."""
    return (
        f"({column} IN ('{LIVE}', '{RECORDED}'))"
        if track == SESSIONS
        else f"({column} = 1)"
    )


def pending_items(track: Track, programme: Programme) -> str:
    """Return the names of a row's pending items in a track, as an array in item order."""
    names = [
        f"IF({cell_is_done(track, column)}, NULL, '{column}')"
        for column in programme.item_names(track)
    ]
    # `array_compact` also has the effect of `sql.without_whole_stage_codegen`, which a base's wide projection needs.
    return f"array_compact(CAST(array({', '.join(names)}) AS ARRAY<STRING>))"


def count_done_cells(track: Track, programme: Programme) -> str:
    """Count a base row's completed items in a track as the total minus its pending items."""
    return f"{programme.total(track)} - size({track.pending_column})"


def scaled_completion_ratio(completed: str, total: int, scale: int = 1) -> str:
    """Compute scale * completed / total; 0 for a track without items."""
    return f"({scale}D * ({completed}) / {total})" if total else "0D"


def earned_points(
    completed_sessions: str, completed_assignments: str, programme: Programme
) -> str:
    """Compute the points that sessions and assignments contribute to the completion score."""
    track_points = [
        scaled_completion_ratio(completed, programme.total(track), track.points)
        for track, completed in zip(TRACKS, (completed_sessions, completed_assignments))
    ]
    return f"({' + '.join(track_points)})"


def completion_score(
    completed_sessions: str, completed_assignments: str, programme: Programme
) -> str:
    """Sum a row's session, assignment and survey points; null if either survey flag is null."""
    survey_points = " + ".join(
        f"{POINTS_PER_SURVEY}D * {flag}" for flag in SURVEY_FLAGS
    )
    return f"({earned_points(completed_sessions, completed_assignments, programme)} + {survey_points})"
