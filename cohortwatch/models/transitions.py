"""Markov chain attendance forecast based on transitions between the live, recorded and absent states."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from cohortwatch.course import STANDARD_PROGRAMME, STATES, Programme
from cohortwatch.operators.logs import before_cutoff_expr
from cohortwatch.reports.attendance import attendance_transitions
from cohortwatch.runtime import literal_table


def attendance_forecast(
    roster: DataFrame,
    sessions: DataFrame,
    cutoff: date | str,
    sessions_held: int,
    programme: Programme = STANDARD_PROGRAMME,
) -> DataFrame:
    """Forecast the number of students in each state for every session after `sessions_held`.

    The transition matrix is estimated from all sessions held before the cutoff and applied from the
    last of them onwards. A state with no observed outgoing transitions is treated as absorbing.
    """
    if not 2 <= sessions_held <= programme.sessions:
        raise ValueError(
            f"A forecast needs between 2 and {programme.sessions} sessions held, not {sessions_held}"
        )
    transitions = attendance_transitions(
        roster,
        sessions.where(before_cutoff_expr(cutoff)),
        Programme(sessions=sessions_held),
    )

    transition_counts, state_counts = np.zeros((len(STATES), len(STATES))), np.zeros(
        len(STATES)
    )
    for row in transitions.collect():
        from_index = STATES.index(row.from_state)
        to_index = STATES.index(row.to_state)
        transition_counts[from_index, to_index] += row.n_students
        if row.sesion_num == sessions_held - 1:
            state_counts[to_index] += row.n_students
    row_totals = transition_counts.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        transition_counts, row_totals, out=np.eye(len(STATES)), where=row_totals > 0
    )

    forecast = []
    for session in range(sessions_held + 1, programme.sessions + 1):
        state_counts = state_counts @ transition_matrix
        forecast += [
            (session, state, expected)
            for state, expected in zip(STATES, state_counts.tolist())
        ]
    schema = "sesion_num int, session_state string, expected_students double"
    return literal_table(roster.sparkSession, forecast, schema)
