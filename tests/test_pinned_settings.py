"""Test that resuming a job with different settings fails instead of mixing rows from both configurations."""

from __future__ import annotations

from datetime import timedelta

import pytest

from cohortwatch import Programme
from cohortwatch.plans.event_store import EventStore
from cohortwatch.plans.stored_base import StoredBase
from cohortwatch.streaming.daily_close import DailyClose
from cohortwatch.streaming.feeds import SlidingActivity
from cohortwatch.streaming.presence import InactivityAlerts, StudyVisits
from cohortwatch.streaming.progress import (
    AttendanceToSubmission,
    LiveBase,
    ScoreMilestones,
)
from tests.support import make_roster

SHORT = Programme(sessions=2)
HOUR = timedelta(hours=1)
JOBS_WITH_ROSTER = (StoredBase, LiveBase, ScoreMilestones, InactivityAlerts)
CHANGED_SETTINGS_CASES = [
    (EventStore, {"programme": SHORT}),
    (StoredBase, {"programme": SHORT}),
    (LiveBase, {"programme": SHORT}),
    (ScoreMilestones, {"programme": SHORT}),
    (ScoreMilestones, {"milestones": range(1, 100)}),
    (AttendanceToSubmission, {"prompt": HOUR}),
    (InactivityAlerts, {"silence": HOUR}),
    (StudyVisits, {"silence": HOUR}),
    (SlidingActivity, {"slide": "1 hour"}),
    (DailyClose, {"wait": HOUR}),
]


@pytest.mark.parametrize(("kind", "other"), CHANGED_SETTINGS_CASES)
def test_resuming_job_requires_original_settings(spark, tmp_path, kind, other):
    job_dir = str(tmp_path / "a job [1]")
    args = (
        (job_dir, make_roster(spark, [1]))
        if kind in JOBS_WITH_ROSTER
        else (spark, job_dir)
    )
    kind(*args, **other)
    with pytest.raises(ValueError, match="was begun with"):
        kind(*args)
    kind(*args, **other)
