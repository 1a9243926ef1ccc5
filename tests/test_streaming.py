"""Streams that get their events in several deliveries, out of order, and break down on the way."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortwatch import CourseTables
from cohortwatch.course import ABSENT, LIVE, TRACKS
from cohortwatch.jobs import live_sql
from cohortwatch.jobs.common import base_overview, cast_scores_to_integer
from cohortwatch.streaming.feeds import EventFeed, ParticipationBoard, SlidingActivity
from cohortwatch.streaming.job import STATE_SETTINGS
from cohortwatch.streaming.landing import CsvLandingJob
from cohortwatch.streaming.presence import InactivityAlerts, StudyVisits
from cohortwatch.streaming.progress import (
    AttendanceToSubmission,
    LiveBase,
    ScoreMilestones,
)
from tests.support import (
    assert_matches_sql,
    at,
    list_bucket_files_without_key,
    make_logs,
    make_roster,
    rows,
    unreadable,
)

FINAL_RESULT_SQL = {
    LiveBase: live_sql.STREAM_MONITORING_BASE,
    EventFeed: live_sql.STREAM_EVENT_DEDUP,
    ParticipationBoard: live_sql.STREAM_ITEM_PARTICIPATION,
    InactivityAlerts: live_sql.STREAM_INACTIVITY_ALERTS,
    ScoreMilestones: live_sql.STREAM_SCORE_MILESTONES,
    SlidingActivity: live_sql.STREAM_SLIDING_ACTIVITY,
    StudyVisits: live_sql.STREAM_STUDY_VISITS,
    AttendanceToSubmission: live_sql.STREAM_ATTENDANCE_TO_SUBMISSION,
}
JOBS_WITHOUT_ROSTER = (SlidingActivity, StudyVisits, AttendanceToSubmission)


def write_input_batch(inbox: Path, number: int, tables) -> None:
    for track, table in zip(TRACKS, tables):
        folder = inbox / f"{track.log_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, folder / f"delivery-{number}.parquet")


def run_and_fail_before_commit(job, source) -> None:
    """Run a job whose micro-batch is stored but never acknowledged, so that Spark replays it."""
    store = job.store

    def store_and_fail(batch_rows, batch):
        store(batch_rows, batch)
        raise RuntimeError("stopped")

    job.store = store_and_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(source)


@pytest.mark.parametrize("kind", FINAL_RESULT_SQL, ids=lambda kind: kind.__name__)
def test_restarts_and_replays_end_in_the_batch_result(
    spark, odd_course, tmp_path, kind
):
    folder = str(tmp_path / "job")
    roster = CourseTables(spark, odd_course).roster()
    logs = [pq.read_table(f"{odd_course}/{track.log_name}.parquet") for track in TRACKS]

    def restarted():
        return (
            kind(spark, folder) if kind in JOBS_WITHOUT_ROSTER else kind(folder, roster)
        )

    for number, (start, stop) in enumerate([(0, 300), (300, 550), (550, None)]):
        write_input_batch(tmp_path, number, [log[start:stop] for log in logs])
        streams = CourseTables(spark, str(tmp_path)).log_streams()
        if number == 1:
            run_and_fail_before_commit(restarted(), streams)
        else:
            result = restarted().catch_up(streams)

    shaped = (
        base_overview(result)
        if kind is LiveBase
        else cast_scores_to_integer(result, "points", data_type="int")
    )
    assert_matches_sql(shaped, FINAL_RESULT_SQL[kind], odd_course)
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def follow(spark, tmp_path, job, *deliveries):
    """The job's stored result after each delivery of session events."""
    for number, events in enumerate(deliveries):
        write_input_batch(
            tmp_path, number, [log.toArrow() for log in make_logs(spark, events)]
        )
        yield rows(job.catch_up(CourseTables(spark, str(tmp_path)).log_streams()))


def test_an_alert_opens_closes_and_is_withdrawn(spark, tmp_path):
    job = InactivityAlerts(str(tmp_path / "job"), make_roster(spark, [1]))
    exactly_a_week = [("a", 1, 1, LIVE, "02-05"), ("b", None, 1, LIVE, "02-12")]
    someone_else_later = [("c", 99, 1, LIVE, "02-12 00:00:00.000001")]
    returns = [("d", 1, 2, LIVE, "02-15")]
    late_event = [("e", 1, 2, LIVE, "02-10")]
    assert list(
        follow(
            spark,
            tmp_path,
            job,
            exactly_a_week,
            someone_else_later,
            returns,
            late_event,
        )
    ) == [
        [],
        [(1, at("02-05"), at("02-12"), None)],
        [(1, at("02-05"), at("02-12"), at("02-15"))],
        [],
    ]


def test_a_micro_batch_of_alerts_opens_only_its_own_students_spells(
    spark, as_if_huge, tmp_path
):
    job = InactivityAlerts(str(tmp_path / "job"), make_roster(spark, range(40)))
    everyone = [(f"e{student}", student, 1, LIVE, "02-05") for student in range(40)]
    results = follow(spark, tmp_path, job, everyone, [("back", 3, 2, LIVE, "02-20")])
    assert next(results) == []
    with unreadable(
        list_bucket_files_without_key(tmp_path / "job/spells", "estudiante_id", 3)
    ):
        alerts = next(results)
    assert alerts == [
        (n, at("02-05"), at("02-12"), at("02-20") if n == 3 else None)
        for n in range(40)
    ]


def test_late_events_join_visits_across_midnight_and_over_days(spark, tmp_path):
    job = StudyVisits(spark, str(tmp_path / "job"))
    vigil = [
        (f"v{n}", 2, 1, LIVE, f"02-{10 + n // 48} {n // 2 % 24:02}:{n % 2 * 30:02}")
        for n in range(6 * 48)
    ]
    first = [("a", 1, 1, LIVE, "02-05 23:40"), ("b", 1, 1, LIVE, "02-06 00:40"), *vigil]
    _, visits = follow(
        spark,
        tmp_path,
        job,
        first,
        [("c", 1, 1, LIVE, "02-06 00:10"), ("d", 2, 1, LIVE, "02-16")],
    )
    assert visits == [
        (1, at("02-05 23:40"), at("02-06 00:40"), 3, 0),
        (2, at("02-10"), at("02-16"), 289, 0),
    ]


def test_a_backdated_absence_takes_a_milestone_away(spark, tmp_path):
    job = ScoreMilestones(
        str(tmp_path / "job"), make_roster(spark, [1]), milestones=[4]
    )
    results = follow(
        spark,
        tmp_path,
        job,
        [("a", 1, 1, LIVE, "02-06")],
        [("b", 1, 1, ABSENT, "02-05")],
    )
    assert list(results) == [[(1, 4, at("02-06"), 4)], []]


def test_landed_files_are_loaded_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    folder = str(tmp_path / "job")
    inbox.mkdir()
    # Made-up uploads, with one line that is broken on purpose.
    header = "evento_id,estudiante_id,sesion_num,tipo_asistencia,timestamp\n"
    (inbox / "sesiones_a.csv").write_text(
        header + 'a,1,1,EN VIVO,2024-02-05T09:00:00\nb,1,"cut\n'
    )
    (inbox / "estudiantes_a.csv").write_text("id\n1\n")
    run_and_fail_before_commit(CsvLandingJob(spark, folder), str(inbox))

    (inbox / "sesiones_b.csv").write_text(header)
    (inbox / "trabajos_a.csv").write_text(
        "timestamp,entregado,trabajo_num,estudiante_id,evento_id\n,TRUE,2,1,c\n\n"
    )
    job = CsvLandingJob(spark, folder)
    assert rows(job.catch_up(str(inbox))) == [
        ("sesiones_a.csv", 2, 1, 1, at("02-05 09:00"), at("02-05 09:00")),
        ("sesiones_b.csv", 0, 0, 0, None, None),
        ("trabajos_a.csv", 2, 1, 1, None, None),
    ]
    assert [rows(log) for log in job.logs()] == [
        [("a", 1, 1, LIVE, at("02-05 09:00"))],
        [("c", 1, 2, True, None)],
    ]
    assert rows(job.quarantine()) == [
        ("sesiones_a.csv", 3, 'b,1,"cut', "broken_quoting"),
        ("trabajos_a.csv", 3, "", "blank_line"),
    ]
