"""Test that bases from the co-located history match those from the logs without a shuffle. All events are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from cohortwatch import CourseTables, build_monitoring_base
from cohortwatch.course import ABSENT, ASSIGNMENTS, LIVE, RECORDED, SESSIONS
from cohortwatch.plans.history import CourseHistory
from cohortwatch.sources import colocated
from cohortwatch.sources.colocated import ColocatedCopy
from cohortwatch.sources.manifest import FileManifest
from tests.support import make_log, make_roster, write_table_file, rows, unreadable


class HistoryHarness:
    """Test harness that writes course tables one file at a time and maintains their history."""

    def __init__(self, spark, folder: Path, students):
        self.spark = spark
        self.folder = folder / "course"
        self.out = folder / "a history [1], {2}"
        self.tables = CourseTables(spark, str(self.folder))
        self.history = CourseHistory(spark, str(self.out), fewest_buckets=2)
        self.attendance = ColocatedCopy(spark, f"{self.out}/sesiones", "estudiante_id")
        self.enrol("first", students)
        write_table_file(
            self.folder,
            "trabajos",
            make_log(spark, ASSIGNMENTS, [("t", 1, 1, False, "02-07")]),
        )

    def enrol(self, file_name: str, students) -> Path:
        return write_table_file(
            self.folder, "estudiantes", make_roster(self.spark, students), file_name
        )

    def put(self, file_name: str, *events) -> Path:
        return write_table_file(
            self.folder, "sesiones", make_log(self.spark, SESSIONS, events), file_name
        )

    def catch_up(self) -> None:
        self.history.catch_up(self.tables)

    def assert_as_from_the_logs(
        self, cutoff=None, n_sessions=2, n_assignments=1
    ) -> None:
        actual_df = self.history.base(cutoff, n_sessions, n_assignments)
        expected_df = build_monitoring_base(
            *self.tables.roster_and_logs(), cutoff, n_sessions, n_assignments
        )
        assert actual_df.dtypes == expected_df.dtypes and rows(actual_df) == rows(
            expected_df
        )
        assert (
            "Exchange" not in actual_df._jdf.queryExecution().executedPlan().toString()
        )


def test_base_avoids_shuffle_and_bucket_skew_for_any_cutoff_and_item_count(
    spark, tmp_path
):
    course = HistoryHarness(spark, tmp_path, [1, 2, 3, 4, 2**63 - 1])
    rng = random.Random(3)
    timestamps = [None, "02-05 23:59:59.999999", "02-06", "02-06 10:00", "02-09"]

    def make_event(index: int, students: list) -> tuple:
        choices = (
            students,
            [None, 0, 1, 2],
            [LIVE, RECORDED, ABSENT, None],
            timestamps,
        )
        return f"e{index}", *map(rng.choice, choices)

    regular_events = [make_event(i, [1, 2, 9, None, 2**63 - 1]) for i in range(50)]
    course.put(
        "ordinary",
        *regular_events,
        *regular_events[:9],
        ("nobody's", None, 3, LIVE, "02-09"),
    )
    course.put("busy", *(make_event(i, [3]) for i in range(50, 2000)))
    course.catch_up()
    assert course.attendance.read().where("estudiante_id = 3").count() == 16
    for args in [(None, None, None), ("2024-02-06", None, 1), ("2024-02-09", 1, 2)]:
        course.assert_as_from_the_logs(*args)
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("cohortwatch_")
    ]


def test_incremental_update_reads_only_changed_files_and_their_batches(spark, tmp_path):
    course = HistoryHarness(spark, tmp_path, [1, 2])
    course.put("february", ("a", 1, 1, LIVE, "02-06"), ("b", 2, 1, LIVE, "02-06"))
    course.catch_up()
    processed_files = list(course.folder.glob("*/*.parquet"))

    absence_file = course.put("voiding", ("void", 1, 1, ABSENT, "02-05"))
    course.put("march", ("c", 3, 2, LIVE, "03-06"), ("b", 2, 1, LIVE, "02-06"))
    course.enrol("later", [3])
    with unreadable([*processed_files, *course.out.glob("[st]*/segments/*/*.parquet")]):
        course.catch_up()
    course.assert_as_from_the_logs()

    absence_file.unlink()
    course.enrol("later", [3, 4])
    with unreadable(processed_files):
        course.catch_up()
    course.assert_as_from_the_logs()

    history_paths = sorted(course.out.rglob("*"))
    with unreadable(course.folder.glob("*/*.parquet")):
        course.catch_up()
        assert (
            CourseHistory(spark.newSession(), str(course.out))
            .base("2024-03-01", 2, 1)
            .count()
            == 4
        )
    assert sorted(course.out.rglob("*")) == history_paths


def test_compacts_and_rebuckets_segments_without_rereading_logs(
    spark, as_if_huge, tmp_path, monkeypatch
):
    monkeypatch.setattr(colocated, "MAX_SEGMENTS", 2)
    course = HistoryHarness(spark, tmp_path, range(8))
    processed_files = [course.put("0", ("e0", 1, 1, LIVE, "02-06 12:00"))]
    course.catch_up()
    for i, status in ((1, RECORDED), (2, ABSENT)):
        new_file = course.put(str(i), (f"e{i}", 1, 1, status, f"02-06 0{i}:00"))
        with unreadable(processed_files):
            course.catch_up()
        processed_files.append(new_file)
    assert (
        len(course.attendance.layout().segments)
        == 1
        == course.attendance.read().count()
    )

    course.enrol("crowd", range(8, 40))
    with unreadable(processed_files):
        course.catch_up()
    assert course.attendance.layout().n_buckets == 8
    course.assert_as_from_the_logs()


def test_ignores_uncommitted_run_and_handles_deleting_all_log_files(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*args) -> None:
        raise RuntimeError("stopped")

    course = HistoryHarness(spark, tmp_path, [1])
    with pytest.raises(FileNotFoundError):
        course.history.base()
    files = [course.put("one", ("a", 1, 1, LIVE, "02-06"))]
    course.catch_up()

    files.append(course.put("two", ("b", 1, 2, LIVE, "02-07")))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(FileManifest, "commit", fail_commit)
        course.catch_up()
    assert course.attendance.read().count() == 1
    course.catch_up()
    course.assert_as_from_the_logs()

    for file in files:
        file.unlink()
    course.catch_up()
    assert rows(
        course.history.base().select("sesiones_asistidas", "trabajos_entregados")
    ) == [(None, 1)]
