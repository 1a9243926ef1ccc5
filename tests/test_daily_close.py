"""The daily close publishes each day exactly once, regardless of batch boundaries, and then evicts its state."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from cohortwatch import CourseTables
from cohortwatch.course import ABSENT, LIVE, TRACKS
from cohortwatch.jobs.live_sql import STREAM_DAILY_CLOSE
from cohortwatch.streaming.daily_close import DailyClose
from tests.support import (
    assert_matches_sql,
    at,
    make_logs,
    rows,
    stages_run,
    unreadable,
)
from tests.test_streaming import run_and_fail_before_commit, write_input_batch


def test_out_of_sync_streams_match_batch_result_after_failure(
    spark, odd_course, tmp_path
):
    sessions, assignments = (
        pq.read_table(f"{odd_course}/{t.log_name}.parquet").sort_by("recibido")
        for t in TRACKS
    )
    read_streams = CourseTables(spark, str(tmp_path)).log_streams

    # Each micro-batch reads one file per log, so the submissions stream is weeks ahead of the attendance stream.
    write_input_batch(tmp_path, 0, [sessions[:200], assignments])
    write_input_batch(tmp_path, 1, [sessions[200:600]])
    run_and_fail_before_commit(
        DailyClose(spark, f"{tmp_path}/job"), read_streams(bytes_per_batch=1)
    )
    write_input_batch(tmp_path, 2, [sessions[600:]])
    job = DailyClose(spark, f"{tmp_path}/job")
    assert_matches_sql(
        job.catch_up(read_streams(bytes_per_batch=1)), STREAM_DAILY_CLOSE, odd_course
    )
    assert (
        job.published().count()
        == job.published().select("kind", "event_date").distinct().count()
    )


def test_day_is_finalized_exactly_at_cutoff_and_its_state_evicted(spark, tmp_path):
    job = DailyClose(spark, f"{tmp_path}/job", wait=timedelta(hours=2))

    def process_batch(batch_id: int, sessions=(), assignments=()) -> list[tuple]:
        write_input_batch(
            tmp_path,
            batch_id,
            [log.toArrow() for log in make_logs(spark, sessions, assignments)],
        )
        return rows(job.catch_up(CourseTables(spark, str(tmp_path)).log_streams()))

    # The cutoff falls in the DST gap of the Spark session time zone, and one device's clock is months ahead.
    first_event = ("a", 1, 1, LIVE, "03-09 10:00")
    just_before_cutoff = ("b", 1, 2, ABSENT, "03-09 23:59", "03-10 01:59:59.999999")
    assert (
        process_batch(
            0,
            [
                first_event,
                first_event,
                ("c", 2, 1, LIVE, "12-01", "03-09 11:00"),
                just_before_cutoff,
            ],
        )
        == []
    )
    closed_day = ("sesion", date(2024, 3, 9), at("03-10 02:00"), 2, 1, 1)
    assert process_batch(
        1, [just_before_cutoff], [("d", 1, 1, True, None, "03-10 02:00")]
    ) == [(*closed_day, 0)]

    late_event = ("e", 3, 1, LIVE, "03-09 12:00", "03-10 02:00")
    assert process_batch(
        2, [late_event, late_event, ("f", 4, 1, LIVE, "03-09 13:00")]
    ) == [(*closed_day, 1)]
    assert rows(job.published()) == [closed_day]
    rejected_rows = rows(job.set_aside().select("evento_id", "reason"))
    assert rejected_rows == [("d", "untimed"), ("e", "late"), ("f", "out_of_order")]
    state_df = spark.read.format("statestore").load(f"{tmp_path}/job/checkpoint")
    assert rows(state_df.select("key.evento_id")) == [("c",)]


def test_micro_batch_is_computed_once_and_caches_only_output_rows(spark, tmp_path):
    on_time_events = [
        (f"a{student_id}", student_id, 1, LIVE, "03-09 10:00")
        for student_id in range(20_000)
    ]
    logs = make_logs(
        spark,
        [*on_time_events, ("b", 1, 1, LIVE, None, "03-09 11:00")],
        [("c", 1, 1, True, "03-09 12:00")],
    )
    write_input_batch(tmp_path, 0, [log.toArrow() for log in logs])
    job = DailyClose(spark, f"{tmp_path}/job")
    streams = CourseTables(spark, str(tmp_path)).log_streams()
    with stages_run(spark) as stages:
        job.catch_up(streams)

    # Two stages read the logs, and one reads the rejected event from the cache.
    *log_stages, cache_stage = [stage for stage in stages if stage.inputRecords()]
    assert len(log_stages) == 2 and cache_stage.inputRecords() == 1
    assert rows(job.set_aside().select("evento_id", "reason")) == [("b", "untimed")]


def test_watermarks_are_reloaded_only_after_another_job_advances_them(spark, tmp_path):
    writer, reader = (DailyClose(spark, f"{tmp_path}/job") for _ in range(2))
    assert rows(reader.read()) == []
    logs = make_logs(
        spark, [("a", 1, 1, LIVE, "03-01 10:00", "03-20")], [("b", 1, 1, True, "03-20")]
    )
    write_input_batch(tmp_path, 0, [log.toArrow() for log in logs])
    writer.catch_up(CourseTables(spark, str(tmp_path)).log_streams())

    late_only_rows = [("sesion", date(2024, 3, 1), at("03-09"), 0, 0, 0, 1)]
    assert rows(reader.read()) == late_only_rows
    with unreadable(tmp_path.glob("job/clocks/*/*.parquet")):
        assert rows(writer.read()) == rows(reader.read()) == late_only_rows


def test_counts_exclude_duplicates_and_include_events_with_null_fields(spark, tmp_path):
    null_fields = ("a", None, None, None, "03-01 10:00")
    late_event = ("b", None, None, None, "03-01 11:00", "03-09")
    null_timestamp = ("c", None, None, None, None, "03-09")
    sessions = [
        null_fields,
        null_fields,
        ("d", 1, 1, LIVE, "03-01 12:00"),
        ("e", 1, 2, LIVE, "03-01 13:00"),
        late_event,
        late_event,
    ]
    write_input_batch(
        tmp_path,
        0,
        [
            log.toArrow()
            for log in make_logs(
                spark, sessions, [null_fields, null_timestamp, null_timestamp]
            )
        ],
    )
    job = DailyClose(spark, f"{tmp_path}/job")

    date_and_cutoff = (date(2024, 3, 1), at("03-09"))
    closed_df = job.catch_up(CourseTables(spark, str(tmp_path)).log_streams())
    assert rows(closed_df) == [
        ("sesion", *date_and_cutoff, 3, 2, 1, 1),
        ("trabajo", *date_and_cutoff, 1, 0, 0, 0),
    ]
    assert rows(job.set_aside().select("evento_id", "reason")) == [
        ("b", "late"),
        ("c", "untimed"),
    ]


def test_rejects_negative_allowed_lateness(spark, tmp_path):
    with pytest.raises(ValueError, match="waiting time"):
        DailyClose(spark, str(tmp_path), timedelta(days=-1))
