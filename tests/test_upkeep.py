"""Tests for persisted tables with replayed, out-of-order and interrupted batches."""

from __future__ import annotations

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from cohortwatch import CourseTables, Programme, build_monitoring_base
from cohortwatch.course import ABSENT, LIVE
from cohortwatch.jobs.catalogue import JOBS
from cohortwatch.jobs.upkeep_sql import EVENT_STORE_MERGE, ROSTER_UPSERT
from cohortwatch.plans import snapshots
from cohortwatch.plans.event_store import EventStore
from cohortwatch.plans.roster import StoredRoster
from cohortwatch.plans.stored_base import StoredBase
from cohortwatch.runtime import literal_table
from cohortwatch.sources import stores
from cohortwatch.sources.stores import AppendTable, EventTable, KeyedTable
from tests.support import (
    assert_matches_sql,
    at,
    get_column_values,
    connect_duckdb,
    make_logs,
    make_roster,
    rows,
    get_reference_sql,
)

SCHEMA = "key int, value string"
SHORT_PROGRAMME = Programme(sessions=2, assignments=1)


def table(spark, *pairs):
    return literal_table(spark, pairs, SCHEMA)


def with_write_failure(df):
    """Return a DataFrame over the same rows that fails during execution, simulating an interrupted write."""
    return df.repartition(2).where(
        "assert_true(spark_partition_id() = 0, 'stopped') IS NULL"
    )


def test_keyed_table_inserts_updates_and_deletes(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert rows(keyed_table.read()) == []
    keyed_table.upsert("2024-02", table(spark, (1, "a"), (2, "b"), (3, "c")))
    keyed_table.upsert(
        "b/2",
        table(spark, (2, None), (3, "gone"), (4, "d")),
        delete_if="value <=> 'gone'",
    )
    keyed_table.revise(
        3, old=table(spark, (1, "a"), (4, "d")), new=table(spark, (1, "a"), (3, "back"))
    )

    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    reopened.upsert("b/2", table(spark, (9, "replayed")))
    assert rows(reopened.read()) == [(1, "a"), (2, None), (3, "back")]
    assert rows(
        reopened.read(matching=table(spark, (3, ""), (4, "")).select("key"))
    ) == [(3, "back")]

    reopened.upsert(4, table(spark, (1, "seen by every reader")))
    assert rows(keyed_table.read())[0] == (1, "seen by every reader")


def test_change_sets_are_compacted_into_full_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MAX_CHANGE_SETS", 2)
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in range(5):
        keyed_table.upsert(
            batch_id, table(spark, (0, f"v{batch_id}"), (batch_id + 1, "new"))
        )
    commit_types = [path.name.split("-")[1] for path in sorted(tmp_path.iterdir())]
    assert commit_types == ["full", "changes", "changes", "full", "changes"]
    assert rows(keyed_table.read()) == [
        (0, "v4"),
        *((key, "new") for key in range(1, 6)),
    ]


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA)
    append_table.append(0, table(spark, (1, "a")))
    append_table.append(1, table(spark, (2, "half written")))
    next(tmp_path.glob("*-1/_SUCCESS")).unlink()

    reopened = AppendTable(spark, str(tmp_path), SCHEMA)
    assert rows(reopened.read()) == [(1, "a")]
    reopened.append(1, table(spark, (2, "b")))
    assert rows(AppendTable(spark, str(tmp_path), SCHEMA).read()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_event_store_merge_is_independent_of_batching(spark, odd_course, tmp_path):
    tables = CourseTables(spark, odd_course)
    batch_filters = {
        "late": "recibido >= '2024-02-19'",
        "nothing": "false",
        "early": "recibido < '2024-03-05'",
    }
    for batch_id in [*batch_filters, "late"]:
        EventStore(spark, str(tmp_path)).merge(
            batch_id, tables.logs().where(batch_filters[batch_id]), tables.roster()
        )
    store = EventStore(spark, str(tmp_path))
    assert_matches_sql(store.read(), EVENT_STORE_MERGE, odd_course)
    assert (
        store.clean().count()
        == spark.read.parquet(f"{tmp_path}/*/section=clean").count()
        > 0
    )
    assert (
        store.quarantine().count()
        == spark.read.parquet(f"{tmp_path}/*/section=quarantine").count()
        > 0
    )


def test_stored_base_matches_full_build_after_late_and_replayed_batches(
    spark, tmp_path
):
    roster = make_roster(spark, [1, 2, 3])
    initial_sessions = [
        ("a", 1, 1, LIVE, "02-06"),
        ("b", 2, 1, LIVE, "02-06"),
        ("c", 9, 2, LIVE, "02-12"),
    ]
    late_absences = [("d", 1, 1, ABSENT, "02-05", "03-20")]
    submissions = [("e", 1, 1, True, "02-07")]

    def open_base(roster_df=roster):
        return StoredBase(str(tmp_path), roster_df, SHORT_PROGRAMME)

    open_base().apply_batch("feb", make_logs(spark, initial_sessions))
    assert get_column_values(open_base().read(), "sesion_1") == [LIVE, LIVE, ABSENT]
    for _ in range(2):
        open_base().apply_batch("mar", make_logs(spark, late_absences, submissions))
    all_logs = make_logs(spark, initial_sessions + late_absences, submissions)
    assert rows(open_base().read()) == rows(
        build_monitoring_base(roster, all_logs, None, 2, 1)
    )
    assert rows(spark.read.parquet(f"{tmp_path}/*-mar").select("id")) == [(1,)]

    updated_roster = make_roster(spark, [1, 3, 9], encuesta_final={3: 1})
    open_base(updated_roster).sync_roster()
    assert rows(open_base(updated_roster).read()) == rows(
        build_monitoring_base(updated_roster, all_logs, None, 2, 1)
    )


def test_subsequent_batch_does_not_read_roster(spark, tmp_path):
    roster = make_roster(spark, [1, 2])
    batch1 = [("a", 1, 1, LIVE, "02-06")]
    batch2 = [*batch1, ("b", 2, 2, LIVE, None), ("c", 9, 1, LIVE, "02-07")]
    StoredBase(str(tmp_path), roster, SHORT_PROGRAMME).apply_batch(
        "first", make_logs(spark, batch1)
    )
    base = StoredBase(str(tmp_path), with_write_failure(roster), SHORT_PROGRAMME)
    base.apply_batch("second", make_logs(spark, batch2))
    assert rows(base.read()) == rows(
        build_monitoring_base(roster, make_logs(spark, batch1 + batch2), None, 2, 1)
    )


@pytest.mark.parametrize(
    "name", ["event_store_merge", "monitoring_incremental_refresh"]
)
def test_job_resumed_after_partial_month_matches_full_build(
    spark, odd_course, tmp_path, name
):
    # The first run is missing half a month of data, plus some duplicates of the events it does ingest.
    partial_log_sql = (
        "SELECT * FROM (SELECT * FROM {} LIMIT 600) WHERE recibido < '2024-03-08'"
    )
    first_run_queries = {
        "estudiantes": "SELECT * FROM {}",
        "sesiones": partial_log_sql,
        "trabajos": partial_log_sql,
    }
    for source, query in first_run_queries.items():
        pq.write_table(
            connect_duckdb(odd_course).sql(query.format(source)).to_arrow_table(),
            tmp_path / f"{source}.parquet",
        )
    out_dir = tmp_path / "out"
    JOBS[name](spark, str(tmp_path), str(out_dir))
    assert_matches_sql(
        JOBS[name](spark, odd_course, str(out_dir)), get_reference_sql(name), odd_course
    )

    files = sorted(out_dir.rglob("*"))
    assert_matches_sql(
        JOBS[name](spark, odd_course, str(out_dir)), get_reference_sql(name), odd_course
    )
    assert sorted(out_dir.rglob("*")) == files


@pytest.mark.parametrize(
    "name", ["monitoring_incremental_refresh", "stream_monitoring_base"]
)
def test_resumed_base_reflects_roster_changes(spark, tmp_path, name):
    logs = make_logs(spark, [("a", 1, 1, LIVE, "02-06"), ("b", 9, 1, LIVE, "02-06")])
    for log, track in logs.by_track():
        pq.write_table(log.toArrow(), tmp_path / f"{track.log_name}.parquet")

    def compute_scores(roster):
        pq.write_table(roster.toArrow(), tmp_path / "estudiantes.parquet")
        return rows(
            JOBS[name](spark, str(tmp_path), f"{tmp_path}/out").select(
                "id", "complecion_min"
            )
        )

    assert compute_scores(make_roster(spark, [1, 2, 3])) == [(1, 9), (2, 5), (3, 5)]
    assert compute_scores(make_roster(spark, [2, 3, 8, 9], encuesta_final={3: 1})) == [
        (2, 5),
        (3, 10),
        (8, 5),
        (9, 9),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_score_milestones",
        "stream_inactivity_alerts",
        "stream_item_participation",
        "stream_event_dedup",
        "event_store_merge",
        "survey_flags_merge",
        "roster_upsert",
        "outreach_audiences",
    ],
)
def test_job_resumed_after_roster_changes_matches_full_build(
    spark, odd_course, tmp_path, name
):
    # The old roster omits a third of the students, includes one who later withdraws, and differs in names and flags.
    old_roster_sql = """SELECT * REPLACE ('old' AS name, 'old' AS username, (id % 2)::INT AS encuesta_final) FROM estudiantes
                 WHERE id % 3 <> 1 UNION ALL BY NAME SELECT 900::BIGINT AS id"""
    shutil.copytree(odd_course, tmp_path / "course")
    for query in (old_roster_sql, "FROM estudiantes"):
        pq.write_table(
            connect_duckdb(odd_course).sql(query).to_arrow_table(),
            tmp_path / "course/estudiantes.parquet",
        )
        result = JOBS[name](spark, f"{tmp_path}/course", f"{tmp_path}/out")
    assert_matches_sql(result, get_reference_sql(name), odd_course)


def test_survey_flags_merge_returns_same_report_on_rerun(spark, odd_course, tmp_path):
    for _ in range(2):
        merged = JOBS["survey_flags_merge"](spark, odd_course, str(tmp_path))
        assert_matches_sql(merged, get_reference_sql("survey_flags_merge"), odd_course)


def test_event_deduplication_reads_only_directories_with_matching_hours(
    spark, tmp_path
):
    schema = "kind string, evento_id string, recibido timestamp_ntz"

    def make_events(*days):
        return literal_table(
            spark, [("sesion", f"e{day}", at(f"02-0{day}")) for day in days], schema
        )

    for day in range(1, 6):
        EventTable(spark, str(tmp_path), schema).append(f"day{day}", make_events(day))
    new_events = EventTable(spark, str(tmp_path), schema).unseen(make_events(2, 7))
    assert rows(new_events.select("evento_id")) == [("e7",)]
    assert {
        file.split("/")[-2].rpartition("-")[2] for file in new_events.inputFiles()
    } == {"day2"}


def test_roster_upsert_is_order_independent_and_recovers_from_failed_write(
    spark, odd_course, tmp_path
):
    tables = CourseTables(spark, odd_course)
    forms = tables.forms()
    with pytest.raises(Exception, match="stopped"):
        StoredRoster(str(tmp_path), tables.roster()).apply_forms(
            with_write_failure(forms)
        )
    stored_roster = StoredRoster(str(tmp_path), tables.roster().limit(0))
    assert rows(stored_roster.read()) == rows(tables.roster())

    for batch_filter in (
        "solicitud_id >= 500",
        "solicitud_id < 500",
        "solicitud_id >= 500",
    ):
        stored_roster.apply_forms(forms.where(batch_filter))
    assert_matches_sql(stored_roster.read(), ROSTER_UPSERT, odd_course)


def test_merge_surveys_updates_only_flags_and_is_idempotent(
    spark, odd_course, tmp_path
):
    tables = CourseTables(spark, odd_course)
    roster = tables.roster().selectExpr("'Mérida' AS sede", "*")
    stored_roster = StoredRoster(str(tmp_path), roster)
    report = stored_roster.merge_surveys(tables.survey_submissions())
    merged_rows = rows(stored_roster.read())
    assert (
        merged_rows
        == rows(report.select(*stored_roster.read().columns))
        != rows(roster)
    )
    assert [row[:-2] for row in merged_rows] == [row[:-2] for row in rows(roster)]

    assert (
        stored_roster.merge_surveys(tables.survey_submissions())
        .where("changed")
        .isEmpty()
    )
    assert rows(stored_roster.read()) == merged_rows


def test_rerunning_cutoff_overwrites_only_that_snapshot(spark, tmp_path):
    roster = make_roster(spark, [1])
    events = [("a", 1, 1, LIVE, "02-13")]
    snapshots.write_snapshots(
        snapshots.build_weekly_snapshots(
            roster, make_logs(spark, events), SHORT_PROGRAMME
        ),
        str(tmp_path),
    )
    updated_logs = make_logs(spark, [*events, ("b", 1, 2, LIVE, "02-20")])
    rebuilt_snapshot = snapshots.build_weekly_snapshots(
        roster, updated_logs, SHORT_PROGRAMME, [date(2024, 2, 26)]
    )
    stored_snapshots = snapshots.write_snapshots(rebuilt_snapshot, str(tmp_path))
    assert get_column_values(stored_snapshots, "score", by="cutoff") == [
        5,
        25,
        45,
        25,
        25,
        25,
        25,
        25,
    ]
    assert get_column_values(stored_snapshots, "score_change", by="cutoff") == [
        None,
        20,
        20,
        0,
        0,
        0,
        0,
        0,
    ]


def test_stage_limits_scale_with_programme_and_invalid_stage_is_rejected(
    spark, tmp_path
):
    assert [
        [snapshots.stage_limit(stage, total) for stage in range(3)] for total in (8, 4)
    ] == [[1, 4, 8], [1, 2, 4]]
    with pytest.raises(ValueError, match="stage"):
        snapshots.write_stages(make_logs(spark), str(tmp_path), stages=[0, 3])
    assert not list(tmp_path.iterdir())
