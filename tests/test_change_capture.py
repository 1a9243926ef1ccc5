"""Incremental runs skip processed files and unaffected students' buckets. All uploads are synthetic."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

from cohortwatch import CourseTables, Programme, build_monitoring_base
from cohortwatch.cli import main
from cohortwatch.course import ABSENT, ASSIGNMENTS, LIVE, SESSIONS
from cohortwatch.plans.arrivals import BatchJournal
from cohortwatch.plans.event_store import EventStore
from cohortwatch.plans.stored_base import StoredBase
from cohortwatch.plans.upload_sync import UploadSync
from cohortwatch.runtime import literal_table
from cohortwatch.sources import manifest, stores
from cohortwatch.sources.stores import KeyedTable
from tests.support import (
    at,
    list_bucket_files_without_key,
    make_log,
    make_logs,
    make_roster,
    write_table_file,
    rows,
    unreadable,
)

SHORT_PROGRAMME = Programme(sessions=2, assignments=1)
HEADERS = {
    track.log_name: ",".join(track.log_types) for track in (SESSIONS, ASSIGNMENTS)
}


class ChangeCaptureHarness:
    """Write attendance log files to a course folder and incrementally refresh its monitoring base."""

    def __init__(self, spark, folder: Path, students):
        self.spark = spark
        self.folder = folder / "a course [1]"
        self.out = folder / "out"
        self.tables = CourseTables(spark, str(self.folder))
        write_table_file(self.folder, "estudiantes", make_roster(spark, students))
        submissions_df = make_log(spark, ASSIGNMENTS, [("t", 1, 1, True, "02-07")])
        self.submissions = write_table_file(self.folder, "trabajos", submissions_df)

    def put(self, file_name: str, *events) -> Path:
        return write_table_file(
            self.folder, "sesiones", make_log(self.spark, SESSIONS, events), file_name
        )

    def refresh(self, verify: bool = False) -> StoredBase:
        base = StoredBase(f"{self.out}/base", self.tables.roster(), SHORT_PROGRAMME)
        base.catch_up(
            self.tables, BatchJournal(self.spark, f"{self.out}/journal"), verify
        )
        return base

    def single_build(self) -> list[tuple]:
        return rows(build_monitoring_base(*self.tables.roster_and_logs(), None, 2, 1))


def inject_failure(monkeypatch, target, method_name: str, call: int = 1) -> None:
    """Patch a method to raise instead of running on the given call (1-based)."""
    original = getattr(target, method_name)
    call_counter = iter(range(1, 1000))

    def fail_on_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, fail_on_call)


def test_keyed_table_lookup_prunes_buckets(spark, as_if_huge, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, str(tmp_path), "id bigint, batch int", ["id"])
    expected = {}
    for batch, ids in enumerate(
        [range(-30, 30), range(0, 60, 3), [3, 2**63 - 1], range(60, 75)]
    ):
        table.upsert(
            batch,
            literal_table(spark, [(key, batch) for key in ids], table.schema),
            "id = 6",
            len(ids),
        )
        expected |= dict.fromkeys(set(ids) - {6}, batch)
        lookup_df = table.read(literal_table(spark, [(3,), (6,), (None,)], "id int"))
        assert rows(lookup_df) == [(3, expected[3])] and len(
            lookup_df.inputFiles()
        ) < len(table.read().inputFiles())
    assert rows(table.read()) == sorted(expected.items())
    bucket_counts = [
        {part.name.partition("of")[2] for part in version.glob("part=*")}
        for version in sorted(tmp_path.iterdir())
    ]
    assert bucket_counts == [{"8"}, {"4"}, set(), {"16"}]


def test_small_batches_are_compacted_without_reading_larger_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_CHANGE_SETS", 3)
    rng = random.Random(1)
    schema = "id bigint, note string"
    expected = {}

    def upsert(ids, deleted=()) -> KeyedTable:
        table = KeyedTable(spark, str(tmp_path), schema, ["id"])
        changes = {key: rng.randbytes(40).hex() for key in ids} | dict.fromkeys(deleted)
        table.upsert(
            len(table.batches()),
            literal_table(spark, changes.items(), schema).coalesce(1),
            "note IS NULL",
        )
        expected.update(changes)
        return table

    def get_expected_rows() -> list[tuple]:
        return sorted((key, note) for key, note in expected.items() if note)

    upsert(range(5000))
    upsert(range(500))
    with unreadable(tmp_path.glob("*/*.parquet")):
        for step in range(6):
            table = upsert([step, 7], deleted=[step + 1, 4000 + step])
    assert rows(table.read()) == get_expected_rows() and table.has_batch(3)
    assert rows(table.read(spark.range(5, 8))) == [(5, expected[5]), (7, expected[7])]

    for ids in ([8], range(3000, 6000), [9]):
        table = upsert(ids)
    version_kinds = [
        version.name.split("-")[1] for version in sorted(tmp_path.iterdir())
    ]
    assert [kind for kind in version_kinds if kind != "changes"] == [
        "full",
        "since3",
        "since5",
        "since7",
        "full",
    ]
    assert rows(table.read()) == get_expected_rows()


def test_loading_new_file_skips_processed_files_and_unaffected_buckets(
    spark, as_if_huge, tmp_path
):
    harness = ChangeCaptureHarness(spark, tmp_path, range(40))
    processed_file = harness.put(
        "february",
        *((f"e{student}", student, 1, LIVE, "02-06") for student in range(40)),
    )
    harness.refresh()
    store = EventStore(spark, f"{harness.out}/events", SHORT_PROGRAMME)
    store.catch_up(harness.tables)

    harness.put(
        "march", ("void", 7, 1, ABSENT, "02-05", "03-20"), ("next", 7, 2, LIVE, "03-21")
    )
    other_buckets = list_bucket_files_without_key(harness.out / "base", "id", 7)
    previous_run_files = [
        *harness.out.glob("journal/[mt]*/**/*.parquet"),
        *harness.out.glob("events/0*/*/*.parquet"),
    ]
    roster_files = [
        *harness.folder.glob("estudiantes*/*"),
        *list_bucket_files_without_key(
            harness.out / "events/standing", "estudiante_id", 7
        ),
    ]
    with unreadable(
        [processed_file, harness.submissions, *other_buckets, *previous_run_files]
    ):
        base = harness.refresh()
        with unreadable(roster_files):
            store.catch_up(harness.tables)
        lookup_rows = rows(base.read(literal_table(spark, [(7,)], "id bigint")))
    assert (len(other_buckets), len(roster_files)) == (
        7,
        8,
    ) and lookup_rows == harness.single_build()[7:8]
    assert rows(base.read()) == harness.single_build()
    assert (store.clean().count(), rows(store.quarantine().select("evento_id"))) == (
        42,
        [("void",)],
    )


def test_event_store_restores_recorded_roster_after_manual_override(spark, tmp_path):
    harness = ChangeCaptureHarness(spark, tmp_path, [1, 2])
    harness.put("log", ("a", 2, 1, LIVE, "02-06"))
    store = EventStore(spark, str(harness.out), SHORT_PROGRAMME)
    store.catch_up(harness.tables)
    store.merge(
        "by hand",
        make_logs(spark, [("b", 3, 1, LIVE, "02-07")]),
        make_roster(spark, [1, 3]),
    )
    assert rows(store.quarantine().select("evento_id")) == [("a",)]

    store.catch_up(harness.tables)
    with unreadable(harness.folder.glob("*/*.parquet")):
        store.catch_up(harness.tables)
    assert rows(store.quarantine().select("evento_id")) == [("b",)]


def test_refresh_handles_extended_compacted_and_truncated_files(spark, tmp_path):
    harness = ChangeCaptureHarness(spark, tmp_path, [1, 2, 3])
    first = ("a", 1, 1, LIVE, "02-06")
    second = ("b", 2, 1, LIVE, "03-06")
    third = ("c", 3, 2, LIVE, "03-07")
    void_event = ("d", 2, 1, ABSENT, "03-05", "03-09")
    null_key_event = ("e", None, 1, LIVE, "03-05")
    old_files = [harness.put("one", first), harness.put("two", second, null_key_event)]
    harness.refresh()

    harness.put("one", first, first, first, third, void_event)
    with unreadable(old_files[1:]):
        base = harness.refresh()
    assert rows(base.read()) == harness.single_build()

    batches = sorted(harness.out.glob("base/*"))
    harness.put(
        "compacted", second, first, void_event, third, first, null_key_event, first
    )
    for file in old_files:
        file.unlink()
    harness.refresh()
    assert sorted(harness.out.glob("base/*")) == batches

    harness.put(
        "compacted",
        first,
        first,
        first,
        second,
        ("f", 2, 2, LIVE, "04-01"),
        ("g", 1, 2, LIVE, "04-01"),
    )
    assert rows(harness.refresh().read()) == harness.single_build()


def test_row_deletion_rereads_only_affected_student_files(spark, tmp_path, monkeypatch):
    harness = ChangeCaptureHarness(spark, tmp_path, [1, 2, 3])
    original_record = BatchJournal.record
    harness.put("own", ("a", 2, 1, LIVE, "02-06"))
    unaffected_file = harness.put("foreign", ("b", 3, 1, LIVE, "02-06"))
    harness.put("cut", ("void", 2, 1, ABSENT, "02-05"), ("c", 3, 2, LIVE, "02-07"))
    harness.refresh()

    def record_with_concurrent_write(*args) -> None:
        harness.put("landed", ("d", 2, 2, LIVE, "02-08"))
        original_record(*args)

    harness.put("cut", ("c", 3, 2, LIVE, "02-07"))
    with monkeypatch.context() as patch, unreadable(
        [unaffected_file, harness.submissions]
    ):
        patch.setattr(BatchJournal, "record", record_with_concurrent_write)
        recomputed_df = harness.refresh().read().where("id = 2")
        assert rows(
            recomputed_df.select("sesion_1", "sesion_2", "sesiones_asistidas")
        ) == [(LIVE, ABSENT, 1)]
    assert rows(harness.refresh().read()) == harness.single_build()


def test_verify_detects_rewrite_with_same_size_and_mtime(spark, tmp_path):
    harness = ChangeCaptureHarness(spark, tmp_path, [1, 2])
    original_stat = harness.put("log", ("a", 1, 1, LIVE, "02-06")).stat()
    before = rows(harness.refresh().read())
    rewritten_file = harness.put("log", ("a", 2, 1, LIVE, "02-06"))
    os.utime(rewritten_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert rows(harness.refresh().read()) == before
    assert rows(harness.refresh(verify=True).read()) == harness.single_build() != before


def test_failed_refresh_resumes_from_last_batch_after_log_append(
    spark, tmp_path, monkeypatch
):
    harness = ChangeCaptureHarness(spark, tmp_path, [1, 2])
    events = [("a", 1, 1, LIVE, "02-06"), ("b", 2, 2, LIVE, "03-06")]
    harness.put("log", *events)
    inject_failure(monkeypatch, StoredBase, "apply", call=2)
    with pytest.raises(RuntimeError, match="stopped"):
        harness.refresh()

    harness.put("log", *events, events[1])
    assert rows(harness.refresh().read()) == harness.single_build()
    batches = sorted(harness.out.glob("base/0*"))
    assert [batch.name.split("-", 3)[3][:7] for batch in batches] == [
        "2024-02",
        "2024-03",
        "2024-03",
    ]
    assert [
        rows(spark.read.parquet(str(batch)).select("id")) for batch in batches[1:]
    ] == [[(2,)], [(2,)]]


def write_upload(folder: Path, name: str, *lines: str) -> Path:
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(
        "\n".join([HEADERS[name.partition("_")[0]], *lines]) + "\n"
    )
    return folder / name


def test_sync_handles_added_rewritten_and_deleted_uploads(
    spark, as_if_huge, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifest, "MAX_PUSHED_NAMES", 1)
    inbox = tmp_path / "in box"
    out_dir = tmp_path / "out"
    bulk_upload = write_upload(
        inbox,
        "trabajos_crowd.csv",
        *(f"t,{student},1,false," for student in range(1, 30)),
    )
    first_upload = write_upload(
        inbox, "sesiones_a+ñ.csv", "a,1,1,SIN ASISTENCIA,2024-03-01T10:00:00"
    )
    write_upload(
        inbox,
        "sesiones_b.csv",
        "b,1,1,EN VIVO,2024-02-05T09:00:00",
        'c,1,"cut',
        "d,,1,EN VIVO,",
    )
    sync = UploadSync(spark, str(out_dir), SHORT_PROGRAMME)
    assert sync.sync_folder(str(inbox)) == (
        [first_upload.name, "sesiones_b.csv", bulk_upload.name],
        [],
        [],
    )
    unaffected_rows = [(student, 1, 0, 1, 50, None) for student in range(2, 30)]
    assert rows(sync.progress()) == [
        (1, 3, 0, 1, 50, at("03-01 10:00")),
        *unaffected_rows,
    ]
    assert rows(sync.quarantine()) == [
        ("sesiones_b.csv", 3, 'c,1,"cut', "broken_quoting")
    ]

    first_upload.unlink()
    write_upload(
        inbox, "sesiones_b.csv", "b,1,1,EN VIVO,2024-02-05T09:00:00", "c,1,x,EN VIVO,"
    )
    write_upload(inbox, "sesiones_c.csv", "e,1,2,GRABACIÓN,", "f,1,1,SIN ASISTENCIA,")
    with unreadable(
        [
            bulk_upload,
            *list_bucket_files_without_key(
                out_dir / "programme-2x1/shares", "estudiante_id", 1
            ),
        ]
    ):
        assert sync.sync_folder(str(inbox)) == (
            ["sesiones_c.csv"],
            ["sesiones_b.csv"],
            [first_upload.name],
        )
    assert rows(sync.progress()) == [
        (1, 4, 2, 1, 90, at("02-05 09:00")),
        *unaffected_rows,
    ]
    assert rows(sync.logs().sessions.select("evento_id")) == [("b",), ("e",), ("f",)]
    assert rows(sync.quarantine()) == [
        ("sesiones_b.csv", 3, "c,1,x,EN VIVO,", "bad_sesion_num")
    ]
    assert rows(
        spark.read.parquet(f"{out_dir}/programme-2x1/progress/00000002-*").select(
            "estudiante_id"
        )
    ) == [(1,)]


def test_sync_detects_changes_by_content(spark, tmp_path, capsys):
    sync = UploadSync(spark, f"{tmp_path}/out", SHORT_PROGRAMME)
    write_upload(tmp_path / "monday", "trabajos_a.csv", "t,1,1,true,")
    sync.sync_folder(f"{tmp_path}/monday")

    duplicate_upload = write_upload(
        tmp_path / "tuesday", "trabajos_a.csv", "t,1,1,true,"
    )
    assert sync.sync_folder(f"{tmp_path}/tuesday") == ([], [], [])
    assert spark.read.parquet(f"{tmp_path}/out/lines/*").count() == 1

    original_stat = duplicate_upload.stat()
    paths_before = sorted(tmp_path.rglob("*"))
    write_upload(tmp_path / "tuesday", "trabajos_a.csv", "t,2,2,true,")
    os.utime(
        duplicate_upload, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    assert (
        sync.sync_folder(f"{tmp_path}/tuesday") == ([], [], [])
        and sorted(tmp_path.rglob("*")) == paths_before
    )
    main(
        [
            "sync-uploads",
            f"{tmp_path}/tuesday",
            "--out-dir",
            f"{tmp_path}/out",
            "--verify",
        ]
    )
    assert "0 added, 1 rewritten, 0 withdrawn" in capsys.readouterr().out
    assert rows(UploadSync(spark, f"{tmp_path}/out").progress()) == [
        (2, 1, 0, 1, 5, None)
    ]


@pytest.mark.parametrize("commit", [1, 2, 3], ids=["manifest", "shares", "progress"])
def test_failed_sync_recovers_with_different_uploads(
    spark, tmp_path, monkeypatch, commit
):
    def deliver(**students):
        lines = [(f"trabajos_{site}", 1, HEADERS["trabajos"]) for site in students]
        lines += [
            (f"trabajos_{site}", 2, f"t,{student},1,true,")
            for site, student in students.items()
        ]
        sync = UploadSync(spark, str(tmp_path), SHORT_PROGRAMME)
        sync.sync_lines(
            literal_table(spark, lines, "archivo string, linea bigint, texto string")
        )
        return sync

    deliver(a=1, b=2)
    inject_failure(monkeypatch, KeyedTable, "upsert", commit)
    with pytest.raises(RuntimeError, match="stopped"):
        deliver(a=3, c=4)
    sync = deliver(b=2, c=4)
    assert rows(sync.progress().select("estudiante_id", "n_rows")) == [(2, 1), (4, 1)]
    assert rows(sync.logs().assignments.select("estudiante_id")) == [(2,), (4,)]
