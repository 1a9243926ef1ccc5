"""Tests for the closeout, credit ledger and export reimport, using synthetic rows and hand-computed results."""

from __future__ import annotations

import pytest

from cohortwatch import Programme, build_monitoring_base, read_logs_csv, read_roster_csv
from cohortwatch.course import ABSENT, LIVE, RECORDED
from cohortwatch.plans import closeout
from cohortwatch.plans.ledger import build_credit_ledger
from cohortwatch.plans.reimport import read_detail_cells
from cohortwatch.reports.quality import column_coverage
from cohortwatch.runtime import literal_table
from cohortwatch.sources.csv_files import read_csv
from tests.support import at, make_logs, make_roster, rows

FORM_SCHEMA = """solicitud_id bigint, estudiante_id bigint, baja boolean, enviado timestamp_ntz, nombre string,
           apellido string, pregunta_1 boolean, pregunta_2 string, pregunta_3 int"""


def run_course_closing(spark, output_dir, sessions, assignments=()):
    """Run the closeout: student 2 withdraws via a timestamp tie-break, 3's withdrawal is undated, and 9 enrols."""
    form_rows = [
        (1, 2, False, at("03-01")),
        (2, 2, True, at("03-01")),
        (3, 3, None, at("01-01")),
        (4, 3, True, None),
    ]
    forms = literal_table(
        spark,
        [
            (*form, "A", "B", None, None, None)
            for form in [*form_rows, (5, 9, False, None)]
        ],
        FORM_SCHEMA,
    )
    surveys = [(9, "final", None), (1, "Final", None)]
    surveys = literal_table(
        spark, surveys, "estudiante_id bigint, encuesta string, timestamp timestamp_ntz"
    )
    logs = make_logs(spark, sessions, assignments)
    return closeout.close_course(
        make_roster(spark, [1, 2, 3]),
        forms,
        surveys,
        logs,
        str(output_dir),
        Programme(2, 1),
    )


def test_closeout_rerun_with_more_input_reconciles_all_rows(spark, tmp_path):
    attendance_event = ("a", 1, 1, LIVE, "02-06")
    run_course_closing(spark, tmp_path, [attendance_event])
    sessions = [
        *[attendance_event] * 3,
        ("b", 1, 1, ABSENT, "02-05"),
        *[("c", 2, 1, LIVE, "02-06")] * 2,
    ]
    sessions += [
        ("d", 9, 2, RECORDED, "03-01"),
        ("e", 9, 3, LIVE, "03-02"),
        ("f", None, 1, LIVE, "02-06"),
    ]
    result = run_course_closing(
        spark, tmp_path, sessions, [("g", 3, 1, True, None), ("h", 9, 1, True, "02-07")]
    )

    metrics_df = result.base.select(
        "id", "name", "sesiones_asistidas", "ultima_actividad", "complecion_min"
    )
    assert rows(metrics_df) == [
        (1, "Student 1", 1, at("02-06"), 25),
        (3, "A B", None, None, 5),
        (9, "A B", 1, at("03-01"), 75),
    ]
    assert rows(result.quarantine.select("evento_id", "reason", "n_rows")) == [
        ("a", "surplus_copy", 2),
        ("b", "bad_value", 1),
        ("c", "unknown_student", 2),
        ("e", "bad_item", 1),
        ("f", "null_student", 1),
        ("g", "null_time", 1),
    ]
    assert rows(read_csv(spark, f"{tmp_path}/bm").select("complecion-min")) == [
        ("25.0",),
        ("5.0",),
        ("75.0",),
    ]


def test_nothing_is_published_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    original = closeout._sorted_out
    monkeypatch.setattr(
        closeout, "_sorted_out", lambda *args: original(*args).where("reason IS NULL")
    )
    with pytest.raises(RuntimeError, match="sesion rows differ from the log by -1"):
        run_course_closing(spark, tmp_path, [("a", 1, 1, LIVE, "02-06")] * 2)
    assert not (tmp_path / "bm").exists() and not (tmp_path / "base").exists()


def test_late_arriving_events_revoke_and_restore_credit(spark):
    sessions = [
        *[("a", 1, 1, LIVE, "02-06", "02-07")] * 2,
        ("b", 1, 1, ABSENT, "02-08", "02-08"),
        ("c", 1, 1, ABSENT, "02-05", "02-10"),
        ("d", 1, 1, RECORDED, "02-04", "02-12"),
        # These two arrive together, so the session is never credited.
        ("e", 1, 2, LIVE, "02-12", "02-13"),
        ("f", 1, 2, ABSENT, "02-11", "02-13"),
        ("g", 1, 11, LIVE, "02-06"),
        ("h", 8, 1, LIVE, "02-06"),
    ]
    assignments = [
        ("i", 1, 1, False, None, "02-07"),
        ("j", 1, 1, True, "02-01", "02-20"),
    ]
    assert rows(
        build_credit_ledger(
            make_roster(spark, [1, 2]), make_logs(spark, sessions, assignments)
        )
    ) == [
        (1, "sesion_1", at("02-07"), at("02-10"), "a", 4, 9),
        (1, "sesion_1", at("02-10"), at("02-12"), "c", -4, 5),
        (1, "sesion_1", at("02-12"), None, "d", 4, 9),
        (1, "trabajo_1", at("02-07"), None, "i", 5, 9),
    ]


def test_reimport_infers_items_from_header(spark, tmp_path):
    header = "id,name,sesion_5_tipo,sesion_5_timestamp,sesion_7_timestamp,sesion_7_tipo"
    (tmp_path / "gap.csv").write_text(
        f'{header}\n1,Ana, en vivo ,,2024-03-10T02:30:00.000001,""\n2,Eva,,,,\n'
    )
    (tmp_path / "early.csv").write_text(
        "trabajo_0_entregado,trabajo_0_timestamp,id\nfalse,2024-02-07T12:00:00,1\n"
    )
    assert rows(
        read_detail_cells(
            spark, {label: f"{tmp_path}/{label}.csv" for label in ("gap", "early")}
        )
    ) == [
        ("early", 1, "trabajo", 0, "false", at("02-07 12:00"), 1),
        ("gap", 1, "sesion", 5, " en vivo ", None, 2),
        ("gap", 1, "sesion", 7, None, at("03-10 02:30:00.000001"), 2),
    ]


def test_base_infers_schema_and_item_counts_from_files(spark, tmp_path):
    files = {
        "roster": "id,encuesta_inicial,encuesta_final,share,unused\n1,1,0,1,\n2,0,0,0.25,\n3,0,0,,\n",
        "sessions": "evento_id,estudiante_id,sesion_num,tipo_asistencia,timestamp\n"
        "a,1,1,EN VIVO,2024-02-05 09:00:00.5\nb,8,2,EN VIVO,2024-02-19T09:00:00\nc,2,3,EN VIVO,2024-02-20 00:00:00\n",
        "assignments": "evento_id,estudiante_id,trabajo_num,entregado,timestamp\nd,2,1,false,2024-02-01 10:00:00\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    roster_path, *log_paths = (f"{tmp_path}/{name}" for name in files)
    base = build_monitoring_base(
        read_roster_csv(spark, roster_path),
        read_logs_csv(spark, *log_paths),
        "2024-02-20",
    )
    assert rows(column_coverage(base)) == [
        ("sesion_1", "string", 1, None),
        ("sesion_2", "string", 0, None),
        ("share", "double", 2, None),
        ("trabajo_1", "tinyint", 1, None),
        ("ultima_actividad", "timestamp_ntz", 2, at("02-05 09:00:00.5")),
        ("unused", "string", 0, None),
    ]
