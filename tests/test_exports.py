"""Tests for the batch exports and the CLI, using a directory of CSV files."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from cohortwatch import (
    CourseFiles,
    CourseTables,
    Logs,
    export_detail_bases,
    export_monitoring_bases,
)
from cohortwatch.cli import main
from cohortwatch.course import ABSENT, LIVE, TRACKS
from cohortwatch.functions.sql import build_schema_ddl
from cohortwatch.jobs.monitoring import exported_base_reimport
from cohortwatch.operators.labels import MAX_OUTLINE_ROWS, LabelledLogs, get_outline
from cohortwatch.plans.detail import build_detail_base, build_details_by_label
from cohortwatch.plans.exports import export_labelled_logs
from cohortwatch.plans.migration import migrate_dense_logs
from cohortwatch.runtime import literal_table, temporary_steps
from cohortwatch.sources.scenarios import resolve_scenarios
from tests.support import (
    at,
    connect_duckdb,
    make_logs,
    make_roster,
    write_table_file,
    rows,
    stages_run,
)

SESSIONS = "evento_id,estudiante_id,sesion_num,tipo_asistencia,timestamp"
ASSIGNMENTS = "evento_id,estudiante_id,trabajo_num,entregado,timestamp"

# Synthetic files: `base` is complete, `optimista` falls back to legacy files, and the other labels have no files.
CSV_FILES = {
    "estudiantes": [
        "id,name,username,email,pregunta_1,pregunta_2,pregunta_3,encuesta_inicial,encuesta_final",
        '1,Ana Pech,apech10,apech10@example.com,true,"Dijo ""hola"",\ny se fue.",5,1,1',
        "2,Sofía Núñez,snúñez333,snúñez333@example.com,false,Texto.,3,1,0",
    ],
    "sesiones_base": [
        SESSIONS,
        "a,1,1,EN VIVO,2024-02-05T09:00:00",
        "b,1,2,GRABACIÓN,2024-02-20T10:30:00.250000",
    ],
    "trabajos_base": [ASSIGNMENTS, '"c","2","1","","2024-02-07T12:00:00"'],
    "sesiones_optimista": [SESSIONS, "d,1,9,EN VIVO,2024-02-05T09:00:00"],
    "sesiones_momento_2_optimista": [
        f"{SESSIONS},literal",
        "e,1,1,EN VIVO,2024-02-05T09:00:00,",
        "f,2,1,SIN ASISTENCIA,sin fecha,",
    ],
    "trabajos_momento_2_optimista": [ASSIGNMENTS, "g,1,1,false,2024-02-07T12:00:00"],
}


@pytest.fixture
def data_dir(tmp_path) -> str:
    for name, lines in CSV_FILES.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(tmp_path)


@pytest.fixture
def stage_tables(spark, tmp_path) -> CourseTables:
    """Create three course stages: duplicates and nulls, null assignment numbers, and no submissions."""
    duplicate_event = ("a", 1, 1, LIVE, "2024-02-05T09:00:00", "odd")
    sessions = [
        *[duplicate_event] * 1000,
        ("b", None, 2, LIVE, None, "odd"),
        ("c", 99, -3, ABSENT, "sin fecha", "odd"),
        ("d", 2, 1, None, None, "odd"),
        ("e", 2, 4, ABSENT, None, "unnumbered"),
        ("f", 1, 5, LIVE, None, "unpaired"),
    ]
    assignments = [
        ("g", 2, 1, False, None, "odd"),
        ("h", 1, None, True, None, "unnumbered"),
    ]
    for track, events in zip(TRACKS, (sessions, assignments)):
        types = track.log_types | {"timestamp": "string", "escenario": "string"}
        write_table_file(
            tmp_path,
            f"{track.log_name}_momento",
            literal_table(spark, events, build_schema_ddl(types)),
        )
    write_table_file(tmp_path, "estudiantes", make_roster(spark, [1, 2]))
    return CourseTables(spark, str(tmp_path))


def count_log_scans(stages: list) -> int:
    """Count full scans of the attendance log, the only table in `stage_tables` with at least 1,000 rows."""
    return sum(stage.inputRecords() for stage in stages) // 1000


def read_exported_rows(folder: Path) -> list[dict]:
    records = [
        row
        for part in folder.glob("part-*")
        for row in csv.DictReader(part.read_text().splitlines(True))
    ]
    return sorted(records, key=lambda row: row["id"])


def test_scenarios_fall_back_to_both_legacy_logs_or_are_skipped(
    spark, data_dir, caplog
):
    scenarios = resolve_scenarios(CourseFiles(spark, data_dir))
    assert list(scenarios.logs) == ["base", "optimista"]
    assert (scenarios.fell_back, scenarios.skipped) == (
        ["optimista"],
        ["pesimista", "ordenado"],
    )
    assert rows(scenarios.logs["optimista"].stacked().select("evento_id")) == [("e",)]
    assert "pesimista is skipped" in caplog.text


def test_export_writes_each_base_and_returns_report(spark, data_dir, tmp_path):
    report = export_monitoring_bases(CourseFiles(spark, data_dir), data_dir)
    assert [tuple(row) for row in report.collect()] == [
        ("base", "bm_base", 2, 20, 100.0, 100.0),
        ("optimista", "bm_optimista", 2, 18, 100.0, None),
        ("pesimista", None, None, None, None, None),
        ("ordenado", None, None, None, None, None),
    ]
    ana, sofia = read_exported_rows(tmp_path / "bm_base")
    assert list(sofia.items())[-3:] == [
        ("complecion-min", "55.0"),
        ("sesiones no vistas", "sesion_1, sesion_2"),
        ("trabajos no avalados", ""),
    ]
    assert (ana["sesion_2"], ana["ultima_actividad"]) == (
        "GRABACIÓN",
        "2024-02-20T10:30:00.250000",
    )


def test_rerun_after_interruption_overwrites_only_its_own_output(
    spark, data_dir, tmp_path
):
    main(["export", data_dir, "--out-dir", data_dir, "--labels", "base"])
    original_files = sorted((tmp_path / "bm_base").iterdir())
    partial_dir = tmp_path / "bm_base_2024-02-20"
    (partial_dir / "_temporary").mkdir(parents=True)
    (partial_dir / "part-00000-stale.csv").write_text("id\n99\n")

    main(
        [
            "export",
            data_dir,
            "--out-dir",
            data_dir,
            "--labels",
            "base",
            "--cutoff",
            "2024-02-20",
        ]
    )
    assert [
        (row["id"], "sesion_2" in row) for row in read_exported_rows(partial_dir)
    ] == [("1", False), ("2", False)]
    assert sorted((tmp_path / "bm_base").iterdir()) == original_files


@pytest.mark.parametrize(
    "arguments",
    [
        ["export", "--cutoff", "20-02-2024"],
        ["run", "score_ranking"],
        ["run", "no_such_job"],
    ],
    ids=["malformed cutoff", "option that the job lacks", "unknown job"],
)
def test_invalid_arguments_fail_before_writing_output(data_dir, tmp_path, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, data_dir, "--out-dir", str(tmp_path / "out")])
    assert exc_info.value.code != 0
    assert not (tmp_path / "out").exists()


def test_cli_exports_and_inspects_detail_bases(spark, data_dir, tmp_path, capsys):
    main(["export-detail", data_dir, "--out-dir", str(tmp_path / "out")])
    (folder,) = (tmp_path / "out").iterdir()
    ana, sofia = read_exported_rows(folder)
    assert folder.name == "bm_momento_2_optimista"
    assert (ana["pregunta_2"], ana["trabajo_1_entregado"]) == (
        'Dijo "hola",\ny se fue.',
        "false",
    )
    assert (sofia["sesion_1_tipo"], sofia["sesion_1_timestamp"]) == (ABSENT, "")

    main(["inspect", str(folder)])
    assert "ultima_actividad: timestamp_ntz" in capsys.readouterr().out


def test_detail_export_scans_logs_once_for_outline_and_once_for_aggregation(
    spark, stage_tables, tmp_path
):
    with stages_run(spark) as stages:
        export_detail_bases(
            stage_tables, f"{tmp_path}/out", ["odd", "unnumbered", "unpaired", "absent"]
        )
    assert count_log_scans(stages) == 2


def test_stage_pairing_and_item_columns_use_unfiltered_logs(
    spark, stage_tables, tmp_path
):
    report = export_detail_bases(
        stage_tables, f"{tmp_path}/out", ["odd", "unnumbered", "unpaired", "absent"]
    )
    assert [tuple(row) for row in report.collect()] == [
        ("odd", "bm_odd", 2, 23, 33333.3 / 2, 0.0),
        ("unnumbered", "bm_unnumbered", 2, 17, 0.0, None),
        ("unpaired", None, None, None, None, None),
        ("absent", None, None, None, None, None),
    ]
    row, _ = read_exported_rows(tmp_path / "out" / "bm_odd")
    assert [name for name in row if name.endswith("_tipo")] == [
        "sesion_-3_tipo",
        "sesion_1_tipo",
        "sesion_2_tipo",
    ]


def test_empty_roster_preserves_stage_columns(spark, stage_tables, tmp_path):
    write_table_file(tmp_path, "estudiantes", make_roster(spark, []))
    assert rows(export_detail_bases(stage_tables, f"{tmp_path}/out", ["odd"])) == [
        ("odd", "bm_odd", 0, 23, None, None)
    ]


def test_null_items_do_not_increase_outline_peak_memory(spark, stage_tables):
    def profile_outline(label: str) -> tuple[list, int]:
        logs = stage_tables.stage_logs().where(f"escenario = '{label}'")
        with stages_run(spark) as stages:
            outline = get_outline(logs)
        return rows(outline.stacked().select("kind", "item_num")), max(
            stage.peakExecutionMemory() for stage in stages
        )

    _, baseline_memory = profile_outline("odd")
    assert profile_outline("unnumbered") == (
        [("sesion", 4), ("trabajo", None)],
        baseline_memory,
    )


def test_exports_all_stages_when_labels_exceed_driver_outline_limit(
    spark, stage_tables, tmp_path
):
    expected = rows(export_detail_bases(stage_tables, f"{tmp_path}/clean", labels=None))
    unpaired_events = [
        (f"s{i}", 1, 1, LIVE, None, f"stray {i}") for i in range(MAX_OUTLINE_ROWS)
    ]
    schema = stage_tables.stage_logs().sessions.schema
    write_table_file(
        tmp_path,
        "sesiones_momento",
        literal_table(spark, unpaired_events, schema),
        file="stray",
    )

    assert get_outline(stage_tables.stage_logs()) is None
    assert (
        rows(export_detail_bases(stage_tables, f"{tmp_path}/out", labels=None))
        == expected
    )


def test_event_ids_break_ties_without_materializing_ids_or_labels(spark):
    # The synthetic IDs and label are each long enough to noticeably increase the materialized table's size.
    lower_id, higher_id, label = (char * 50_000 for char in "bcd")
    tied_events = [
        (higher_id, 1, 1, ABSENT, "02-05"),
        *[(lower_id, 1, 1, LIVE, "02-05")] * 2,
    ]
    with_nulls = [
        ("a", 1, 1, ABSENT, None),
        (None, 2, 1, None, None),
        ("e", 2, None, LIVE, "02-06"),
    ]
    raw_logs = make_logs(
        spark,
        [*tied_events, *with_nulls],
        [("f", None, 1, True, None), ("g", 2, 2, None, "02-07")],
    )
    labelled_logs = Logs(
        *(log.selectExpr("*", f"'{label}' AS escenario") for log in raw_logs)
    )
    roster = make_roster(spark, [1, 2, 3])

    with temporary_steps():
        base = build_details_by_label(roster, LabelledLogs([label], [labelled_logs]))[
            label
        ]
        with stages_run(spark) as stages:
            actual = rows(base)
        assert rows(base.select("id", "sesion_1_tipo")) == [
            (1, LIVE),
            (2, None),
            (3, None),
        ]
    assert actual == rows(build_detail_base(roster, raw_logs))
    assert 0 < sum(stage.inputBytes() for stage in stages) < 50_000


def test_reimport_scan_count_matches_export_with_explicit_labels(
    spark, stage_tables, tmp_path
):
    with stages_run(spark) as export_stages:
        export_detail_bases(stage_tables, f"{tmp_path}/out", ["odd", "unnumbered"])
    with stages_run(spark) as reimport_stages:
        exported_base_reimport(spark, stage_tables.folder)
    assert count_log_scans(reimport_stages) == count_log_scans(export_stages)


def test_reimport_includes_all_paired_stages_despite_duplicates_and_nulls(
    spark, stage_tables
):
    assert rows(exported_base_reimport(spark, stage_tables.folder)) == [
        ("odd", 1, "sesion", 1, LIVE, at("02-05 09:00"), 3),
        ("odd", 2, "trabajo", 1, "false", None, 1),
        ("unnumbered", 2, "sesion", 4, ABSENT, None, 1),
    ]


def test_detail_export_from_csv_requires_explicit_labels(spark, data_dir, tmp_path):
    with pytest.raises(ValueError, match="name the labels"):
        export_detail_bases(
            CourseFiles(spark, data_dir), f"{tmp_path}/out", labels=None
        )


def test_cli_runs_reports_and_jobs(spark, data_dir, odd_course, tmp_path, capsys):
    main(["report", data_dir])
    assert " 50.0%" in capsys.readouterr().out
    main(
        [
            "run",
            "cutoff_filter",
            odd_course,
            "--cutoff",
            "2024-02-01",
            "--save",
            str(tmp_path / "saved"),
        ]
    )
    max_month = (
        spark.read.parquet(str(tmp_path / "saved"))
        .selectExpr("max(month(timestamp))")
        .first()[0]
    )
    assert max_month in (1, 12)


def test_export_prevents_path_traversal_via_label(spark, tmp_path):
    logs = make_logs(spark, [("a", 1, 1, LIVE, "02-05")])
    labelled_logs = Logs(
        *(log.selectExpr("*", "'x/../../y' AS escenario") for log in logs)
    )
    (name,) = export_labelled_logs(labelled_logs, str(tmp_path / "out"))
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert [path.name for path in (tmp_path / "out").iterdir()] == [name]


def test_migration_counts_unparseable_timestamps_and_can_be_rerun(
    spark, odd_course, tmp_path
):
    dense_logs = CourseTables(spark, odd_course).stage_logs()
    migrate_dense_logs(dense_logs, str(tmp_path))
    migration = migrate_dense_logs(
        dense_logs.where("escenario = 'momento_1_medio'"), str(tmp_path)
    )
    ((expected_count, source_null_count),) = (
        connect_duckdb(odd_course)
        .sql(
            "SELECT count(*), count(*) - count(timestamp) FROM trabajos_momento "
            "WHERE entregado AND escenario = 'momento_1_medio'"
        )
        .fetchall()
    )
    output_df = spark.read.parquet(str(tmp_path / "trabajos"))
    assert output_df.count() == expected_count
    assert (
        migration.unreadable_times["trabajos"]
        == output_df.where("timestamp IS NULL").count() - source_null_count
        > 0
    )
