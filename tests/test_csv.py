"""Tests for CSV round trips and strict parsing of uploaded lines. The malformed lines are synthetic."""

from __future__ import annotations

import csv
from operator import itemgetter
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, example, given, settings
from hypothesis import strategies as st

from cohortwatch.course import LIVE, RECORDED, SESSIONS
from cohortwatch.plans.intake import build_base_from_uploads, ingest
from cohortwatch.runtime import literal_table, session_settings
from cohortwatch.sources.csv_files import infer_csv, read_csv, read_export, write_csv
from cohortwatch.sources.csv_lines import parse_lines, read_lines
from tests.support import at, rows

SESSION_HEADER = "evento_id,estudiante_id,sesion_num,tipo_asistencia,timestamp"
ROSTER_HEADER = "id,name,username,email,pregunta_1,pregunta_2,pregunta_3,encuesta_inicial,encuesta_final"
SPECIAL_CHAR_TEXT = st.none() | st.text(
    alphabet=" ,\"\\\t\r\n#'aé́🙂﻿ \x00", max_size=8
)


def make_lines_df(spark, file_name: str, lines: list):
    numbered_lines = [
        (file_name, line_number, text)
        for line_number, text in enumerate(lines, start=1)
    ]
    return literal_table(
        spark, numbered_lines, "archivo string, linea bigint, texto string"
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=60, max_size=60)
)
@example(
    [
        ("", None),
        (None, None),
        ('""', '"'),
        ("\r", "\r\n"),
        (" ", "\n"),
        ("\\", '\\"'),
        ("x" * 50_000, "#"),
    ]
)
def test_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, pairs):
    df = literal_table(spark, pairs, "a string, b string")
    output_dir = str(tmp_path_factory.mktemp("csv"))
    write_csv(df, output_dir)
    assert rows(read_export(spark, output_dir, df.schema)) == rows(df)


def test_export_writes_standard_csv(spark, tmp_path):
    values = [
        (
            'Dijo "hola", y\nse fue',
            "",
            None,
            ["a", "b"],
            at("03-10 02:30"),
            at("03-10 02:30:00.25"),
        )
    ]
    schema = "quote string, empty string, absent int, items array<string>, whole timestamp_ntz, part timestamp_ntz"
    write_csv(literal_table(spark, values, schema), str(tmp_path))
    (part_file,) = tmp_path.glob("part-*.csv")
    assert part_file.read_text() == (
        "quote,empty,absent,items,whole,part\n"
        '"Dijo ""hola"", y\nse fue","",,"a, b",2024-03-10T02:30:00,2024-03-10T02:30:00.250000\n'
    )


def test_columns_resolve_by_name_and_timestamps_are_inferred_as_ntz(spark, tmp_path):
    file = tmp_path / "log [1].csv"
    file.write_bytes(
        b"timestamp,literal,sesion_num\r\n2024-03-10T02:30:00,,3\r\n2024-02-05T09:00:00.000001,,4\r\n"
    )
    expected = [(at("02-05 09:00:00.000001"), None, 4), (at("03-10 02:30"), None, 3)]
    assert rows(read_csv(spark, str(file), SESSIONS.log_types)) == expected
    assert rows(infer_csv(spark, str(file))) == expected


def test_export_overwrites_only_previous_exports(spark, tmp_path):
    write_csv(spark.range(50), str(tmp_path / "out"))
    write_csv(spark.range(2), str(tmp_path / "out"))
    assert rows(read_export(spark, str(tmp_path / "out"), "id bigint")) == [(0,), (1,)]
    (backup_dir,) = (tmp_path / "_earlier").iterdir()
    assert read_export(spark, str(backup_dir), "id bigint").count() == 50

    with pytest.raises(Exception, match="stopped"):
        write_csv(
            spark.range(9).where("assert_true(id < 8, 'stopped') IS NULL"),
            str(tmp_path / "out"),
        )
    assert rows(read_export(spark, str(tmp_path / "out"), "id bigint")) == [(0,), (1,)]

    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(2), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_parser_reports_rejection_reason_for_each_malformed_line(spark):
    cases = {
        'e,"-007",1,"a,""b""",2024-02-05T09:00:00.5': None,
        ',"",,,': None,
        "e,1,1," + '"' + '""x' * 20_000 + '",': None,
        "": "blank_line",
        'e,1,1,"open,': "broken_quoting",
        'e,1,1,a"b,': "broken_quoting",
        'e,1,1,"a" ,': "broken_quoting",
        "e,1,1,a": "field_count",
        "e,1,1,a,,": "field_count",
        "e, 1,1,a,": "bad_estudiante_id",
        "e,9223372036854775808,1,a,": "bad_estudiante_id",
        "e,1,2147483648,a,": "bad_sesion_num",
        "e,1,1,a,2023-02-29T09:00:00": "bad_timestamp",
        "e,1,1,a,2024-02-05T09:00:00.1234567": "bad_timestamp",
        SESSION_HEADER: "bad_estudiante_id",
    }
    lines_df = make_lines_df(spark, "sesiones_a.csv", [SESSION_HEADER, *cases])
    parsed = parse_lines(lines_df, SESSIONS.log_types).orderBy("linea").collect()
    assert [line.fault for line in parsed] == list(cases.values())
    assert tuple(parsed[0])[2:8] == (True, "e", -7, 1, 'a,"b"', at("02-05 09:00:00.5"))
    assert [line.texto for line in parsed if not line.accepted] == [
        text for text, reason in cases.items() if reason
    ]


def test_ingest_writes_typed_rows_and_quarantines_invalid_lines(spark, tmp_path):
    lines_df = make_lines_df(
        spark, "sesiones_a.csv", [SESSION_HEADER, "e,1,2,EN VIVO,", "e,uno,2,EN VIVO,"]
    )
    result = ingest(lines_df, str(tmp_path), ["sesiones"])["sesiones"]
    assert rows(result.accepted()) == [("e", 1, 2, LIVE, None, "sesiones_a.csv", 2)]
    assert rows(result.quarantine()) == [
        ("sesiones_a.csv", 3, "e,uno,2,EN VIVO,", "bad_estudiante_id")
    ]
    assert (
        spark.read.parquet(str(tmp_path / "sesiones" / "section=quarantine")).count()
        == 1
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "sesiones_año+1.csv").write_text(
        "".join(f"line {number}\r\n" for number in range(1, 3001))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = read_lines(spark, [str(tmp_path)])
    expected = [
        ("sesiones_año+1.csv", number, f"line {number}") for number in range(1, 3001)
    ]
    assert rows(lines_df.select("archivo", "linea", "texto")) == expected


def test_base_from_uploads_resolves_conflicts_by_file_order(spark, tmp_path):
    files = {
        "north/estudiantes_a.csv": [
            ROSTER_HEADER,
            "1,Ana,,,TRUE,,,1,0",
            "1,Ana bis,,,,,,1,1",
            ",Nadie,,,,,,0,0",
        ],
        "north/sesiones_a.csv": [
            SESSION_HEADER,
            "x,1,1,GRABACIÓN,2024-03-01T00:00:00",
            "y,1,1,EN VIVO,2024-02-01T00:00:00",
            "z,,2,EN VIVO,",
        ],
        "south/sesiones_b.csv": [
            "timestamp,sesion_num,tipo_asistencia,estudiante_id,evento_id",
            ",1,EN VIVO,1,w",
        ],
        "south/estudiantes_a.csv": [
            ",".join(reversed(ROSTER_HEADER.split(","))),
            "0,0,,,,,,Luis,2",
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))

    lines_df = read_lines(spark, [str(tmp_path / "north"), str(tmp_path / "south")])
    build_base_from_uploads(lines_df, str(tmp_path / "out"))
    exported = {
        row["name"]: row
        for part in Path(tmp_path / "out" / "bm").glob("*.csv")
        for row in read_csv_rows(part)
    }
    get_metrics = itemgetter("sesion_1", "sesiones_asistidas", "complecion-min")
    assert {name: get_metrics(row) for name, row in exported.items()} == {
        "Ana": (RECORDED, "3", "25.0"),
        "Ana bis": (RECORDED, "3", "30.0"),
        "Nadie": ("SIN ASISTENCIA", "", "0.0"),
        "Luis": ("SIN ASISTENCIA", "", "0.0"),
    }


def read_csv_rows(file: Path) -> list[dict]:
    return list(csv.DictReader(file.read_text().splitlines()))
