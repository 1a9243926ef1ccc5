"""Tests for paginated feed ingestion and schema drift. All pages are synthetic; some are deliberately malformed."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql.datasource import EqualTo, LessThan

from cohortwatch import build_monitoring_base
from cohortwatch.cli import main
from cohortwatch.course import LIVE, RECORDED
from cohortwatch.plans.feed_intake import load_feed
from cohortwatch.sources import pages
from cohortwatch.sources.pages import PageReader, read_pages
from tests.support import at, make_logs, make_roster, write_table_file, rows

RECEIVED = {"recibido": "2024-04-20T00:00:00"}


def page(log: str, *records, **envelope) -> str:
    serialized = (
        rec if isinstance(rec, str) else json.dumps(RECEIVED | rec, ensure_ascii=False)
        for rec in records
    )
    return (
        json.dumps({"log": log} | envelope)[:-1]
        + ', "events": [\n'
        + ",\n".join(serialized)
        + "\n]}"
    )


def write_feed(folder, **page_contents: str) -> str:
    (folder / "feed ñ 100%").mkdir()
    for name, text in page_contents.items():
        (folder / "feed ñ 100%" / f"{name}.json").write_text(text)
    return str(folder / "feed ñ 100%")


def test_parses_flat_and_nested_schemas_and_preserves_unknown_fields(spark, tmp_path):
    flat = {
        "evento_id": "a",
        "estudiante_id": 2**63 - 1,
        "sesion_num": 1,
        "tipo_asistencia": "",
        "timestamp": None,
    }
    nested = {
        "evento_id": "b",
        "alumno": {"id": "-7", "sede": "Mérida"},
        "fecha": "2024-03-10T02:30:00.000001",
    }
    unknown_fields = {
        "a.b": 1.5,
        "it's": [1, {"x": None}],
        "Z": {"y": {"deep": True}, "": {}},
        "trabajo_num": None,
    }
    submission = {
        "evento_id": "a",
        "alumno": {"id": "3"},
        "trabajo_num": 2,
        "entregado": False,
    }
    indented_page = json.dumps(
        json.loads(page("trabajos", submission, note="x" * 9000)), indent=2
    )
    mixed_page = page(
        "sesiones", *[flat | {"fecha": "hoy"}] * 2, nested | unknown_fields
    )
    feed = load_feed(
        spark,
        write_feed(tmp_path, one=mixed_page, two=indented_page),
        f"{tmp_path}/out",
    )

    flattened = """Z.={}, Z.y.deep=true, a.b=1.5, alumno.sede=Mérida, it's=[1,{"x":null}], trabajo_num=null"""
    assert rows(feed.events()) == [
        ("sesion", "a", 2, 2**63 - 1, 1, "", None, None, at("04-20"), "fecha=hoy"),
        (
            "sesion",
            "b",
            1,
            -7,
            None,
            None,
            None,
            at("03-10 02:30:00.000001"),
            at("04-20"),
            flattened,
        ),
        ("trabajo", "a", 1, 3, 2, None, False, None, at("04-20"), ""),
    ]
    ((unknown_json,),) = rows(
        feed.logs().sessions.where("evento_id = 'b'").selectExpr("to_json(unknown)")
    )
    assert json.loads(unknown_json) == unknown_fields | {"alumno": {"sede": "Mérida"}}
    assert rows(feed.quarantine()) == []


def test_quarantines_malformed_records_without_dropping_page(spark, tmp_path):
    bad_fields = [
        {"sesion_num": 1.5},
        {"alumno": {"id": "9" * 20}},
        {"tipo_asistencia": 7},
    ]
    bad_fields.append({"fecha": "2024-02-30T10:00:00"})
    bad_page = page(
        "sesiones",
        '{"evento_id": "x", oops}',
        "[1]",
        {},
        *({"evento_id": "y"} | f for f in bad_fields),
    )
    feed_dir = write_feed(
        tmp_path,
        mixed=bad_page.replace(
            "\n]}", f",\n{json.dumps(RECEIVED | {'evento_id': 'a'})}\n]}}"
        ),
        cut=page("sesiones", {"evento_id": "b"}, '{"evento_id": "c')[:-3],
        short=page("sesiones", {"evento_id": "d"})[:-3],
        error="<html>Too many requests</html>",
        other=page("foros", {"evento_id": "e"}),
        empty=page("sesiones"),
        _unfinished="{",
    )
    feed = load_feed(spark, feed_dir, f"{tmp_path}/out")
    assert rows(feed.logs().sessions.select("evento_id", "page")) == [
        ("a", "mixed.json"),
        ("b", "cut.json"),
        ("d", "short.json"),
    ]
    columns = (
        "estudiante_id",
        "evento_id",
        "sesion_num",
        "timestamp",
        "tipo_asistencia",
    )
    assert rows(feed.quarantine().select("page", "fault")) == [
        ("cut.json", "not_an_object"),
        ("error.json", "bad_page"),
        *(("mixed.json", f"bad_{column}") for column in columns),
        *[("mixed.json", "not_an_object")] * 2,
        ("other.json", "bad_page"),
        ("short.json", "not_an_object"),
    ]
    assert rows(feed.quarantine())[0] == (
        "cut.json",
        '{"evento_id": "c',
        "not_an_object",
    )


def test_bracket_in_malformed_record_does_not_stop_page_parsing(spark, tmp_path):
    multiline_record = '{"evento_id": "x", "tags": [\n"late"\n], oops}'
    feed_dir = write_feed(
        tmp_path,
        inner=page("sesiones", multiline_record, {"evento_id": "a"}),
        linked=page("sesiones", {"evento_id": "b"})[:-1] + ', "next": ["page-2"]}\n',
        trailed=page("sesiones", {"evento_id": "c"}) + "\nGateway timeout",
    )
    feed = load_feed(spark, feed_dir, f"{tmp_path}/out")
    assert rows(feed.logs().sessions.select("evento_id")) == [("a",), ("b",), ("c",)]
    assert rows(feed.quarantine().select("page", "record")) == [
        *(("inner.json", line) for line in sorted(f"{multiline_record},".splitlines())),
        ("trailed.json", "Gateway timeout"),
        ("trailed.json", "]}"),
    ]


def test_page_pruning_does_not_leak_between_queries(spark, tmp_path):
    months = {
        f"m{n}": page(
            "sesiones", {"evento_id": "a"}, first_time=f"2024-0{n}-05T09:00:00"
        )
        for n in (2, 3, 4)
    }
    feed_dir = write_feed(tmp_path, **months)
    full_df = read_pages(spark, feed_dir)
    pruned_df = read_pages(spark, feed_dir, "2024-04-01")
    assert full_df.columns == pruned_df.columns == ["page", "log", "record"]
    union_df = pruned_df.where("page = 'm2.json'").union(pruned_df).union(full_df)
    assert rows(union_df.groupBy("page").count()) == [
        ("m2.json", 3),
        ("m3.json", 2),
        ("m4.json", 1),
    ]


def test_cutoff_prunes_pages_and_matches_base_built_from_tables(
    spark, tmp_path, capsys
):
    events = [
        ("a", 1, 1, LIVE, "02-19 23:59:59"),
        ("b", 1, 2, LIVE, "02-20"),
        ("c", 2, 1, RECORDED, "02-06"),
    ]
    logs = make_logs(spark, events)
    roster = make_roster(spark, [1, 2, 3])
    before_cutoff, at_cutoff, undated_page_event = (
        {
            name: value.isoformat() if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in logs.sessions.toArrow().to_pylist()
    )
    feed_dir = write_feed(
        tmp_path,
        straddling=page(
            "sesiones", before_cutoff, at_cutoff, first_time=before_cutoff["timestamp"]
        ),
        later=page("sesiones", at_cutoff, "broken", first_time=at_cutoff["timestamp"]),
        untimed=page("sesiones", "broken", first_time=None),
        undated=page("sesiones", undated_page_event),
    )
    records = read_pages(spark, feed_dir, "2024-02-20")
    records.explain()
    assert "Filter (" not in capsys.readouterr().out
    assert rows(records.select("page").distinct()) == [
        ("straddling.json",),
        ("undated.json",),
    ]
    assert read_pages(spark, feed_dir).count() == 6

    write_table_file(tmp_path, "estudiantes", roster)
    main(
        [
            "from-feed",
            feed_dir,
            str(tmp_path),
            "--out-dir",
            f"{tmp_path}/out",
            "--cutoff",
            "2024-02-20",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out/base")) == rows(
        build_monitoring_base(roster, logs, "2024-02-20")
    )


def test_reader_partitions_pages_by_size_and_pushes_down_only_time_filters(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(pages, "LARGEST_TASK_BYTES", 1000)
    reader = PageReader(
        "file:" + write_feed(tmp_path, **{f"p{i}": " " * 300 for i in range(10)})
    )
    partitions = [partition.value for partition in reader.partitions()]
    assert (
        sorted(map(len, partitions)) == [3, 3, 4]
        and len(set().union(*partitions)) == 10
    )
    unsupported_filter = EqualTo(("log",), "sesiones")
    assert list(
        reader.pushFilters([LessThan(("first_time",), at("02-20")), unsupported_filter])
    ) == [unsupported_filter]
