"""Test the pipeline end to end on the shared documents plus injected cases containing synthetic personal data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortwatch.llm.byte_pairs import decode_ids
from cohortwatch.llm.jobs import BYTE_RANKS, read_table
from cohortwatch.llm.vocabularies import resolve_tokenizer_path
from cohortwatch.runtime import materialize
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_label_table,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import get_data_dir

INJECTED_DOCUMENTS = {
    1000: prose(1, 300),
    1001: prose(1, 300),
    1002: replace_random_words(prose(1, 300), 1, 2),
    1003: f"{prose(2, 150)} write to ana@example.com {prose(3, 150)}",
    1004: "BUY!! NOW!! " * 50,
    1005: None,
}


@pytest.fixture
def write_corpus(tmp_path):
    def write(transform):
        for name in ("documents", "labels"):
            table = pq.read_table(f"{get_data_dir('sf0.01')}/{name}.parquet")
            pq.write_table(transform(name, table), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_corpus):
    def inject_documents(name, table):
        rows = [
            {"doc_id": doc_id, "text": text, "source": "src10"}
            for doc_id, text in INJECTED_DOCUMENTS.items()
        ]
        return (
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
            if name == "documents"
            else table
        )

    data_dir = write_corpus(inject_documents)
    tables = [read_table(spark, data_dir)]
    for name, stage in corpus_pipeline.STAGES:
        assert tables[-1].dtypes == tables[0].dtypes
        tables.append(materialize(stage(spark, tables[-1], data_dir), name))
    filtered, deduplicated, redacted, mixed = (
        [(row["doc_id"], row["text"]) for row in records(t)] for t in tables[1:5]
    )

    assert [doc_id for doc_id, _ in filtered if doc_id in INJECTED_DOCUMENTS] == [
        1000,
        1001,
        1002,
        1003,
    ]
    assert [doc_id for doc_id, _ in deduplicated if doc_id in INJECTED_DOCUMENTS] == [
        1000,
        1003,
    ] and set(deduplicated) < set(filtered)
    assert dict(redacted)[1003] == INJECTED_DOCUMENTS[1003].replace(
        "ana@example.com", "<EMAIL>"
    )
    assert {row for row in deduplicated if not set(row[1]) & set("@0123456789")} < set(
        redacted
    )
    assert set(mixed) < set(redacted) and len(mixed) > len(set(mixed))
    decoded = records(decode_ids(tables[-1], resolve_tokenizer_path(BYTE_RANKS)))
    assert [(row["doc_id"], row["decoded"].decode()) for row in decoded] == mixed


def test_empty_corpus(spark, write_corpus):
    assert not records(
        corpus_pipeline.run(spark, write_corpus(lambda name, table: table.slice(0, 0)))
    )


def test_handles_null_ids_conflicting_columns_and_long_text(spark, tmp_path):
    texts = [
        prose(1, 60_000),
        f"{prose(2, 90)} 10.0.0.1",
        prose(3, 90),
        prose(3, 90),
        None,
        "",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, None, 2, 2, 3, None], [None] * 6, [None] * 6)
    )
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    pq.write_table(
        make_label_table(spark, [(None, 1), (1, None)]).toArrow(),
        tmp_path / "labels.parquet",
    )
    decoded = records(
        decode_ids(
            corpus_pipeline.run(spark, str(tmp_path)),
            resolve_tokenizer_path(BYTE_RANKS),
        )
    )
    expected = [
        (1, texts[0]),
        (2, texts[2]),
        (None, texts[1].replace("10.0.0.1", "<IP>")),
    ]
    assert [(row["doc_id"], row["decoded"].decode()) for row in decoded] == expected
