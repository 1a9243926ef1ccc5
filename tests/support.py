"""Helpers for comparing results with DuckDB and building small test tables."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortwatch.course import ASSIGNMENTS, ROSTER_TYPES, SESSIONS, Track
from cohortwatch.functions.sql import build_schema_ddl
from cohortwatch.jobs.catalogue import JOBS
from cohortwatch.operators.logs import Logs
from cohortwatch.runtime import literal_table

# Simulate large inputs: disable broadcasts and lower the thresholds so a few rows make a key skewed or fill a bucket.
LARGE_SCALE_CONF = {
    "spark.cohortwatch.bucketRows": "8",
    "spark.cohortwatch.broadcastBytes": "-1",
    "spark.cohortwatch.heavyKeyRows": "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL for a built-in job, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, comparing float columns last so rounding error doesn't affect the order."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    sort_indices = sorted(
        range(arrow.num_columns),
        key=lambda index: pa.types.is_floating(arrow.schema.types[index]),
    )
    row_tuples = zip(*(column.to_pylist() for column in arrow.columns))
    return sorted(
        row_tuples,
        key=lambda row: [(row[index] is None, row[index]) for index in sort_indices],
    )


def get_column_values(df: DataFrame, column: str, by: str = "id") -> list:
    """Return the values of `column`, sorted on the `by` column."""
    return [value for _, value in rows(df.select(df[by].alias("place"), column))]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two row lists are equal, comparing floats with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running `sql` in DuckDB on `data_dir`."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(rows(actual), rows(expected))


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def at(text: str | None) -> datetime | None:
    """Parse `MM-DD` with an optional time of day as a datetime in 2024."""
    return None if text is None else datetime.fromisoformat(f"2024-{text}")


def make_roster(spark: SparkSession, ids, **overrides: dict) -> DataFrame:
    """Build a roster of synthetic students. `overrides` replaces default values by column and student id."""

    def make_student_row(student_id: int) -> list:
        defaults = (
            student_id,
            f"Student {student_id}",
            f"user{student_id}",
            f"user{student_id}@example.com",
            True,
            "Texto.",
            3,
            1,
            0,
        )
        return [
            overrides.get(column, {}).get(student_id, value)
            for column, value in zip(ROSTER_TYPES, defaults)
        ]

    return literal_table(
        spark, map(make_student_row, ids), build_schema_ddl(ROSTER_TYPES)
    )


def make_log(spark: SparkSession, track: Track, events) -> DataFrame:
    """Build an event log from tuples of event id, student, item, value, event time and optional received time."""
    parsed_events = [
        (*event[:4], at(event[4]), at(event[-1] or "04-20")) for event in events
    ]
    return literal_table(
        spark,
        parsed_events,
        build_schema_ddl(track.log_types | {"recibido": "timestamp_ntz"}),
    )


def make_logs(spark: SparkSession, sessions=(), assignments=()) -> Logs:
    """Build session and assignment logs from tuples in the `make_log` format."""
    return Logs(
        make_log(spark, SESSIONS, sessions), make_log(spark, ASSIGNMENTS, assignments)
    )


def write_table_file(
    data_dir: Path, table_name: str, df: DataFrame, file: str = "all"
) -> Path:
    """Write one Parquet file of a course table, overwriting any existing file with the same name."""
    path = data_dir / f"{table_name}.parquet" / f"{file}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), path)
    return path


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files, preserving their sizes and timestamps, to verify that they are not read."""
    originals = {file: (file.read_bytes(), file.stat()) for file in files}
    assert originals

    def rewrite_files(corrupt: bool) -> None:
        for file, (content, file_stat) in originals.items():
            file.write_bytes(b"?" * len(content) if corrupt else content)
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    rewrite_files(corrupt=True)
    try:
        yield
    finally:
        rewrite_files(corrupt=False)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage completed inside the block."""
    sc = spark.sparkContext._jsc.sc()
    completed_stages = []
    first_stage_id = sc.dagScheduler().nextStageId()
    yield completed_stages
    sc.listenerBus().waitUntilEmpty()
    stages = map(
        sc.statusStore().lastStageAttempt,
        range(first_stage_id, sc.dagScheduler().nextStageId()),
    )
    completed_stages += [
        stage for stage in stages if stage.status().toString() == "COMPLETE"
    ]


def list_bucket_files_without_key(table_dir: Path, key: str, value: int) -> list[Path]:
    """List a stored table's bucket files whose `key` column does not contain `value`."""
    files = table_dir.glob("*/part=*/*.parquet")
    return [
        file
        for file in files
        if value not in pq.ParquetFile(file).read([key])[key].to_pylist()
    ]
