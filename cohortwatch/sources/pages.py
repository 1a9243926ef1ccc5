"""A Spark data source for saved pages of the platform's event feed.

Each page is a JSON document whose envelope precedes the events and gives their log name and earliest timestamp:

    {"log": "sesiones", "first_time": "2024-02-05T09:00:00", "events": [
    {...},
    {...}
    ]}

Spark's JSON reader would parse every page in full and lose a whole page to one malformed record. This source
prunes pages using the envelope, and emits each record's raw text as a separate row, even if it is malformed.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterator, Sequence
from datetime import date, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    Filter,
    InputPartition,
    LessThan,
)

from cohortwatch.operators.logs import before_cutoff_expr
from cohortwatch.sources.folders import resolve_hadoop_path

# Pickle this module by value so that executors need PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENVELOPE_BYTES = 4096
SMALLEST_TASK_BYTES = 4 << 20
LARGEST_TASK_BYTES = 128 << 20
EVENTS_BEGIN = re.compile(rb'"events"\s*:\s*\[')
BETWEEN_RECORDS = re.compile(r"[\s,]*")
REST_OF_LINE = re.compile(r"[^\n]*")
SCHEMA = pa.schema(
    {
        "page": pa.string(),
        "log": pa.string(),
        "first_time": pa.timestamp("us"),
        "record": pa.string(),
    }
)


def read_pages(
    spark: SparkSession, folder: str, cutoff: date | str | None = None
) -> DataFrame:
    """Read the pages in `folder` as one row per raw `record`, with its `page` and that page's `log`.

    If `cutoff` is given, pages with no events before that date are skipped. This enables filter pushdown for Python
    data sources on the session, because Spark otherwise rejects a source that implements `pushFilters`.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PagedFeedDataSource)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    reader = spark.read.format(PagedFeedDataSource.name()).option(
        "tasks", spark.sparkContext.defaultParallelism
    )
    records_df = reader.load(file_system.makeQualified(hadoop_path).toString())
    filtered_df = (
        records_df
        if cutoff is None
        else records_df.where(before_cutoff_expr(cutoff, "first_time"))
    )
    # Drop the column so that downstream queries cannot filter on it and all prune the same pages.
    return filtered_df.drop("first_time")


class PagedFeedDataSource(DataSource):
    """The `paged_feed` format. Its path is a directory URI on any file system supported by PyArrow.

    Use it through `read_pages`. Spark reuses one reader per loaded DataFrame, so a `first_time` filter pushed down
    by one query would also prune pages for other queries on that DataFrame.
    """

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return "page string, log string, first_time timestamp_ntz, record string"

    def reader(self, schema) -> PageReader:
        return PageReader(self.options["path"], int(self.options.get("tasks", 1)))


class PageReader(DataSourceReader):
    """Balances pages across partitions by size. Planning opens no files, and each task loads one page at a time."""

    def __init__(self, folder: str, n_tasks: int = 1):
        self._uri = quote(re.sub("^s3[an]:", "s3:", folder), safe="/:@")
        self._tasks = n_tasks
        self._before = datetime.max

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if isinstance(condition, LessThan) and condition.attribute == (
                "first_time",
            ):
                self._before = min(self._before, condition.value)
            else:
                yield condition

    def partitions(self) -> Sequence[InputPartition]:
        file_system, root = fs.FileSystem.from_uri(self._uri)
        files = (
            entry
            for entry in file_system.get_file_info(
                fs.FileSelector(root, recursive=True)
            )
            if entry.is_file
        )
        sizes = {entry.path[len(root) :].lstrip("/"): entry.size for entry in files}
        pages = sorted(
            (page for page in sizes if not re.search("(^|/)[_.]", page)), key=sizes.get
        )
        n_bytes = sum(map(sizes.get, pages))
        n_tasks = max(
            math.ceil(n_bytes / LARGEST_TASK_BYTES),
            min(self._tasks, n_bytes // SMALLEST_TASK_BYTES),
            1,
        )
        return [InputPartition(pages[task::n_tasks]) for task in range(n_tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(self._uri)
        for page in partition.value:
            with file_system.open_input_stream(f"{root}/{page}") as stream:
                head = stream.read(ENVELOPE_BYTES)
                while not EVENTS_BEGIN.search(head) and (
                    chunk := stream.read(len(head))
                ):
                    head += chunk
                log, first_time, events_offset = _parse_envelope(head)
                if self._before < datetime.max and (
                    first_time is None or first_time >= self._before
                ):
                    continue
                text = (head[events_offset:] + stream.read()).decode(
                    errors="backslashreplace"
                )
            records = list(_iter_records(text)) if events_offset else [text]
            constants = map(pa.scalar, (page, log, first_time), SCHEMA.types)
            yield pa.record_batch(
                [*(pa.repeat(value, len(records)) for value in constants), records],
                SCHEMA,
            )


def _parse_envelope(head: bytes) -> tuple[str | None, datetime | None, int]:
    """Return a page's log name, earliest timestamp and events offset. The offset is 0 if the envelope is malformed.

    A null timestamp means no event has one. A missing or invalid one becomes `datetime.min` to prevent pruning.
    """
    events_match = EVENTS_BEGIN.search(head)
    try:
        envelope = json.loads(head[: events_match.end() if events_match else 0] + b"]}")
    except ValueError:
        return None, datetime.min, 0
    raw_time = envelope.get("first_time", "")
    try:
        first_time = (
            None
            if raw_time is None
            else datetime.fromisoformat(str(raw_time)).replace(tzinfo=None)
        )
    except ValueError:
        first_time = datetime.min
    return str(envelope.get("log", "")), first_time, events_match.end()


def _iter_records(text: str) -> Iterator[str]:
    """Yield the raw text of each record in the events array. A malformed record extends to the end of its line.

    A page truncated between records yields an empty record so that the data loss is detected. A bracket ends the
    array only if the envelope closes after it; otherwise it is part of a malformed record.
    """
    decoder = json.JSONDecoder()
    start = 0
    is_valid = True
    while (start := BETWEEN_RECORDS.match(text, start).end()) < len(text):
        if text[start] == "]" and _is_page_end(text[start:]):
            return
        try:
            (_, end), is_valid = decoder.raw_decode(text, start), True
        except (ValueError, RecursionError):
            end, is_valid = REST_OF_LINE.match(text, start).end(), False
        yield text[start:end]
        start = end
    if is_valid:
        yield ""


def _is_page_end(remainder: str) -> bool:
    try:
        json.loads('{"events": [' + remainder)
    except (ValueError, RecursionError):
        return False
    return True
