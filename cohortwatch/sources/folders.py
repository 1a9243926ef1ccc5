"""Hadoop file system utilities and safe replacement of output directories.

Spark's overwrite mode deletes the old output before the new one exists. Here the new output is written
to a staging directory and promoted only once it is complete, so an interrupted run loses no data.
The old output is backed up in a sibling directory that Spark's readers ignore.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Match everything Spark writes to a table or model directory, including files from interrupted writes.
TABLE_FILES_GLOB = "{_*,.*.crc,part-*,*=*}"
MODEL_FILES_GLOB = "{metadata,data}"

STAGING_DIR = "_staging"
BACKUP_DIR = "_earlier"
SETTINGS = "_settings"


def encode_folder_name(label: str) -> str:
    """Percent-encode path-unsafe characters so that a label can be used in a directory name."""
    return re.sub(r"[\x00-\x1f%/:\\]", lambda match: f"%{ord(match[0]):02X}", label)


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def section(quarantine_if: str) -> str:
    """Return a SQL expression for the partition column that separates quarantined rows from clean ones."""
    return f"IF({quarantine_if}, 'quarantine', 'clean') AS section"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_committed_outputs(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[str]:
    """Return the names of matching subdirectories that contain a `_SUCCESS` marker."""
    return [
        marker.getPath().getParent().getName()
        for marker in _glob(spark, folder, f"{pattern}/_SUCCESS")
    ]


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries in `folder` that match `pattern`."""
    return sorted(entry.getPath().getName() for entry in _glob(spark, folder, pattern))


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under `folder` without opening them."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by `write_text_file`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Persist the settings that a resumable job's output depends on, and validate them on later runs.

    Raises:
        ValueError: If `folder` was initialized with different settings, as old and new rows would be inconsistent.
    """
    path = f"{folder}/{SETTINGS}"
    requested = ", ".join(f"{name}={value}" for name, value in sorted(settings.items()))
    if not exists(spark, path):
        staging_path = _new_sibling_path(spark, path, STAGING_DIR)
        write_text_file(spark, staging_path, requested)
        _rename(spark, staging_path, path)
    pinned = read_text_file(spark, path)
    if pinned != requested:
        raise ValueError(
            f"{folder} was begun with {pinned}; use another folder for {requested}"
        )


@contextmanager
def replacing(
    spark: SparkSession, folder: str, contents: str = TABLE_FILES_GLOB
) -> Iterator[str]:
    """Yield a staging path that replaces `folder` on success, or `folder` itself if it does not exist yet.

    Refuses to replace a file, or a directory with entries that don't match the `contents` glob,
    since the path is probably mistyped.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        yield folder
        return
    if len(file_system.listStatus(hadoop_path)) > len(_glob(spark, folder, contents)):
        raise FileExistsError(f"{folder} holds something other than an earlier output")
    staging_path = _new_sibling_path(spark, folder, STAGING_DIR)
    yield staging_path
    _promote_staged(spark, staging_path, folder)


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, replacing any previous one, and return a DataFrame that reads it back."""
    with replacing(df.sparkSession, folder) as path:
        df.write.partitionBy(*partition_by).parquet(path)
    return _read_back(df, folder)


def write_partitions(df: DataFrame, folder: str, column: str) -> DataFrame:
    """Overwrite only the Parquet partitions present in `df`, and return the whole table."""
    spark = df.sparkSession
    if not exists(spark, folder):
        return write_table(df, folder, [column])
    staging_path = _new_sibling_path(spark, f"{folder}/{column}", STAGING_DIR)
    df.write.partitionBy(column).parquet(staging_path)
    for partition in _glob(spark, staging_path, f"{column}=*"):
        name = partition.getPath().getName()
        _promote_staged(spark, f"{staging_path}/{name}", f"{folder}/{name}")
    return _read_back(df, folder)


def _read_back(df: DataFrame, folder: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(folder))


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{literal_path(folder)}/{pattern}"
    )
    return file_system.globStatus(hadoop_path) or ()


def _new_sibling_path(spark: SparkSession, folder: str, sibling_dir: str) -> str:
    """Return a unique path of the form `<parent>/<sibling_dir>/<folder name>-<random suffix>`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    parent = file_system.makeQualified(hadoop_path).getParent().toString()
    return f"{parent}/{sibling_dir}/{hadoop_path.getName()}-{uuid.uuid4().hex[:12]}"


def _promote_staged(spark: SparkSession, staging_path: str, folder: str) -> None:
    if exists(spark, folder):
        _rename(spark, folder, _new_sibling_path(spark, folder, BACKUP_DIR))
    _rename(spark, staging_path, folder)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"Could not rename {source} to {target}")
