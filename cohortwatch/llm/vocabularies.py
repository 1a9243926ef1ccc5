"""Locate and read vocabulary files for public tokenizers."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from cohortwatch.sources.folders import literal_path


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file as bytes. Plain paths are local to the submitting machine; URIs are read through Spark."""
    if "://" in path:
        return bytes(
            spark.read.format("binaryFile").load(literal_path(path)).first()["content"]
        )
    with open(path, "rb") as file:
        return file.read()
