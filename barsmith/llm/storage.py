"""Files that tasks write and read themselves, in storage that every executor reaches."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession


def _resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_step(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and read it back, which cuts its lineage."""
    rows.write.parquet(path)
    return spark.read.parquet(path)


def create_file(folder: str, suffix: str) -> tuple[pafs.NativeFile, str]:
    """A new file under a name that no other attempt of the same task uses, and its address.

    Readers learn of a file from the rows its task returns, so files of lost or
    repeated attempts are never read.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = _resolve(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None), uri


def open_stream(uri: str) -> pafs.NativeFile:
    system, path = _resolve(uri)
    return system.open_input_stream(path, compression=None)


def open_seekable(uri: str) -> pafs.NativeFile:
    system, path = _resolve(uri)
    return system.open_input_file(path)
