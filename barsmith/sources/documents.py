"""Landed feed documents as files: one fetched document per file, read whole.

Layout: ``<root>/request_symbol=<S>/month=<yyyy-MM>/bar_interval=<I>/<file>``,
each file holding one document exactly as fetched. Reading uses the text
source with ``wholetext`` so a document's line breaks never split it, and the
landing time comes from the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

# Schema of a whole-file text read with the request folders as partition
# columns; giving it stops symbols such as 1234 being read as numbers.
FILE_SCHEMA = "value string, request_symbol string, month string, bar_interval string"
REQUEST_COLUMNS = ["request_symbol", "month", "bar_interval"]


def read_document_files(spark: SparkSession, root: str) -> DataFrame:
    """Documents under ``root`` as rows ``request_symbol, month, bar_interval, fetched_at, body``."""
    raw = spark.read.schema(FILE_SCHEMA).text(root, wholetext=True)
    return raw.select(*REQUEST_COLUMNS, F.col("_metadata.file_modification_time").alias("fetched_at"),
                      F.col("value").alias("body"))


def stream_document_files(spark: SparkSession, root: str) -> DataFrame:
    """Documents landing under ``root`` as an unbounded stream, one row per new file."""
    raw = spark.readStream.schema(FILE_SCHEMA).text(root, wholetext=True)
    return raw.select(*REQUEST_COLUMNS, F.col("_metadata.file_modification_time").alias("fetched_at"),
                      F.col("value").alias("body"))


def land_document_files(documents: DataFrame, root: str) -> None:
    """Write each document (``body``) to its own file in the request folder layout.

    Rows with a null body (failed fetches) have nothing to land and are skipped.
    """
    (documents.where(F.col("body").isNotNull()).select("body", *REQUEST_COLUMNS)
     .write.mode("append").option("maxRecordsPerFile", 1).option("lineSep", "\n")
     .partitionBy(*REQUEST_COLUMNS).text(root))
