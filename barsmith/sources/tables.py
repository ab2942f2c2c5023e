"""Landed tables, read from a folder holding one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("watchlist", "bar_messages", "partitioned_messages", "feed_payloads", "bar_store")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Address of a table for a file stream; a pattern, because a stream takes a single file only that way."""
    return table_path(data_dir, name) + "*"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_messages")


def partitioned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Further partitions of some topics, in the layout of ``bar_messages``."""
    return read_table(spark, data_dir, "partitioned_messages")


def feed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_payloads")


def bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_store")
