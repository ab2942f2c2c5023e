"""Checks of the bar store as exported: quarantine, time parsing, ids, duplicates, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import bars as B
from barsmith.session import new_run_folder
from barsmith.sources import tables


def store_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine unusable store rows (bad bar time or non-finite number) and return them.

    The quarantine table is written to ``out_dir`` (a fresh folder below the
    shared work root by default) and read back.
    """
    out_dir = out_dir or new_run_folder(spark, "store_validation") + "/quarantine"
    B.store_validation(tables.bar_store(spark, data_dir)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select("table_name", "id", "reason")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store row with its bar-time text parsed into a zone-less timestamp, or null."""
    return B.parsed_store_times(tables.bar_store(spark, data_dir))


def bar_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored bar's id checked against the key made from its symbol and timestamp."""
    return B.bar_id_check(tables.bar_store(spark, data_dir))


def case_variant_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instants stored twice in one table because the symbol arrived in different cases."""
    return B.case_variant_bars(tables.bar_store(spark, data_dir))


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """History held per symbol and month: bars, trading days, first and last bar time."""
    return B.store_coverage(B.usable_bars(tables.bar_store(spark, data_dir)))


def intraday_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars missing inside each symbol's trading days against its usual bar interval."""
    return B.intraday_gaps(B.usable_bars(tables.bar_store(spark, data_dir)))
