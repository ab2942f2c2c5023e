"""Per-symbol date ranges and the dashboard's default range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from barsmith.functions.names import symbol_from_table
from barsmith.functions.timeparse import bound_text

# Days shown before ``as_of`` for a symbol without bars.
EMPTY_RANGE_DAYS = 7


def date_ranges(bars: DataFrame) -> DataFrame:
    """First and last bar time of every symbol's whole history (partial aggregation)."""
    return bars.groupBy("symbol").agg(F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))


def _as_date(as_of: str | dt.date) -> F.Column:
    return F.to_date(F.lit(str(as_of)))


def default_ranges(bars: DataFrame, watchlist: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Default dates per declared symbol or symbol with bars.

    With bars: the dates of the first and last bar. Without: the seven days up
    to ``as_of``. ``declared`` tells whether the symbol is in the watchlist.
    """
    ranges = date_ranges(bars)
    declared = (watchlist.select(F.upper("symbol").alias("symbol")).where(F.col("symbol").isNotNull())
                .distinct().withColumn("declared", F.lit(True)))
    both = declared.join(ranges, "symbol", "full_outer")
    as_of_day = _as_date(as_of)
    return both.select(
        "symbol",
        F.coalesce("declared", F.lit(False)).alias("declared"),
        F.coalesce(F.to_date("min_ts"), F.date_sub(as_of_day, EMPTY_RANGE_DAYS)).alias("start_date"),
        F.coalesce(F.to_date("max_ts"), as_of_day).alias("end_date"),
        F.col("max_ts").isNotNull().alias("has_bars"),
    )


def date_bounds(bars: DataFrame) -> DataFrame:
    """Each symbol's default dates as midnight bound texts ``yyyy-MM-dd 00:00:00``."""
    return date_ranges(bars).select(
        "symbol", bound_text("min_ts").alias("start_bound"), bound_text("max_ts").alias("end_bound"))


def list_symbols(watchlist: DataFrame, store: DataFrame) -> DataFrame:
    """Declared symbols and symbols with store tables, upper-cased, numbered in code-point order.

    Binary string order is UTF-8 byte order, which is code-point order.
    """
    declared = watchlist.select(F.upper("symbol").alias("symbol"))
    stored = store.select(symbol_from_table("table_name").alias("symbol"))
    names = declared.unionByName(stored).where(F.col("symbol").isNotNull()).distinct()
    return names.select("symbol", F.row_number().over(Window.orderBy("symbol")).cast("bigint").alias("rn"))
