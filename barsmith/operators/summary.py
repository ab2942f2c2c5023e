"""Headline metrics: current price, last-bar change, period high and low.

All metrics are built from partial aggregates, so no symbol's bars are ever
gathered into one task: a hot symbol costs the same per row as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from barsmith.functions.timeparse import midnight

def _order() -> F.Column:
    return F.struct("ts", "id")


def _last() -> F.Column:
    return F.struct("close", "open")


def summarize(bars: DataFrame) -> DataFrame:
    """Metrics over all given bars, one row per symbol with bars.

    ``current_price`` is the close of the last bar by (ts, id) and
    ``last_bar_change`` that bar's close minus its open.
    """
    agg = bars.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.max_by(_last(), _order()).alias("last"),
        F.max("high").alias("period_high"),
        F.min("low").alias("period_low"),
    )
    return agg.select(
        "symbol", "bars",
        F.col("last.close").alias("current_price"),
        (F.col("last.close") - F.col("last.open")).alias("last_bar_change"),
        "period_high", "period_low",
    )


def summarize_default_range(bars: DataFrame) -> DataFrame:
    """Metrics over each symbol's default range without gathering a symbol's bars.

    The default range ends at midnight starting the last bar's day, so it holds
    every bar except those later on that day. Bars are first reduced to one row
    per (symbol, day) holding the day's totals and its midnight-only totals;
    per symbol the last day then contributes its midnight part and every
    earlier day its whole. Days per symbol are bounded by the calendar.
    """
    day = bars.withColumn("day", F.to_date("ts")).withColumn("at_midnight", F.col("ts") == midnight("ts"))
    mid = F.col("at_midnight")
    daily = day.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.max_by(F.struct(_order().alias("k"), _last().alias("v")), _order()).alias("last_all"),
        F.max("high").alias("hi_all"),
        F.min("low").alias("lo_all"),
        F.count(F.when(mid, F.lit(1))).alias("n_mid"),
        F.max_by(F.when(mid, F.struct(_order().alias("k"), _last().alias("v"))), F.when(mid, _order())).alias("last_mid"),
        F.max(F.when(mid, F.col("high"))).alias("hi_mid"),
        F.min(F.when(mid, F.col("low"))).alias("lo_mid"),
    )
    is_last_day = F.col("day") == F.max("day").over(Window.partitionBy("symbol"))
    in_range = daily.select(
        "symbol",
        F.when(is_last_day, F.col("n_mid")).otherwise(F.col("n_all")).alias("n"),
        F.when(is_last_day, F.col("last_mid")).otherwise(F.col("last_all")).alias("last"),
        F.when(is_last_day, F.col("hi_mid")).otherwise(F.col("hi_all")).alias("hi"),
        F.when(is_last_day, F.col("lo_mid")).otherwise(F.col("lo_all")).alias("lo"),
    )
    agg = in_range.groupBy("symbol").agg(
        F.sum("n").alias("bars"),
        F.max_by(F.col("last.v"), F.col("last.k")).alias("last"),
        F.max("hi").alias("period_high"),
        F.min("lo").alias("period_low"),
    ).where(F.col("bars") > 0)
    return agg.select(
        "symbol", F.col("bars").cast("bigint").alias("bars"),
        F.col("last.close").alias("current_price"),
        (F.col("last.close") - F.col("last.open")).alias("last_bar_change"),
        "period_high", "period_low",
    )


def latest_bars(bars: DataFrame) -> DataFrame:
    """The last bar of every symbol's whole history, with its close and change."""
    agg = bars.groupBy("symbol").agg(
        F.max_by(F.struct("id", "ts", "close", "open"), _order()).alias("last"),
        F.count(F.lit(1)).alias("bars"),
    )
    return agg.select(
        "symbol", F.col("last.id").alias("id"), F.col("last.ts").alias("ts"),
        F.col("last.close").alias("close"),
        (F.col("last.close") - F.col("last.open")).alias("last_bar_change"), "bars")


def daily_bars(bars: DataFrame) -> DataFrame:
    """Intraday bars rolled up to one bar per (symbol, day).

    Open is the first bar's open and close the last bar's close by (ts, id);
    high and low are the extremes, volume the sum and ``bars`` the count.
    A partial aggregation: a symbol's bars are reduced where they are read.
    """
    agg = bars.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.min_by("open", _order()).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", _order()).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    return agg.select("symbol", "day", "open", "high", "low", "close", "volume", "bars")
