"""Dashboard jobs over the per-symbol bar store, for every symbol in one job.

All jobs read ``bar_store`` and use only usable bars: a real bar time and five
finite numbers; symbols are upper-cased so case variants form one series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barsmith.functions.money import format_money as money
from barsmith.functions.names import symbol_from_table, table_name_for, topic_for
from barsmith.operators import bars as B
from barsmith.operators import ranges as R
from barsmith.operators import summary as S
from barsmith.operators.indicators import with_indicators
from barsmith.plans import params as P
from barsmith.schemas import BAR_COLUMNS
from barsmith.sources import tables


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.usable_bars(tables.bar_store(spark, data_dir))


def _table_bars(spark: SparkSession, data_dir: str, symbol: str) -> DataFrame:
    # The table is named after the lower-cased symbol, so the filter reaches the Parquet scan.
    store = tables.bar_store(spark, data_dir)
    return B.usable_bars(store.where(F.col("table_name") == f"stock_{symbol.lower()}"))


def _bars_between(spark: SparkSession, data_dir: str, start: str, end: str,
                  include_end_day: bool = False) -> DataFrame:
    store = B.store_text_range(tables.bar_store(spark, data_dir), start, end, include_end_day)
    return B.time_range(B.usable_bars(store), start, end, include_end_day)


def symbol_scan(spark: SparkSession, data_dir: str, symbol: str = P.SCAN_SYMBOL) -> DataFrame:
    """All stored bars of one symbol named in any letter case, ids kept for ordering."""
    return B.symbol_scan(_table_bars(spark, data_dir, symbol), symbol)


def preview(spark: SparkSession, data_dir: str, symbol: str = P.PREVIEW_SYMBOL, rows: int = 10) -> DataFrame:
    """The first ten bars of one symbol by (ts, id)."""
    return B.preview(_table_bars(spark, data_dir, symbol), symbol, rows)


def list_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared symbols and symbols with store tables, upper-cased and numbered."""
    return R.list_symbols(tables.watchlist(spark, data_dir), tables.bar_store(spark, data_dir))


def symbol_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic and table name of each declared symbol, and the symbol read back from the table name."""
    wl = tables.watchlist(spark, data_dir)
    table = table_name_for("symbol")
    return wl.select("symbol", topic_for("symbol").alias("topic"), table.alias("table_name"),
                     symbol_from_table(table).alias("from_table"))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last bar time of every symbol's whole history."""
    return R.date_ranges(_bars(spark, data_dir))


def default_range(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Default date range per symbol; the week up to ``as_of`` for symbols without bars."""
    out = R.default_ranges(_bars(spark, data_dir), tables.watchlist(spark, data_dir), as_of)
    return out.select("symbol", "start_date", "end_date", "has_bars")


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's default dates as midnight bound texts."""
    return R.date_bounds(_bars(spark, data_dir))


def time_range_filter(spark: SparkSession, data_dir: str, start: str = P.FILTER_RANGE[0],
                      end: str = P.FILTER_RANGE[1]) -> DataFrame:
    """Bars of all symbols between two dates, both bounds at midnight."""
    return _bars_between(spark, data_dir, start, end).select(*BAR_COLUMNS)


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics over every symbol's default range."""
    return S.summarize_default_range(_bars(spark, data_dir))


def current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close of the last bar in each symbol's default range."""
    return dashboard_summary(spark, data_dir).select("symbol", "current_price")


def last_bar_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close minus open of the last bar in each symbol's default range."""
    return dashboard_summary(spark, data_dir).select("symbol", "last_bar_change")


def period_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest high over each symbol's default range."""
    return dashboard_summary(spark, data_dir).select("symbol", "period_high")


def period_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest low over each symbol's default range (stored zeros count)."""
    return dashboard_summary(spark, data_dir).select("symbol", "period_low")


def format_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four headline metrics as dollar texts with two decimals."""
    s = dashboard_summary(spark, data_dir)
    return s.select("symbol", money("current_price").alias("price_text"), money("last_bar_change").alias("change_text"),
                    money("period_high").alias("high_text"), money("period_low").alias("low_text"))


def summary_include_end_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline metrics over each symbol's default dates with the end day's bars included.

    With the end day counted to its end, every bar of the symbol is in range.
    """
    return S.summarize(_bars(spark, data_dir))


def range_summary(spark: SparkSession, data_dir: str, start: str = P.SUMMARY_RANGE[0],
                  end: str = P.SUMMARY_RANGE[1], include_end_day: bool = False) -> DataFrame:
    """Headline metrics over a picked date range, the end date counted at its midnight."""
    return S.summarize(_bars_between(spark, data_dir, start, end, include_end_day))


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest bar of every symbol over its whole history."""
    return S.latest_bars(_bars(spark, data_dir))


def symbol_overview(spark: SparkSession, data_dir: str, as_of=P.AS_OF) -> DataFrame:
    """One row per listed symbol: declared flag, default range and headline metrics."""
    bars = _bars(spark, data_dir)
    ranges = R.default_ranges(bars, tables.watchlist(spark, data_dir), as_of)
    summary = S.summarize_default_range(bars)
    out = ranges.join(summary, "symbol", "left")
    return out.select("symbol", "declared", "start_date", "end_date",
                      F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
                      "current_price", "last_bar_change", "period_high", "period_low")


def _default_range_indicators(bars: DataFrame, sma=(P.DASHBOARD_WINDOW,), ema=(P.DASHBOARD_WINDOW,)) -> DataFrame:
    # Windows look only backwards and the default range drops only bars at the
    # end of each series, so averages over all bars equal averages over the range.
    out = with_indicators(bars, sma, ema, sma_names=[f"sma_{n}" for n in sma],
                          ema_names=[f"ema_{s}" for s in ema], cutoff_name="_cutoff")
    return out.where(F.col("ts") <= F.col("_cutoff")).drop("_cutoff")


def bars_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars in each default range with row numbers, SMA-20 and EMA-20 of close."""
    out = _default_range_indicators(_bars(spark, data_dir))
    return out.select("symbol", "id", "rn", "ts", "time_zone", "open", "high", "low", "close", "volume",
                      "sma_20", "ema_20")


def range_indicators(spark: SparkSession, data_dir: str, start: str = P.INDICATOR_RANGE[0],
                     end: str = P.INDICATOR_RANGE[1]) -> DataFrame:
    """SMA-20 and EMA-20 over a picked range; both restart at the range's first bar."""
    bars = _bars_between(spark, data_dir, start, end)
    out = with_indicators(bars, [P.DASHBOARD_WINDOW], [P.DASHBOARD_WINDOW], sma_names=["sma_20"],
                          ema_names=["ema_20"])
    return out.select("symbol", "id", "rn", "ts", "close", "sma_20", "ema_20")


def sma_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bar simple moving average of close over every symbol's whole history."""
    out = with_indicators(_bars(spark, data_dir), [20], [], sma_names=["sma_20"], rn_name=None)
    return out.select("symbol", "id", "ts", "close", "sma_20")


def ema_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty-bar exponential moving average of close over every symbol's whole history."""
    out = with_indicators(_bars(spark, data_dir), [], [20], ema_names=["ema_20"], rn_name=None)
    return out.select("symbol", "id", "ts", "close", "ema_20")


def sma_window(spark: SparkSession, data_dir: str, n: int = P.SMA_LENGTH) -> DataFrame:
    """Simple moving average of close with a chosen window length."""
    out = with_indicators(_bars(spark, data_dir), [n], [], sma_names=["sma"], rn_name=None)
    return out.select("symbol", "id", "ts", "sma")


def ema_span(spark: SparkSession, data_dir: str, span: float = P.EMA_SPAN) -> DataFrame:
    """Exponential moving average of close with a chosen span."""
    out = with_indicators(_bars(spark, data_dir), [], [span], ema_names=["ema"], rn_name=None)
    return out.select("symbol", "id", "ts", "ema")


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's bars numbered in (ts, id) order."""
    return with_indicators(_bars(spark, data_dir)).select("symbol", "id", "ts", "rn")


def _in_default_range(bars: DataFrame) -> DataFrame:
    # Per-symbol cutoff from a partial aggregation, one row per symbol.
    from barsmith.functions.timeparse import midnight

    cutoff = bars.groupBy("symbol").agg(midnight(F.max("ts")).alias("_cutoff"))
    return bars.join(cutoff, "symbol").where(F.col("ts") <= F.col("_cutoff")).drop("_cutoff")


def close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close at each bar in each symbol's default range (price line chart)."""
    return _in_default_range(_bars(spark, data_dir)).select("symbol", "id", "ts", "close")


def candlestick_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low and close of each bar in each default range (candlestick chart)."""
    return _in_default_range(_bars(spark, data_dir)).select("symbol", "id", "ts", "open", "high", "low", "close")


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume of each bar in each default range, not summed (volume chart)."""
    return _in_default_range(_bars(spark, data_dir)).select("symbol", "id", "ts", "volume")


def moving_average_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close, SMA-20 and EMA-20 as three named series per bar (moving-average chart)."""
    out = _default_range_indicators(_bars(spark, data_dir))
    return out.unpivot(["symbol", "id", "ts"], ["close", "sma_20", "ema_20"], "variable", "value")


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's stored intraday bars rolled up to daily open, high, low, close and volume."""
    return S.daily_bars(_bars(spark, data_dir))
