"""Views over the bars of all symbols together: breadth, movers, correlations, average crossings, one UTC timeline, damaged months."""

from __future__ import annotations

import zoneinfo

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from barsmith.operators.indicators import with_indicators
from barsmith.operators.joins import declared_symbols
from barsmith.operators.summary import daily_bars


def market_breadth(bars: DataFrame) -> DataFrame:
    """Per day with bars, how many symbols closed above, below or at their previous daily close, and the volume.

    ``first_day`` counts symbols without an earlier day. Bars are reduced to one row per
    symbol and day before any ordering, so the calendar bounds what a symbol's window holds.
    """
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    moved = daily_bars(bars).withColumn("before", before)

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    close, earlier = F.col("close"), F.col("before")
    return moved.groupBy(F.col("day").alias("trade_date")).agg(
        F.count("*").alias("symbols"), count(close > earlier).alias("advancing"), count(close < earlier).alias("declining"),
        count(close == earlier).alias("unchanged"), count(earlier.isNull()).alias("first_day"), F.sum("volume").alias("volume"))


def average_crossings(bars: DataFrame, length: int = 20) -> DataFrame:
    """Bars whose close is on the other side of the moving average than the bar before.

    Close and average are compared after rounding to six decimals; a bar that equals its average
    stays on the side before it. Sides are compared within months, and a small table of each
    month's last side links the months, so no symbol's bars meet in one task.
    """
    with_average = with_indicators(bars, sma_lengths=[length], sma_names=["average"])
    close, average = F.round("close", 6), F.round("average", 6)
    sides = (with_average.withColumn("side", F.when(close > average, 1).when(close < average, -1))
             .where(F.col("side").isNotNull()))
    months = sides.groupBy("symbol", "month").agg(F.max_by("side", F.struct("ts", "id")).alias("last_side"))
    months = months.select("symbol", "month", F.lag("last_side").over(
        Window.partitionBy("symbol").orderBy("month")).alias("entering"))
    before = F.lag("side").over(Window.partitionBy("symbol", "month").orderBy("ts", "id"))
    compared = sides.withColumn("before", before).join(months, ["symbol", "month"])
    return compared.where(F.col("side") != F.coalesce("before", "entering")).select(
        "symbol", "id", "ts", F.when(F.col("side") == 1, "up").otherwise("down").alias("direction"), "close",
        F.col("average").alias(f"sma_{length}"))


def known_zones(bars: DataFrame) -> DataFrame:
    """Names of the time-zone database by their lower-case form; about 600 rows, whatever the input."""
    names = sorted(zoneinfo.available_timezones() - {"localtime", "Factory"})
    return F.broadcast(bars.sparkSession.createDataFrame([(name.lower(), name) for name in names], "zone_key string, zone string"))


def market_hours_utc(bars: DataFrame) -> DataFrame:
    """Per UTC hour with bars, the symbols traded, their mean return and the total volume.

    Bar times are read as local times of the bar's zone, daylight saving included; of a time that
    occurs twice the first counts, and a skipped one moves on by the skipped span. Bars
    without a known zone are left out. A return is the last close over the first open, minus 1.
    """
    zoned = bars.join(known_zones(bars), F.lower("time_zone") == F.col("zone_key"))
    utc = F.convert_timezone(F.col("zone"), F.lit("UTC"), F.col("ts"))
    order = F.struct("utc", "id")
    traded = (zoned.select("symbol", "id", "open", "close", "volume", utc.alias("utc"))
              .groupBy("symbol", F.date_format("utc", "yyyy-MM-dd HH:00:00").cast("timestamp_ntz").alias("hour_utc"))
              .agg(F.min_by("open", order).alias("first"), F.max_by("close", order).alias("last"), F.sum("volume").alias("volume")))
    change = F.when(F.col("first") != 0, F.col("last") / F.col("first") - 1)
    return traded.groupBy("hour_utc").agg(F.count("*").alias("symbols"), F.avg(change).alias("mean_return"),
                                          F.sum("volume").alias("volume"))


def refetch_plan(bars: DataFrame, watchlist: DataFrame, months: tuple[str, str] | None = None) -> DataFrame:
    """Declared symbols and months without bars or with damaged ones, from the first to the last of ``months`` (default: of the store).

    A bar is damaged if one of its prices is 0, or if its high or low contradicts the others.
    """
    held = bar_health(bars)
    first, last = months or bars.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return held
    each = F.sequence(F.to_date(F.lit(f"{first}-01")), F.to_date(F.lit(f"{last}-01")), F.expr("interval 1 month"))
    texts = F.transform(each, lambda m: F.date_format(m, "yyyy-MM"))
    wanted = declared_symbols(watchlist).select(F.col("declared_symbol").alias("symbol"), F.explode(texts).alias("month"))
    return (wanted.join(held, ["symbol", "month"], "left").na.fill(0, ["bars", "zero_price", "contradictory"])
            .where("bars = 0 or zero_price > 0 or contradictory > 0"))


def daily_movers(bars: DataFrame, listed: int = 10) -> DataFrame:
    """Per day the symbols that gained and that lost most from their first open to their last close.

    Bars without an open or close (0) don't count. Each task ranks its own symbols first, so a day's
    symbols are never gathered whole.
    """
    daily = daily_bars(bars.where("open > 0 and close > 0")).withColumn("change", F.col("close") / F.col("open") - 1)
    moved = daily.where("change <> 0").withColumn("direction", F.when(F.col("change") > 0, "up").otherwise("down"))
    order = Window.partitionBy("day", "direction").orderBy(F.desc(F.abs("change")), "symbol")
    return (moved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
            .select(F.col("day").alias("trade_date"), "direction", F.col("rank").cast("bigint").alias("rank"), "symbol", "open", "close",
                    "change", "volume"))


def crossing_backtest(bars: DataFrame, length: int = 20) -> DataFrame:
    """What buying at every upward crossing of the moving average and selling at the next downward one would have earned.

    Bars without a close (0) don't count. A position that is open at the end is sold at the last close. Symbols with fewer than
    ``length`` bars have no average and no row. Only crossings are ordered per symbol, a small part of its bars.
    """
    priced = bars.where("close > 0")
    order = Window.partitionBy("symbol").orderBy("ts", "id")
    first = (priced.select("symbol", "ts", "id", "close").withColumn("number", F.row_number().over(order)).where(F.col("number") == length)
             .select("symbol", F.col("close").alias("first_close")))
    last = priced.groupBy("symbol").agg(F.max_by("close", F.struct("ts", "id")).alias("last_close"))
    held = first.join(last, "symbol")
    sold = average_crossings(priced, length).withColumn("sold", F.lead("close").over(order)).where("direction = 'up'")
    gain = F.coalesce("sold", "last_close") / F.col("close")
    traded = sold.join(last, "symbol").groupBy("symbol").agg(
        F.count("*").alias("trades"), F.count(F.when(F.coalesce("sold", "last_close") > F.col("close"), 1)).alias("wins"),
        (F.product(gain) - 1).alias("strategy_return"))
    return held.join(traded, "symbol", "left").select(
        "symbol", F.coalesce("trades", F.lit(0)).alias("trades"), F.coalesce("wins", F.lit(0)).alias("wins"),
        F.coalesce("strategy_return", F.lit(0.0)).alias("strategy_return"),
        (F.col("last_close") / F.col("first_close") - 1).alias("hold_return"))


def daily_returns(bars: DataFrame) -> DataFrame:
    """``symbol``, ``day`` (numbered over the days on which anything traded) and ``change`` against the day just before."""
    daily = daily_bars(bars.where("close > 0")).select("symbol", "day", "close")
    # One row per calendar day.
    days = daily.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    order = Window.partitionBy("symbol").orderBy("number")
    before = F.when(F.lag("number").over(order) == F.col("number") - 1, F.lag("close").over(order))
    return (daily.join(days, "day").withColumn("before", before).where(F.col("before").isNotNull())
            .select("symbol", F.col("number").alias("day"), (F.col("close") / F.col("before") - 1).alias("change")))


def _correlate(block: pa.Table) -> pa.Table:
    """Correlations of the symbols of one tile with those of another, each over the days that both have."""
    block = block.sort_by("symbol")
    symbols, tiles = block["symbol"].to_pylist(), block["tile"].to_numpy()
    series = block["series"].to_pylist()
    days = {day: at for at, day in enumerate(sorted({x["day"] for own in series for x in own}))}
    values = np.full((len(symbols), len(days)), np.nan)
    for line, own in zip(values, series, strict=True):
        line[[days[x["day"]] for x in own]] = [x["change"] for x in own]
    present, found = ~np.isnan(values), []
    across = len(set(tiles.tolist())) > 1
    for i, symbol in enumerate(symbols):
        others = np.arange(i + 1, len(symbols))
        others = others[tiles[others] != tiles[i]] if across else others
        common = present[others] & present[i]
        enough = common.sum(1) >= 2
        others, common = others[enough], common[enough]
        n = common.sum(1)
        own, rest = np.where(common, values[i], 0.0), np.where(common, values[others], 0.0)
        flat = [np.where(common, x, np.inf).min(1, initial=np.inf) == np.where(common, x, -np.inf).max(1, initial=-np.inf)
                for x in (values[i], values[others])]
        own, rest = [np.where(common, x - (x.sum(1) / n)[:, None], 0.0) for x in (own, rest)]
        with np.errstate(invalid="ignore", divide="ignore"):
            r = (own * rest).sum(1) / np.sqrt((own ** 2).sum(1) * (rest ** 2).sum(1))
        found += [(symbol, symbols[j], int(k), None if same else float(x))
                  for j, k, x, same in zip(others.tolist(), n.tolist(), r, flat[0] | flat[1], strict=True)]
    columns = list(zip(*found, strict=True)) or [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.float64()), strict=True)],
                    ["symbol_a", "symbol_b", "days", "correlation"])


def symbol_correlation(bars: DataFrame, watchlist: DataFrame, tile_symbols: int = 256) -> DataFrame:
    """Pearson correlation of the daily returns of every pair of declared symbols over their common days.

    Symbols are dealt into tiles, and a task compares two tiles, so none holds all symbols. A symbol's
    series has one entry per trading day. The correlation is null if either symbol's returns are all equal.
    """
    declared = bars.join(declared_symbols(watchlist), F.col("symbol") == F.col("declared_symbol"), "left_semi")
    series = daily_returns(declared).groupBy("symbol").agg(F.collect_list(F.struct("day", "change")).alias("series"))
    tiles = F.lit(-(-declared_symbols(watchlist).count() // tile_symbols) or 1)
    placed = series.withColumn("tile", F.pmod(F.hash("symbol"), tiles)).withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    met = placed.groupBy(F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    return met.applyInArrow(_correlate, "symbol_a string, symbol_b string, days bigint, correlation double")


def bar_health(bars: DataFrame) -> DataFrame:
    """Per (symbol, month) its bars, those with a price of 0, and others whose high or low contradicts their prices."""
    prices = [F.col(name) for name in ("open", "high", "low", "close")]
    zero = F.array_contains(F.array(*prices), 0.0)
    wrong = (F.col("high") < F.greatest("open", "low", "close")) | (F.col("low") > F.least("open", "close"))
    return bars.groupBy("symbol", "month").agg(
        F.count("*").alias("bars"), F.count(F.when(zero, 1)).alias("zero_price"),
        F.count(F.when(~zero & wrong, 1)).alias("contradictory"))
