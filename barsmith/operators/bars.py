"""Clean bars from the per-symbol store, and the store's own checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from barsmith.functions.ids import bar_id
from barsmith.functions.numbers import is_finite
from barsmith.functions.timeparse import bar_month, parse_bar_time
from barsmith.schemas import BAR_COLUMNS, NUMBER_FIELDS


def with_store_checks(store: DataFrame) -> DataFrame:
    """Store rows with ``ts`` parsed and ``reason`` (null when the row is usable).

    A row is unusable when its timestamp text is no real ``yyyy-MM-dd HH:mm:ss``
    time (``bad_timestamp``) or one of its five numbers is not finite
    (``bad_number``). Zeros are usable.
    """
    finite = None
    for name in NUMBER_FIELDS:
        check = is_finite(name)
        finite = check if finite is None else finite & check
    ts = parse_bar_time("timestamp")
    return store.withColumn("ts", ts).withColumn(
        "reason",
        F.when(F.col("ts").isNull(), F.lit("bad_timestamp")).when(~finite, F.lit("bad_number")),
    )


def usable_bars(store: DataFrame) -> DataFrame:
    """Bars the analytics use: symbol upper-cased, zone-less ``ts``, finite numbers.

    Case variants of a symbol form one series; rows keep their own ids.
    """
    checked = with_store_checks(store)
    return checked.where(F.col("reason").isNull()).select(
        F.upper("symbol").alias("symbol"), "id", "ts", "time_zone", *NUMBER_FIELDS)


def store_validation(store: DataFrame) -> DataFrame:
    """Quarantined store rows with the reason they cannot be used."""
    return with_store_checks(store).where(F.col("reason").isNotNull()).select("table_name", "id", "reason")


def parsed_store_times(store: DataFrame) -> DataFrame:
    """Every store row with its timestamp text parsed (null when not a real time)."""
    return store.select("table_name", "id", "timestamp", parse_bar_time("timestamp").alias("ts"))


def symbol_scan(bars: DataFrame, symbol: str) -> DataFrame:
    """All bars of one symbol named in any letter case."""
    return bars.where(F.col("symbol") == F.upper(F.lit(symbol))).select(*BAR_COLUMNS)


def preview(bars: DataFrame, symbol: str, rows: int = 10) -> DataFrame:
    """The first ``rows`` bars of one symbol by (ts, id), numbered from 1.

    The limit is a distributed top-k; only the kept rows are numbered.
    """
    first = symbol_scan(bars, symbol).orderBy("ts", "id").limit(rows)
    return first.select(
        F.row_number().over(Window.orderBy("ts", "id")).cast("bigint").alias("rn"), *BAR_COLUMNS)


def time_range(bars: DataFrame, start: str, end: str, include_end_day: bool = False) -> DataFrame:
    """Bars with ``start 00:00:00 <= ts <= end 00:00:00`` (dates as ``yyyy-MM-dd``).

    With ``include_end_day`` the upper bound becomes ``ts < end + 1 day``.
    A start after the end selects nothing.
    """
    lo = F.to_date(F.lit(start)).cast("timestamp_ntz")
    end_day = F.to_date(F.lit(end))
    if include_end_day:
        cond = (F.col("ts") >= lo) & (F.col("ts") < F.date_add(end_day, 1).cast("timestamp_ntz"))
    else:
        cond = (F.col("ts") >= lo) & (F.col("ts") <= end_day.cast("timestamp_ntz"))
    return bars.where(cond)


def store_text_range(store: DataFrame, start: str, end: str, include_end_day: bool = False) -> DataFrame:
    """Store rows whose bar-time text lies in the range, as a filter the Parquet scan can use.

    Texts written ``yyyy-MM-dd HH:mm:ss`` sort like the times they name, so
    this text comparison keeps exactly the well-formed rows of the range and
    lets the scan skip row groups by their statistics. Apply ``time_range``
    afterwards on parsed bars for the exact result.
    """
    import datetime as dt

    lo = f"{start} 00:00:00"
    if include_end_day:
        hi_day = dt.date.fromisoformat(end) + dt.timedelta(days=1)
        return store.where((F.col("timestamp") >= lo) & (F.col("timestamp") < f"{hi_day.isoformat()} 00:00:00"))
    return store.where((F.col("timestamp") >= lo) & (F.col("timestamp") <= f"{end} 00:00:00"))


def bar_id_check(store: DataFrame) -> DataFrame:
    """Each stored row's id against the key made from its symbol and timestamp texts."""
    expected = bar_id("symbol", "timestamp")
    return store.select(
        "table_name", "id", expected.alias("expected_id"),
        F.coalesce(F.col("id") == expected, F.lit(False)).alias("matches"))


def case_variant_bars(store: DataFrame) -> DataFrame:
    """Instants held by at least two rows of one table, with the distinct symbol texts."""
    real = store.where(parse_bar_time("timestamp").isNotNull())
    return (real.groupBy("table_name", "timestamp")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols"))
            .where(F.col("rows") >= 2))


def store_coverage(bars: DataFrame) -> DataFrame:
    """History per (symbol, month): bars, trading days, first and last bar time."""
    return (bars.groupBy("symbol", bar_month("ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("bars"),
                 F.count_distinct(F.to_date("ts")).alias("days"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def intraday_gaps(bars: DataFrame) -> DataFrame:
    """Bars missing inside each trading day, measured against the symbol's usual interval.

    A symbol's interval is its most common positive step between consecutive
    bars of one day (ties go to the shorter step). Per (symbol, day): ``bars``
    counts the day's bars, ``missing`` sums ``step div interval - 1`` over the
    steps longer than the interval, and ``largest_gap_seconds`` is the longest
    step. Nights and weekends are never gaps, since steps never cross days;
    repeated instants (step 0) are ignored.
    """
    day = Window.partitionBy("symbol", "day").orderBy("ts", "id")
    steps = (bars.withColumn("day", F.to_date("ts"))
             .withColumn("step", F.timestamp_diff("SECOND", F.lag("ts").over(day), F.col("ts"))))
    # Reduced to one row per (symbol, day, step) before any join, so a hot
    # symbol's bars are never shuffled by symbol.
    per_step = steps.groupBy("symbol", "day", "step").agg(F.count(F.lit(1)).alias("n"))
    counts = per_step.where(F.col("step") > 0).groupBy("symbol", "step").agg(F.sum("n").alias("n"))
    interval = counts.groupBy("symbol").agg(
        F.max_by("step", F.struct(F.col("n"), -F.col("step"))).alias("interval_seconds"))
    longer = F.col("step") > F.col("interval_seconds")
    daily = per_step.join(interval, "symbol", "left").groupBy("symbol", "day", "interval_seconds").agg(
        F.sum("n").alias("bars"),
        F.sum(F.when(longer, (F.floor(F.col("step") / F.col("interval_seconds")) - 1) * F.col("n"))
              .otherwise(0)).alias("missing"),
        F.max("step").alias("largest_gap_seconds"),
    )
    return daily.select("symbol", "day", F.col("bars").cast("bigint").alias("bars"), "interval_seconds",
                        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"), "largest_gap_seconds")
