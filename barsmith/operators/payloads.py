"""Landed feed documents: validate, flatten the time series, format and encode bars.

A document is ``{"Meta Data": {...}, "Time Series (<interval>)": {"<bar time>":
{"1. open": .., "2. high": .., "3. low": .., "4. close": .., "5. volume": ..}}}``.
Each level is parsed as a ``map<string,string>`` so that one malformed entry
never hides the others, and absent keys stay distinguishable from JSON nulls.
Each document is one row, so work spreads over documents, and a document's
entries are exploded in the task that parsed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from barsmith.functions.ids import bar_id
from barsmith.functions.jsontext import json_object
from barsmith.functions.names import topic_for
from barsmith.schemas import WIRE_FIELDS

META_KEY = "Meta Data"
SYMBOL_KEY = "2. Symbol"
ZONE_KEY = "6. Time Zone"
# Entry keys of the five values, in wire-field order.
VALUE_KEYS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close", "volume": "5. volume"}

_TEXT_MAP = "map<string,string>"


def _members(text: F.Column) -> F.Column:
    """Members of a JSON object as a text map; null when the text is not a JSON object."""
    return F.from_json(text, _TEXT_MAP)


def series_key(interval: F.Column) -> F.Column:
    """Member name of the series for an interval: ``Time Series (<interval>)``."""
    return F.concat(F.lit("Time Series ("), interval, F.lit(")"))


def _parsed(payloads: DataFrame) -> DataFrame:
    # Each level is parsed once into its own column: the body, then the series
    # and metadata members of it.
    top = payloads.withColumn("_top", json_object(F.col("body"), _TEXT_MAP))
    levels = top.withColumn(
        "_series", _members(F.try_element_at(F.col("_top"), series_key(F.col("bar_interval"))))
    ).withColumn("_meta", _members(F.try_element_at(F.col("_top"), F.lit(META_KEY))))
    status = (F.when(F.col("_top").isNull(), F.lit("bad_json"))
              .when(F.col("_series").isNull(), F.lit("missing_series"))
              .when(F.col("_meta").isNull(), F.lit("missing_meta"))
              .otherwise(F.lit("ok")))
    return levels.withColumn("status", status).drop("_top")


def validate(payloads: DataFrame) -> DataFrame:
    """Add ``status``, the first that applies.

    ``bad_json``: body null, empty or not a JSON object; ``missing_series``: no
    series object for the requested interval; ``missing_meta``: no metadata
    object; else ``ok``. An empty series is ok.
    """
    return _parsed(payloads).drop("_series", "_meta")


def _with_meta(parsed: DataFrame) -> DataFrame:
    meta = F.col("_meta")
    return parsed.withColumn("meta_symbol", meta.getItem(SYMBOL_KEY)).withColumn(
        "meta_time_zone", meta.getItem(ZONE_KEY)).withColumn(
        "meta_complete", F.map_contains_key(meta, SYMBOL_KEY) & F.map_contains_key(meta, ZONE_KEY))


def usable(payloads: DataFrame) -> DataFrame:
    """Ok documents with ``series`` (bar time -> entry text) and the metadata fields."""
    ok = _with_meta(_parsed(payloads)).where(F.col("status") == "ok")
    return ok.select(*payloads.columns, F.col("_series").alias("series"), "meta_symbol", "meta_time_zone",
                     "meta_complete")


def _has_value_keys(values: F.Column) -> F.Column:
    ok = values.isNotNull()
    for key in VALUE_KEYS.values():
        ok = ok & F.coalesce(F.map_contains_key(values, key), F.lit(False))
    return ok


def entries(payloads: DataFrame) -> DataFrame:
    """One row per series member of every ok document, with ``is_object`` and ``kept``.

    An entry is kept when it is an object with all five value keys (a null
    value still counts) and the metadata has both symbol and zone keys.
    Documents that are not ok explode to no rows.
    """
    docs = _with_meta(_parsed(payloads))
    series = F.when(F.col("status") == "ok", F.col("_series"))
    exploded = docs.select(*payloads.columns, "meta_symbol", "meta_time_zone", "meta_complete",
                           F.explode(series).alias("bar_time", "entry"))
    exploded = exploded.withColumn("_values", _members(F.col("entry")))
    return (exploded.withColumn("is_object", F.col("_values").isNotNull())
            .withColumn("kept", _has_value_keys(F.col("_values")) & F.col("meta_complete")))


def flatten(payloads: DataFrame) -> DataFrame:
    """One row per (document, series member) with the metadata attached."""
    return entries(payloads).select(
        "request_symbol", "month", "fetched_at", "bar_time", "is_object", "meta_symbol", "meta_time_zone")


def entry_counts(payloads: DataFrame) -> DataFrame:
    """Per ok document: series members, members kept and members skipped."""
    docs = usable(payloads)
    kept_raw = F.size(F.filter(F.map_values("series"), lambda e: _has_value_keys(_members(e))))
    kept = F.when(F.col("meta_complete"), kept_raw).otherwise(F.lit(0)).cast("bigint")
    counted = docs.select(*payloads.columns, F.size("series").cast("bigint").alias("entries"), kept.alias("kept"))
    return counted.withColumn("skipped", F.col("entries") - F.col("kept"))


def record_counts(payloads: DataFrame) -> DataFrame:
    """Per ok document: members of its series, counted before any is skipped."""
    return usable(payloads).select(
        "request_symbol", "month", "fetched_at", "bar_interval", F.size("series").cast("bigint").alias("records"))


def format_bars(payloads: DataFrame, keep: tuple[str, ...] = ("request_symbol", "month", "fetched_at")) -> DataFrame:
    """Kept entries as nine-field wire records with the deterministic bar id.

    Values pass unchanged (null stays null, no trimming); the record carries
    the metadata symbol, never the requested one.
    """
    kept = entries(payloads).where(F.col("kept"))
    fields = {
        "id": bar_id("meta_symbol", "bar_time"),
        "timestamp": F.col("bar_time"),
        **{name: F.col("_values").getItem(key) for name, key in VALUE_KEYS.items()},
        "symbol": F.col("meta_symbol"),
        "time_zone": F.col("meta_time_zone"),
    }
    return kept.select(*keep, *[fields[f].alias(f) for f in WIRE_FIELDS])


def in_landing_order(payloads: DataFrame) -> DataFrame:
    """Add ``tie``, which orders documents landed at one instant by body text.

    Only documents of one metadata symbol can deliver the same bar, so only those are
    ranked together; the symbol is read with a path lookup, not a full parse.
    """
    meta_symbol = F.get_json_object("body", f"$['{META_KEY}']['{SYMBOL_KEY}']")
    return payloads.withColumn("tie", F.dense_rank().over(Window.partitionBy("fetched_at", meta_symbol).orderBy("body")))


def published_records(payloads: DataFrame) -> DataFrame:
    """Encoded bars of all usable documents with their place in the order of landing."""
    bars = format_bars(in_landing_order(payloads), keep=("request_symbol", "fetched_at", "tie"))
    return encode(bars.withColumnRenamed("fetched_at", "published_at"), keep=("published_at", "tie"))


def encode(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wire records as UTF-8 JSON text addressed to the requested symbol's topic, with the columns of ``keep``.

    Every one of the nine members is written, nulls included.
    """
    value = F.to_json(F.struct(*WIRE_FIELDS), {"ignoreNullFields": "false"})
    return records.select(topic_for("request_symbol").alias("topic"), F.col("id").alias("key_text"),
                          value.alias("value"), *keep)


def symbol_mismatch(payloads: DataFrame) -> DataFrame:
    """Ok documents whose requested symbol differs (exact text) from the metadata symbol."""
    docs = usable(payloads).where(
        F.col("meta_symbol").isNotNull() & (F.col("meta_symbol") != F.col("request_symbol")))
    return docs.groupBy("request_symbol", "meta_symbol").agg(F.count(F.lit(1)).alias("payloads"))


def refetch_diff(payloads: DataFrame) -> DataFrame:
    """Bars that repeated fetches delivered with different value texts."""
    kept = entries(payloads).where(F.col("kept"))
    tup = F.struct(*[F.col("_values").getItem(k).alias(n) for n, k in VALUE_KEYS.items()])
    agg = kept.groupBy(F.upper("meta_symbol").alias("symbol"), "bar_time").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_distinct(tup).alias("versions"))
    return agg.where(F.col("versions") >= 2)
