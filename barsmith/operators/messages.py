"""Topic-log messages: decode wire records, convert numbers, quarantine, keep the latest version.

Every step is a column expression or a partial aggregation, so the same code
serves a batch over the landed log and each micro-batch of the ingest stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from barsmith.functions.jsontext import json_object
from barsmith.functions.names import symbol_from_topic
from barsmith.functions.numbers import with_coerced_numbers
from barsmith.functions.timeparse import bar_month, parse_bar_time
from barsmith.operators.joins import declared_symbols, declared_topics
from barsmith.schemas import NUMBER_FIELDS, STORED_BAR_COLUMNS, VERSION_COLUMNS, WIRE_FIELDS, WIRE_SCHEMA

# Reject reasons, in the order they are tested; the first that applies is reported.
REJECT_REASONS = ["bad_json", "missing_key", "bad_timestamp", "bad_number", "unknown_symbol"]


def subscribe(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Messages on the topics of declared symbols (``<symbol>_topic``, exact text).

    The declared list is joined without a hint: the planner broadcasts it only
    when its measured size is under the broadcast threshold.
    """
    return messages.join(declared_topics(watchlist), "topic", "left_semi")


def decode(messages: DataFrame) -> DataFrame:
    """Add ``value_text``, ``is_json`` and the nine wire fields as text.

    A value that is null, empty or not one UTF-8 JSON object gives ``is_json`` false
    and null fields. Absent members and JSON nulls are null; strings are kept
    exactly; JSON numbers keep their literal. Other members are ignored.
    """
    text = F.col("value").cast("string")
    record = F.when(F.is_valid_utf8(text), json_object(text, WIRE_SCHEMA.simpleString()))
    out = with_broker_time(messages).withColumn("value_text", text).withColumn("_rec", record)
    out = out.withColumn("is_json", F.col("_rec").isNotNull())
    return out.select("*", *[F.col("_rec")[f].alias(f) for f in WIRE_FIELDS]).drop("_rec")


def coerce(decoded: DataFrame) -> DataFrame:
    """Replace the five number texts with doubles (empty or null -> 0.0, bad -> null)."""
    out = with_coerced_numbers(decoded, NUMBER_FIELDS)
    bad = None
    for name in NUMBER_FIELDS:
        check = F.col(name).isNull()
        bad = check if bad is None else bad | check
    return out.withColumn("bad_number", bad)


def classify(messages: DataFrame, declared: DataFrame) -> DataFrame:
    """Decoded, converted messages with ``ts`` and ``reason`` (null when accepted).

    ``declared`` holds column ``declared_symbol`` (upper-cased watchlist
    symbols). A record symbol is compared upper-cased but untrimmed.
    """
    rows = coerce(decode(messages)).withColumn("ts", parse_bar_time("timestamp"))
    rows = rows.join(declared, F.upper(F.col("symbol")) == F.col("declared_symbol"), "left")
    reason = (
        F.when(~F.col("is_json"), F.lit("bad_json"))
        .when(F.col("id").isNull() | F.col("symbol").isNull(), F.lit("missing_key"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
        .when(F.col("bad_number"), F.lit("bad_number"))
        .when(F.col("declared_symbol").isNull(), F.lit("unknown_symbol"))
    )
    return rows.withColumn("reason", reason).drop("declared_symbol")


def to_keep(classified: DataFrame) -> DataFrame:
    """The columns that the store, the quarantine and the audit need. Only rejected messages keep their text."""
    text = F.when(F.col("reason").isNotNull(), F.col("value_text")).alias("value_text")
    return classified.select("topic", "partition", "offset", "timestamp_msg", "reason", text, "id", "symbol", "ts", "time_zone",
                             *NUMBER_FIELDS)


def quarantined(classified: DataFrame) -> DataFrame:
    """Rejected messages with their reason and value text."""
    return classified.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "value_text")


def accepted_bars(classified: DataFrame) -> DataFrame:
    """Accepted messages as stored bars with their version (append time, partition, offset)."""
    return classified.where(F.col("reason").isNull()).select(
        F.upper("symbol").alias("symbol"), "id", "ts", "time_zone", *NUMBER_FIELDS,
        bar_month("ts").alias("month"),
        F.col("timestamp_msg").alias("v_time"), F.col("partition").alias("v_partition"),
        F.col("offset").alias("v_offset"),
    )


def with_broker_time(messages: DataFrame) -> DataFrame:
    # The broker's append time shares its name with the wire field; keep both.
    if "timestamp_msg" in messages.columns:
        return messages
    return messages.withColumnRenamed("timestamp", "timestamp_msg")


def prepare(messages: DataFrame, watchlist: DataFrame, *, subscribed: bool = True) -> DataFrame:
    """Subscribe (optionally) and classify raw topic-log rows."""
    rows = subscribe(messages, watchlist) if subscribed else messages
    return classify(with_broker_time(rows), declared_symbols(watchlist))


def latest_versions(bars: DataFrame, priority: str | None = None, within: Sequence[str] = ("symbol", "id")) -> DataFrame:
    """One row per (symbol, id): the version with the greatest (priority, v_time, v_partition, v_offset).

    A partial aggregation: no bar's copies are gathered before being reduced,
    and the result does not depend on arrival order, so replays and
    re-deliveries change nothing. Versions that tie in full are settled by their values.
    ``within`` names other columns that tell bars apart.
    """
    order_cols = ([priority] if priority else []) + VERSION_COLUMNS
    value_cols = [c for c in bars.columns if c not in within]
    rest = [c for c in value_cols if c not in order_cols]
    agg = bars.groupBy(*within).agg(F.max(F.struct(*order_cols, *rest)).alias("_v"))
    return agg.select("symbol", "id", *[F.col(c) if c in within else F.col("_v")[c].alias(c)
                                        for c in bars.columns if c not in ("symbol", "id")])


def ingest_batch(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Stored bars from a batch of raw messages: subscribe, classify, keep the latest version."""
    return latest_versions(accepted_bars(prepare(messages, watchlist)))


def stored_view(store: DataFrame) -> DataFrame:
    """Store rows without their version columns."""
    return store.select(*STORED_BAR_COLUMNS)


def reject_summary(classified: DataFrame) -> DataFrame:
    """Messages per topic and reason, accepted ones under ``accepted``."""
    return (classified.withColumn("reason", F.coalesce("reason", F.lit("accepted")))
            .groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages")))


def records(messages: DataFrame) -> DataFrame:
    """Decoded records of messages whose value is a JSON object with a non-null symbol."""
    return decode(messages).where(F.col("is_json") & F.col("symbol").isNotNull())


def topic_symbol_mismatch(messages: DataFrame) -> DataFrame:
    """Record symbols that differ (exact text) from the symbol their topic was named after."""
    recs = records(messages).where(F.col("symbol") != symbol_from_topic("topic"))
    return (recs.groupBy("topic", F.col("symbol").alias("record_symbol"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("ids")))


def unknown_symbol_report(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Upper-cased record symbols that are not declared, over all topics."""
    recs = records(messages).withColumn("symbol", F.upper("symbol"))
    unknown = recs.join(declared_symbols(watchlist),
                        F.col("symbol") == F.col("declared_symbol"), "left_anti")
    return unknown.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("topic").alias("topics"))


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Replayed and missing messages per topic partition (offsets are dense)."""
    agg = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_append"), F.max("timestamp").alias("last_append"),
    )
    return agg.select(
        "topic", "partition", "rows", "distinct_offsets",
        (F.col("rows") - F.col("distinct_offsets")).alias("replayed"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        "first_append", "last_append",
    )


def bar_revisions(classified: DataFrame) -> DataFrame:
    """Bars sent with more than one accepted version, with first and last close.

    Replayed copies (same topic, partition and offset) count once.
    """
    acc = (classified.where(F.col("reason").isNull())
           .dropDuplicates(["topic", "partition", "offset"])
           .withColumn("symbol", F.upper("symbol")))
    version = F.struct("ts", "time_zone", *NUMBER_FIELDS)
    order = F.struct("timestamp_msg", "partition", "offset")
    agg = acc.groupBy("symbol", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
        F.min_by("close", order).alias("first_close"),
        F.max_by("close", order).alias("last_close"),
    )
    return agg.where(F.col("versions") >= 2)
