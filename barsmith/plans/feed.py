"""Jobs over landed feed documents: the scheduled fetch-and-publish job and the store backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barsmith.functions.ids import bar_id
from barsmith.functions.numbers import with_coerced_numbers
from barsmith.functions.timeparse import bar_month, parse_bar_time
from barsmith.operators import payloads as PL
from barsmith.operators.joins import declared_symbols
from barsmith.operators.store import stored_bars, upsert
from barsmith.plans import params as P
from barsmith.schemas import NUMBER_FIELDS, STORED_BAR_COLUMNS, WIRE_FIELDS, WIRE_SCHEMA
from barsmith.session import apply_runtime_conf, new_run_folder
from barsmith.sources import tables
from barsmith.sources.quote_service import replay_documents
from barsmith.sources.topics import publish_to_folders, read_topic_log


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_runtime_conf(spark)
    return tables.feed_payloads(spark, data_dir)


def months_between(first: str, last: str) -> F.Column:
    """Array of ``yyyy-MM`` texts from ``first`` to ``last`` inclusive."""
    seq = F.sequence(F.to_date(F.lit(first + "-01")), F.to_date(F.lit(last + "-01")), F.expr("interval 1 month"))
    return F.transform(seq, lambda d: F.date_format(d, "yyyy-MM"))


def request_grid(spark: SparkSession, data_dir: str, months: tuple[str, str] = P.FETCH_MONTHS,
                 bar_interval: str = P.BAR_INTERVAL) -> DataFrame:
    """Every declared symbol (as declared) with every month of the fetch window."""
    return fetch_requests(tables.watchlist(spark, data_dir), months, bar_interval)


def fetch_requests(watchlist: DataFrame, months: tuple[str, str], bar_interval: str) -> DataFrame:
    """One request per declared symbol and month."""
    return watchlist.select("symbol", F.explode(months_between(*months)).alias("month"),
                            F.lit(bar_interval).alias("bar_interval"))


def payload_source(spark: SparkSession, data_dir: str, fetcher=None,
                   months: tuple[str, str] | None = None) -> DataFrame:
    """One document per (declared symbol, month, interval) request.

    With a ``fetcher`` (see ``quote_service.http_fetcher``) the requests of
    the fetch window are sent to the quote service from the executors.
    Without one, requests for every month present in the landed archive are
    served from that archive, the latest landing per request.
    """
    wl = tables.watchlist(spark, data_dir)
    if fetcher is not None:
        from barsmith.sources.quote_service import fetch_documents

        return fetch_documents(request_grid(spark, data_dir, months or P.FETCH_MONTHS), fetcher)
    # The replay's aggregation shuffles the archive itself, so it is not spread first.
    archive = tables.feed_payloads(spark, data_dir)
    # Months are bounded by the calendar, so their list is small.
    landed = sorted(r[0] for r in archive.select("month").where(F.col("month").rlike(r"^\d{4}-\d{2}$"))
                    .distinct().collect())
    month_list = F.array(*[F.lit(m) for m in landed]) if landed else F.array().cast("array<string>")
    requests = wl.select("symbol", F.explode(month_list).alias("month"), F.lit(P.BAR_INTERVAL).alias("bar_interval"))
    return replay_documents(requests, archive)


def validate_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed document classified: ok, bad_json, missing_series or missing_meta."""
    return PL.validate(_payloads(spark, data_dir)).select("request_symbol", "month", "fetched_at", "bar_interval",
                                                           "status")


def flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series member of every usable document, with its metadata."""
    return PL.flatten(_payloads(spark, data_dir))


def skip_bad_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable document: series entries kept as bars and entries skipped."""
    return PL.entry_counts(_payloads(spark, data_dir)).select(
        "request_symbol", "month", "fetched_at", "entries", "kept", "skipped")


def payload_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of how many series entries each usable document carried."""
    return PL.record_counts(_payloads(spark, data_dir))


def format_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept entries as nine-field wire records with deterministic bar ids."""
    return PL.format_bars(_payloads(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted bars serialised as JSON wire records addressed to the requested symbol's topic."""
    return PL.encode(PL.format_bars(_payloads(spark, data_dir))).select("topic", "value")


def payload_symbol_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable documents whose requested symbol differs from their metadata symbol."""
    return PL.symbol_mismatch(_payloads(spark, data_dir))


def payload_refetch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars that repeated fetches delivered with different values."""
    return PL.refetch_diff(_payloads(spark, data_dir))


def publish_payloads(spark: SparkSession, payloads: DataFrame, topic_folder: str) -> DataFrame:
    """Validate, flatten, skip bad entries, format and publish every bar to its topic folder.

    Returns the per-document record-count audit. Bad documents are flagged by
    validation and skipped while the others are published.
    """
    apply_runtime_conf(spark)
    publish_to_folders(PL.published_records(payloads), topic_folder)
    return PL.record_counts(payloads)


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_folder(spark, "publish")
    audit = publish_payloads(spark, _payloads(spark, data_dir), run + "/topics")
    audit.write.mode("errorifexists").parquet(run + "/audit")
    return read_topic_log(spark, run + "/topics")


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every formatted bar to its topic and report what each topic received."""
    back = _published(spark, data_dir)
    return back.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"),
                                     F.count_distinct("key").alias("distinct_ids"))


def publish_payload_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled fetch job over landed documents, read back from the topics."""
    back = _published(spark, data_dir)
    rec = F.from_json(F.col("value").cast("string"), WIRE_SCHEMA)
    return back.select("topic", F.col("key").cast("string").alias("key_text"), rec.alias("r")).select(
        "topic", "key_text", *[F.col("r")[f].alias(f) for f in WIRE_FIELDS])


def checked_entries(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every series entry of every ok document as a candidate bar with ``reason`` (null when accepted).

    Reasons, first that applies: ``not_object`` (the entry is no JSON object),
    ``missing_key`` (a value key or a metadata key is absent),
    ``bad_timestamp`` (the bar time is no real ``yyyy-MM-dd HH:mm:ss``),
    ``bad_number`` (a number text is not a finite number; empty or null is 0.0),
    ``unknown_symbol`` (the upper-cased metadata symbol is not declared).
    Documents are ranked once, so bodies never travel with their entries.
    """
    entries = PL.entries(PL.in_landing_order(payloads))
    values = {name: F.col("_values").getItem(key) for name, key in PL.VALUE_KEYS.items()}
    recs = entries.select(
        "request_symbol", "month", "fetched_at", "tie", "bar_time", "is_object", "kept",
        F.upper("meta_symbol").alias("symbol"), bar_id("meta_symbol", "bar_time").alias("id"),
        parse_bar_time("bar_time").alias("ts"), F.col("meta_time_zone").alias("time_zone"),
        *[v.alias(n) for n, v in values.items()])
    recs = with_coerced_numbers(recs, NUMBER_FIELDS)
    recs = recs.join(declared_symbols(watchlist), F.col("symbol") == F.col("declared_symbol"), "left")
    bad_number = F.lit(False)
    for n in NUMBER_FIELDS:
        bad_number = bad_number | F.col(n).isNull()
    reason = (F.when(~F.col("is_object"), F.lit("not_object"))
              .when(~F.col("kept"), F.lit("missing_key"))
              .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
              .when(bad_number, F.lit("bad_number"))
              .when(F.col("declared_symbol").isNull(), F.lit("unknown_symbol")))
    return recs.withColumn("reason", reason).withColumn("month_of_bar", bar_month("ts"))


def payload_bars_from(checked: DataFrame) -> DataFrame:
    """Accepted entries reduced to one bar per (symbol, id): latest landing, then larger body, wins."""
    bars = checked.where(F.col("reason").isNull()).withColumn("month", F.col("month_of_bar"))
    value_cols = ["ts", "time_zone", *NUMBER_FIELDS, "month"]
    agg = bars.groupBy("symbol", "id").agg(
        F.max_by(F.struct(*value_cols), F.struct("fetched_at", "tie")).alias("v"))
    return agg.select("symbol", "id", *[F.col("v")[c].alias(c) for c in value_cols])


def payload_bars(payloads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Stored bars straight from landed documents (no topic), latest landing winning.

    Entries become bars with the metadata symbol upper-cased and empty numbers
    as 0.0; rejected entries (see ``checked_entries``) are left out. Per
    (symbol, id) the latest ``fetched_at`` wins, ties going to the larger body
    text.
    """
    return payload_bars_from(checked_entries(payloads, watchlist))


def payload_quarantine(payloads: DataFrame, checked: DataFrame) -> DataFrame:
    """Rejected documents (their validation status) and rejected entries, with the reason."""
    docs = PL.validate(payloads).where(F.col("status") != "ok").select(
        "request_symbol", "month", "fetched_at", F.lit(None).cast("string").alias("bar_time"),
        F.col("status").alias("reason"))
    entries = checked.where(F.col("reason").isNotNull()).select(
        "request_symbol", "month", "fetched_at", "bar_time", "reason")
    return docs.unionByName(entries)


def backfill_payloads_to_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load landed documents straight into the bar store (partitioned by symbol and month).

    Rejected documents and entries are written with their reason to a
    ``quarantine`` folder beside the store.
    """
    store_dir = store_dir or new_run_folder(spark, "backfill") + "/store"
    apply_runtime_conf(spark)
    payloads = tables.feed_payloads(spark, data_dir)
    checked = checked_entries(payloads, tables.watchlist(spark, data_dir))
    payload_quarantine(payloads, checked).write.mode("errorifexists").parquet(store_dir + "_quarantine")
    upsert(store_dir, payload_bars_from(checked))
    return stored_bars(spark, store_dir).select(*STORED_BAR_COLUMNS)
