"""Store upserts and the ingest stream: replays, corrections, restarts and start modes."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from barsmith.operators import messages as M
from barsmith.operators.store import STORE_SCHEMA, stored_bars, upsert
from barsmith.schemas import MESSAGE_SCHEMA, STORED_BAR_COLUMNS
from barsmith.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.select(*STORED_BAR_COLUMNS).collect())


def _folder():
    return tempfile.mkdtemp(prefix="barsmith-test-")


# A made-up wire record for the tests (invented prices and volume).
SAMPLE = {"id": "efc14e5396434698923ee4c90078966b", "timestamp": "2024-05-01 09:00:00", "open": "100.0",
          "high": "102.0", "low": "99.0", "close": "101.0", "volume": "1200", "symbol": "IBM",
          "time_zone": "US/Eastern"}


def _msg(rec, offset, when):
    return ("IBM_topic", 0, offset, None, json.dumps(rec).encode(), when, 0)


def test_upsert_replay_correction_and_untouched_partitions(spark):
    store = _folder() + "/store"
    wl = spark.createDataFrame([("IBM",)], "symbol string")
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    older = dict(SAMPLE, id="0" * 32, timestamp="2024-03-01 09:00:00")
    first = spark.createDataFrame([_msg(SAMPLE, 0, t0), _msg(older, 1, t0)], MESSAGE_SCHEMA)
    upsert(store, M.ingest_batch(first, wl))
    upsert(store, M.ingest_batch(first, wl))
    assert len(_rows(stored_bars(spark, store))) == 2
    march = [p for p in os.listdir(store + "/symbol=IBM") if p.startswith("month=2024-03")][0]
    march_files = sorted(os.listdir(f"{store}/symbol=IBM/{march}"))

    corrected = spark.createDataFrame([_msg(dict(SAMPLE, close="105.0"), 2, t0 + dt.timedelta(days=1))],
                                      MESSAGE_SCHEMA)
    upsert(store, M.ingest_batch(corrected, wl))
    rows = {r["id"]: r for r in stored_bars(spark, store).collect()}
    assert rows[SAMPLE["id"]]["close"] == 105.0 and len(rows) == 2
    assert sorted(os.listdir(f"{store}/symbol=IBM/{march}")) == march_files

    # An older copy arriving later does not replace the newer version.
    stale = spark.createDataFrame([_msg(SAMPLE, 0, t0)], MESSAGE_SCHEMA)
    upsert(store, M.ingest_batch(stale, wl))
    assert {r["id"]: r["close"] for r in stored_bars(spark, store).collect()}[SAMPLE["id"]] == 105.0


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _batch_result(spark, data_dir, since=None):
    msgs = tables.bar_messages(spark, data_dir)
    if since:
        msgs = msgs.where(F.col("timestamp") >= F.lit(since).cast("timestamp"))
    return _rows(M.ingest_batch(msgs, tables.watchlist(spark, data_dir)))


def test_write_partitions_routes_by_symbol_and_month(spark):
    store = _folder() + "/store"
    rows = [("IBM", "a", dt.datetime(2024, 5, 1, 9), "UTC", 1.0, 1.0, 1.0, 1.0, 1.0, "2024-05"),
            ("IBM", "b", dt.datetime(2024, 6, 1, 9), "UTC", 1.0, 1.0, 1.0, 1.0, 1.0, "2024-06"),
            ("BRK.L", "c", dt.datetime(2024, 6, 1, 9), "UTC", 1.0, 1.0, 1.0, 1.0, 1.0, "2024-06")]
    df = spark.createDataFrame(rows, "symbol string, id string, ts timestamp_ntz, time_zone string, open double, "
                                     "high double, low double, close double, volume double, month string")
    upsert(store, df)
    assert sorted(os.listdir(store + "/symbol=IBM")) == ["month=2024-05", "month=2024-06"]
    assert os.path.isdir(store + "/symbol=BRK.L/month=2024-06")
    assert _rows(stored_bars(spark, store)) == sorted(tuple(r) for r in rows)


def test_daily_publish_stream_publishes_every_kept_entry(spark, small_dir):
    from barsmith.operators import payloads as PL
    from barsmith.streaming.publish import start_daily_publish

    root = _folder()
    docs = tables.feed_payloads(spark, small_dir)
    docs.write.parquet(root + "/landing")
    start_daily_publish(spark, root + "/landing", root + "/topics", root + "/work",
                        available_now=True).awaitTermination()
    published = spark.read.parquet(root + "/topics")
    expected = PL.encode(PL.format_bars(docs))
    assert published.count() == expected.count()
    assert sorted(r[0] for r in published.select(F.col("key").cast("string")).collect()) == sorted(
        r[0] for r in expected.select("key_text").collect())
    audit = spark.read.parquet(root + "/work/audit")
    assert audit.count() == PL.record_counts(docs).count()


def _bar(bar_id, day, close, version, symbol="S1"):
    return (symbol, bar_id, dt.datetime.fromisoformat(day), "UTC", 1.0, 1.0, 1.0, close, 1.0, day[:7], None, 0, version)


def test_reading_one_symbol_prunes_partitions(spark):
    store = _folder() + "/store"
    upsert(store, spark.createDataFrame([_bar("a", "2024-01-05", 1.0, 1), _bar("b", "2024-02-05", 1.0, 1, "S2")], STORE_SCHEMA))
    one = stored_bars(spark, store).where("symbol = 'S1'")
    plan = one._sc._jvm.PythonSQLUtils.explainString(one._jdf.queryExecution(), "formatted")
    assert any(line.startswith("PartitionFilters") and "S1" in line for line in plan.splitlines())
    assert [r["id"] for r in one.collect()] == ["a"]


@pytest.mark.parametrize("batches", [1, 2])
def test_bar_that_moves_to_another_month_counts_once(spark, batches):
    store = _folder() + "/store"
    rows = [_bar("a", "2024-05-05", 1.0, 1), _bar("a", "2024-06-05", 2.0, 2)]
    for part in ([rows] if batches == 1 else [rows[1:], rows[:1]]):
        upsert(store, spark.createDataFrame(part, STORE_SCHEMA))
    assert [(r["month"], r["close"]) for r in stored_bars(spark, store).collect()] == [("2024-06", 2.0)]


def _document(close, fetched_at):
    # An invented feed document with one bar.
    entry = {"1. open": "1", "2. high": "9", "3. low": "1", "4. close": close, "5. volume": "5"}
    body = {"Meta Data": {"2. Symbol": "IBM", "6. Time Zone": "UTC"}, "Time Series (60min)": {"2024-05-01 10:00:00": entry}}
    return "IBM", "2024-05", "60min", dt.datetime.fromisoformat(fetched_at), json.dumps(body)


def test_daily_publish_from_document_files(spark, small_dir):
    from barsmith.operators import payloads as PL
    from barsmith.sources.documents import land_document_files
    from barsmith.streaming.publish import start_daily_publish

    root = _folder()
    docs = tables.feed_payloads(spark, small_dir)
    land_document_files(docs, root + "/landing")
    start_daily_publish(spark, root + "/landing", root + "/topics", root + "/work", available_now=True,
                        landing_format="files").awaitTermination()
    published = spark.read.parquet(root + "/topics")
    assert published.count() == PL.format_bars(docs).count()


def test_command_line_publish_once(spark, small_dir):
    from barsmith.__main__ import main
    from barsmith.operators import payloads as PL

    root = _folder()
    docs = tables.feed_payloads(spark, small_dir)
    docs.write.parquet(root + "/landing")
    main(["publish", "--landing", root + "/landing", "--topics", root + "/topics", "--work", root + "/work", "--once"])
    assert spark.read.parquet(root + "/topics").count() == PL.format_bars(docs).count()


def _bars_of(spark, symbols):
    """Made-up bars: three months of every symbol."""
    return spark.range(3 * symbols).select(
        F.format_string("S%02d", F.floor(F.col("id") / 3)).alias("symbol"), F.col("id").cast("string").alias("id"),
        F.format_string("2025-%02d", F.col("id") % 3 + 1).alias("month"))


def test_a_write_adds_one_file_to_each_partition_and_nothing_beside_it(spark):
    store = _folder() + "/store"
    for written in (1, 2):
        upsert(store, _bars_of(spark, 4))
        folders = [files for _, _, files in os.walk(store) if files and "_SUCCESS" not in files]
        assert [len(files) for files in folders] == [written] * 12


def test_only_rejected_messages_keep_their_text(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    messages = spark.createDataFrame([_msg(SAMPLE, 0, t0), _msg(dict(SAMPLE, close="abc"), 1, t0)], MESSAGE_SCHEMA)
    kept = M.to_keep(M.prepare(messages, spark.createDataFrame([("IBM",)], "symbol string")))
    assert not {"value", "key", "close_text"} & set(kept.columns)
    assert [(r["reason"], r["value_text"] is None) for r in kept.orderBy("offset").collect()] == [(None, True), ("bad_number", False)]
