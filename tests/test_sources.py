"""Document fetching (injected fetcher, archive replay), the request grid and topic folders."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from barsmith.operators import payloads as PL
from barsmith.plans.feed import months_between
from barsmith.sources.quote_service import fetch_documents, replay_documents

SCHEMA = "request_symbol string, month string, bar_interval string, fetched_at timestamp, body string"


def _fake_fetcher(symbol, month, interval):
    # Made-up service answers for the test: one good document, one quota notice, one failure.
    if symbol == "IBM":
        return json.dumps({"Meta Data": {"2. Symbol": symbol, "6. Time Zone": "US/Eastern"},
                           f"Time Series ({interval})": {f"{month}-01 09:00:00": {
                               "1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": "1.5", "5. volume": "9"}}})
    if symbol == "QUOTA":
        return json.dumps({"Information": "call frequency exceeded"})
    return None


def test_fetch_runs_on_executors_and_failures_are_flagged(spark):
    requests = spark.createDataFrame([("IBM", "2024-05", "60min"), ("QUOTA", "2024-05", "60min"),
                                      ("DOWN", "2024-05", "60min")], "symbol string, month string, bar_interval string")
    docs = fetch_documents(requests, _fake_fetcher, parallelism=3)
    status = {r["request_symbol"]: r["status"] for r in PL.validate(docs).collect()}
    assert status == {"IBM": "ok", "QUOTA": "missing_series", "DOWN": "bad_json"}
    assert PL.format_bars(docs).count() == 1
    assert docs.where(F.col("fetched_at").isNull()).count() == 0


def test_replay_serves_the_latest_landing(spark):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    archive = spark.createDataFrame([
        ("IBM", "2024-05", "60min", t0, "old"), ("IBM", "2024-05", "60min", t0 + dt.timedelta(days=1), "new"),
        ("IBM", "2024-06", "60min", t0, "june")], SCHEMA)
    requests = spark.createDataFrame([("IBM", "2024-05", "60min"), ("IBM", "2024-07", "60min")],
                                     "symbol string, month string, bar_interval string")
    got = {r["month"]: r["body"] for r in replay_documents(requests, archive).collect()}
    assert got == {"2024-05": "new", "2024-07": None}


def test_months_between_spans_year_end(spark):
    row = spark.range(1).select(months_between("2025-11", "2026-02").alias("m")).first()
    assert row["m"] == ["2025-11", "2025-12", "2026-01", "2026-02"]


def test_landed_document_files_are_read_whole(spark):
    from barsmith.sources.documents import land_document_files, read_document_files

    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up documents for the test, one pretty-printed across several lines.
    pretty = json.dumps({"Meta Data": {"2. Symbol": "IBM", "6. Time Zone": "US/Eastern"},
                         "Time Series (60min)": {}}, indent=4)
    docs = spark.createDataFrame([("IBM", "2024-05", "60min", t0, pretty), ("IBM", "2024-05", "60min", t0, "{}"),
                                  ("1234", "2024-06", "60min", t0, "{bad"), ("X", "2024-06", "60min", t0, None)],
                                 SCHEMA)
    root = tempfile.mkdtemp(prefix="barsmith-docs-") + "/landing"
    land_document_files(docs, root)
    back = read_document_files(spark, root)
    rows = sorted((r["request_symbol"], r["month"], r["body"].rstrip("\n")) for r in back.collect())
    assert rows == sorted([("IBM", "2024-05", pretty), ("IBM", "2024-05", "{}"), ("1234", "2024-06", "{bad")])
    status = sorted(r["status"] for r in PL.validate(back).collect())
    assert status == ["bad_json", "missing_series", "ok"]
    assert back.where(F.col("fetched_at").isNull()).count() == 0
