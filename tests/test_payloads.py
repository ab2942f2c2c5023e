"""Validation, flattening, entry skipping, formatting and encoding of feed documents."""

import copy
import datetime as dt
import json

from pyspark.sql import functions as F

from barsmith.operators import payloads as PL
from barsmith.schemas import WIRE_FIELDS, WIRE_SCHEMA

# A made-up two-bar feed document for the tests (invented prices and volumes).
SAMPLE = {
    "Meta Data": {"2. Symbol": "IBM", "6. Time Zone": "US/Eastern"},
    "Time Series (60min)": {
        "2024-05-01 10:00:00": {"1. open": "101.0", "2. high": "103.0", "3. low": "99.5", "4. close": "99.5",
                                "5. volume": "800"},
        "2024-05-01 09:00:00": {"1. open": "100.0", "2. high": "102.0", "3. low": "99.0", "4. close": "101.0",
                                "5. volume": "1200"},
    },
}
SCHEMA = "request_symbol string, month string, bar_interval string, fetched_at timestamp, body string"
WHEN = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _doc(spark, body, symbol="IBM"):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return spark.createDataFrame([(symbol, "2024-05", "60min", WHEN, text)], SCHEMA)


def _changed(fn):
    doc = copy.deepcopy(SAMPLE)
    fn(doc)
    return doc


def test_validation_statuses(spark):
    cases = {
        "ok": SAMPLE,
        "bad_json": "{broken",
        "missing_series": {},
        "missing_meta": _changed(lambda d: d.pop("Meta Data")),
    }
    other_interval = _changed(lambda d: d.__setitem__("Time Series (5min)", d.pop("Time Series (60min)")))
    for status, body in list(cases.items()) + [("missing_series", other_interval), ("bad_json", None),
                                                ("bad_json", "")]:
        assert PL.validate(_doc(spark, body)).select("status").first()[0] == status


def test_empty_series_is_ok_with_no_bars(spark):
    doc = _doc(spark, _changed(lambda d: d.__setitem__("Time Series (60min)", {})))
    assert PL.record_counts(doc).first()["records"] == 0
    assert PL.format_bars(doc).count() == 0


def test_entries_missing_a_key_or_not_objects_are_skipped(spark):
    no_volume = _changed(lambda d: d["Time Series (60min)"]["2024-05-01 09:00:00"].pop("5. volume"))
    not_object = _changed(lambda d: d["Time Series (60min)"].__setitem__("2024-05-01 09:00:00", "x"))
    for body in (no_volume, not_object):
        counts = PL.entry_counts(_doc(spark, body)).first()
        assert (counts["entries"], counts["kept"], counts["skipped"]) == (2, 1, 1)
        assert PL.format_bars(_doc(spark, body)).count() == 1
    flat = PL.flatten(_doc(spark, not_object)).collect()
    assert sorted(r["is_object"] for r in flat) == [False, True]


def test_null_value_is_kept_and_metadata_without_zone_keeps_nothing(spark):
    null_volume = _changed(lambda d: d["Time Series (60min)"]["2024-05-01 09:00:00"].__setitem__("5. volume", None))
    rows = PL.format_bars(_doc(spark, null_volume)).collect()
    assert len(rows) == 2 and sorted([r["volume"] for r in rows], key=str) == ["800", None]
    no_zone = _changed(lambda d: d["Meta Data"].pop("6. Time Zone"))
    counts = PL.entry_counts(_doc(spark, no_zone)).first()
    assert (counts["entries"], counts["kept"]) == (2, 0)


def test_record_uses_metadata_symbol_and_topic_uses_request(spark):
    records = PL.format_bars(_doc(spark, SAMPLE, symbol="NVDA"))
    by_time = {r["timestamp"]: r for r in records.collect()}
    assert by_time["2024-05-01 09:00:00"]["id"] == "efc14e5396434698923ee4c90078966b"
    assert by_time["2024-05-01 09:00:00"]["symbol"] == "IBM"
    encoded = PL.encode(records).collect()
    assert {r["topic"] for r in encoded} == {"NVDA_topic"}


def test_encode_round_trip_writes_nulls(spark):
    null_close = _changed(lambda d: d["Time Series (60min)"]["2024-05-01 09:00:00"].__setitem__("4. close", None))
    records = PL.format_bars(_doc(spark, null_close))
    encoded = PL.encode(records)
    for row in encoded.collect():
        assert set(json.loads(row["value"])) == set(WIRE_FIELDS)
    back = encoded.select(F.from_json("value", WIRE_SCHEMA).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        map(tuple, records.select(*WIRE_FIELDS).collect()), key=str)


def test_symbol_mismatch_and_refetch_diff(spark):
    revised = _changed(lambda d: d["Time Series (60min)"]["2024-05-01 09:00:00"].__setitem__("4. close", "101.5"))
    docs = _doc(spark, SAMPLE, symbol="ibm").unionByName(_doc(spark, revised)).unionByName(_doc(spark, SAMPLE))
    mism = PL.symbol_mismatch(docs).collect()
    assert [(r["request_symbol"], r["meta_symbol"], r["payloads"]) for r in mism] == [("ibm", "IBM", 1)]
    diff = PL.refetch_diff(docs).collect()
    assert [(r["bar_time"], r["fetches"], r["versions"]) for r in diff] == [("2024-05-01 09:00:00", 3, 2)]


def test_backfill_quarantine_reasons(spark):
    from barsmith.plans.feed import checked_entries, payload_bars_from, payload_quarantine

    def entry(**changes):
        base = {"1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": "1.5", "5. volume": "9"}
        base.update(changes)
        return {k: v for k, v in base.items() if v is not ...}

    series = {
        "2024-05-01 09:00:00": entry(),
        "2024-05-01 10:00:00": "not an object",
        "2024-05-01 11:00:00": entry(**{"5. volume": ...}),
        "2024-05-01 12:00:00": entry(**{"4. close": "abc"}),
        "2024-05-01 13:00:00": entry(**{"4. close": "", "5. volume": None}),
        "2024-13-01 14:00:00": entry(),
    }
    good = {"Meta Data": {"2. Symbol": "IBM", "6. Time Zone": "US/Eastern"}, "Time Series (60min)": series}
    other = {"Meta Data": {"2. Symbol": "MSFT", "6. Time Zone": "US/Eastern"},
             "Time Series (60min)": {"2024-05-01 09:00:00": entry()}}
    docs = _doc(spark, good).unionByName(_doc(spark, other)).unionByName(_doc(spark, "{oops"))
    wl = spark.createDataFrame([("IBM",)], "symbol string")
    checked = checked_entries(docs, wl)
    reasons = sorted(((r["bar_time"], r["reason"]) for r in payload_quarantine(docs, checked).collect()), key=str)
    assert reasons == sorted([(None, "bad_json"), ("2024-05-01 10:00:00", "not_object"),
                              ("2024-05-01 11:00:00", "missing_key"), ("2024-05-01 12:00:00", "bad_number"),
                              ("2024-13-01 14:00:00", "bad_timestamp"), ("2024-05-01 09:00:00", "unknown_symbol")],
                             key=str)
    bars = {r["ts"].hour: r for r in payload_bars_from(checked).collect()}
    assert sorted(bars) == [9, 13]
    assert bars[13]["close"] == 0.0 and bars[13]["volume"] == 0.0 and bars[9]["symbol"] == "IBM"


def test_equal_landing_times_go_to_the_larger_body(spark):
    from barsmith.plans.feed import payload_bars

    low = _changed(lambda d: d["Time Series (60min)"]["2024-05-01 09:00:00"].__setitem__("4. close", "101.0"))
    high = _changed(lambda d: d["Time Series (60min)"]["2024-05-01 09:00:00"].__setitem__("4. close", "109.0"))
    later = _changed(lambda d: d["Time Series (60min)"]["2024-05-01 09:00:00"].__setitem__("4. close", "100.5"))
    docs = _doc(spark, low).unionByName(_doc(spark, high))
    wl = spark.createDataFrame([("IBM",)], "symbol string")
    larger = max(json.dumps(low), json.dumps(high))
    expected = json.loads(larger)["Time Series (60min)"]["2024-05-01 09:00:00"]["4. close"]
    bars = {r["id"]: r["close"] for r in payload_bars(docs, wl).collect()}
    assert bars["efc14e5396434698923ee4c90078966b"] == float(expected)
    newer = docs.unionByName(spark.createDataFrame(
        [("IBM", "2024-05", "60min", WHEN.replace(day=2), json.dumps(later))], SCHEMA))
    bars = {r["id"]: r["close"] for r in payload_bars(newer, wl).collect()}
    assert bars["efc14e5396434698923ee4c90078966b"] == 100.5
