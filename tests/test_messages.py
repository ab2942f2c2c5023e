"""Decoding, number conversion, reject reasons and latest-version selection of wire records."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barsmith.operators import messages as M
from barsmith.schemas import MESSAGE_SCHEMA

# A made-up wire record for the tests (invented prices and volume).
SAMPLE = {"id": "efc14e5396434698923ee4c90078966b", "timestamp": "2024-05-01 09:00:00", "open": "100.0",
          "high": "102.0", "low": "99.0", "close": "101.0", "volume": "1200", "symbol": "IBM",
          "time_zone": "US/Eastern"}
APPEND = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def _msg(value, offset=0, topic="IBM_topic", partition=0, when=APPEND):
    raw = None if value is None else (value if isinstance(value, bytes) else
                                      (value if isinstance(value, str) else json.dumps(value)).encode())
    return (topic, partition, offset, None, raw, when, 0)


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _watchlist(spark, symbols=("IBM",)):
    return spark.createDataFrame([(s,) for s in symbols], "symbol string")


def _with(**changes):
    rec = dict(SAMPLE)
    for key, value in changes.items():
        if value is ...:
            rec.pop(key)
        else:
            rec[key] = value
    return rec


CASES = [
    ("{bad", "bad_json"),
    ("", "bad_json"),
    (None, "bad_json"),
    ("[1, 2]", "bad_json"),
    (_with(symbol=...), "missing_key"),
    (_with(id=...), "missing_key"),
    (_with(id=None), "missing_key"),
    (_with(timestamp=...), "bad_timestamp"),
    (_with(timestamp="2025-13-04 10:00:00"), "bad_timestamp"),
    (_with(timestamp="None"), "bad_timestamp"),
    (_with(timestamp="04/03/2025 10:00"), "bad_timestamp"),
    (_with(close="abc"), "bad_number"),
    (_with(close=" "), "bad_number"),
    (_with(close="1,000"), "bad_number"),
    (_with(close="NaN"), "bad_number"),
    (_with(close="inf"), "bad_number"),
    (_with(close="Infinity"), "bad_number"),
    (_with(close="-"), "bad_number"),
    (_with(symbol="MSFT"), "unknown_symbol"),
    (_with(symbol=" IBM"), "unknown_symbol"),
    (_with(close=""), None),
    (_with(close=None), None),
    (_with(close=...), None),
    (_with(close=1.5), None),
    (_with(close=" 1.5e2 "), None),
    (_with(note="x" * 5000, source="feed-a"), None),
    (_with(symbol="ibm"), None),
    (_with(timestamp="2024-03-10 02:30:00"), None),
    (_with(time_zone=None), None),
    (_with(open="", close="", high="", low="", volume=None), None),
    (_with(id=None, timestamp="bad"), "missing_key"),
    (_with(timestamp="bad", close="abc"), "bad_timestamp"),
    (_with(close="abc", symbol="MSFT"), "bad_number"),
]


def test_reject_reasons_first_that_applies(spark):
    rows = [_msg(value, offset=i) for i, (value, _) in enumerate(CASES)]
    classified = M.prepare(_messages(spark, rows), _watchlist(spark)).select("offset", "reason").collect()
    got = {r["offset"]: r["reason"] for r in classified}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_accepted_values_and_zero_rule(spark):
    rows = [_msg(_with(close=""), 0), _msg(_with(close=1.5), 1), _msg(_with(close=" 1.5e2 "), 2),
            _msg(_with(symbol="ibm", volume=None), 3)]
    classified = M.prepare(_messages(spark, rows), _watchlist(spark))
    bars = {r["v_offset"]: r for r in M.accepted_bars(classified).collect()}
    assert bars[0]["close"] == 0.0 and bars[1]["close"] == 1.5 and bars[2]["close"] == 150.0
    assert bars[3]["symbol"] == "IBM" and bars[3]["volume"] == 0.0
    assert bars[0]["ts"] == dt.datetime(2024, 5, 1, 9) and bars[0]["month"] == "2024-05"


def test_accepted_plus_quarantined_equals_input(spark):
    rows = [_msg(value, offset=i) for i, (value, _) in enumerate(CASES)]
    rows += rows[:5]  # replayed copies
    classified = M.prepare(_messages(spark, rows), _watchlist(spark))
    assert (M.accepted_bars(classified).count() + M.quarantined(classified).count()) == len(rows)


def test_unsubscribed_topics_are_not_read(spark):
    rows = [_msg(SAMPLE, 0), _msg(SAMPLE, 0, topic="OLD_topic"), _msg(SAMPLE, 1, topic="ibm_topic")]
    assert M.prepare(_messages(spark, rows), _watchlist(spark)).count() == 1


def test_latest_version_wins_and_replays_change_nothing(spark):
    early = APPEND
    late = APPEND + dt.timedelta(days=1)
    rows = [_msg(_with(close="101.0"), 0, when=early), _msg(_with(close="105.0"), 7, when=late),
            _msg(_with(close="101.0"), 0, when=early), _msg(_with(symbol="ibm", id="a0719aab8bb4cdcebc45a7016f3357ac"),
                                                            8, when=late)]
    wl = _watchlist(spark)
    once = M.ingest_batch(_messages(spark, rows), wl).collect()
    twice = M.ingest_batch(_messages(spark, rows + rows), wl).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))
    by_id = {r["id"]: r for r in once}
    assert by_id[SAMPLE["id"]]["close"] == 105.0
    assert len(by_id) == 2 and all(r["symbol"] == "IBM" for r in once)


def test_decode_keeps_text_and_number_literals(spark):
    rows = [_msg(_with(close=1.5, volume=250, extra="ignored"), 0), _msg(" {bad", 1)]
    out = {r["offset"]: r for r in M.decode(_messages(spark, rows)).collect()}
    assert out[0]["is_json"] and out[0]["close"] == "1.5" and out[0]["volume"] == "250"
    assert out[0]["symbol"] == "IBM" and out[0]["timestamp"] == "2024-05-01 09:00:00"
    assert not out[1]["is_json"] and out[1]["id"] is None


def test_delivery_audit_counts_replays_and_gaps(spark):
    rows = [_msg(SAMPLE, 0), _msg(SAMPLE, 1), _msg(SAMPLE, 1), _msg(SAMPLE, 4)]
    row = M.delivery_audit(_messages(spark, rows)).collect()[0]
    assert (row["rows"], row["distinct_offsets"], row["replayed"], row["missing"]) == (4, 3, 1, 2)


def test_revisions_report_first_and_last_close(spark):
    rows = [_msg(_with(close="101.0"), 0), _msg(_with(close="101.0"), 0), _msg(_with(close="104.0"), 3),
            _msg(_with(close="103.0"), 5, topic="IBM_topic", partition=0)]
    out = M.bar_revisions(M.prepare(_messages(spark, rows), _watchlist(spark))).collect()
    assert len(out) == 1
    assert (out[0]["copies"], out[0]["versions"], out[0]["first_close"], out[0]["last_close"]) == (3, 3, 101.0, 103.0)


def test_topic_symbol_mismatch_and_unknown_symbols(spark):
    rows = [_msg(_with(symbol="ibm"), 0), _msg(_with(symbol="NVDA"), 1, topic="OLDT_topic"), _msg("{bad", 2)]
    mism = {(r["topic"], r["record_symbol"]): r["messages"] for r in
            M.topic_symbol_mismatch(_messages(spark, rows)).collect()}
    assert mism == {("IBM_topic", "ibm"): 1, ("OLDT_topic", "NVDA"): 1}
    unknown = {r["symbol"]: (r["messages"], r["topics"]) for r in
               M.unknown_symbol_report(_messages(spark, rows), _watchlist(spark)).collect()}
    assert unknown == {"NVDA": (1, 1)}


@pytest.mark.parametrize("text,expected", [("1.5", 1.5), (" 2 ", 2.0), ("1e3", 1000.0), (".5", 0.5), ("-3.", -3.0),
                                           ("1e999", None), ("0x10", None), ("1.5d", None), ("1_000", None)])
def test_number_texts(spark, text, expected):
    from barsmith.functions.numbers import coerce_number

    got = spark.createDataFrame([(text,)], "t string").select(coerce_number(F.col("t"))).first()[0]
    assert got == expected
