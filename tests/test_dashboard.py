"""Ranges, headline metrics, money texts and symbol listing on small hand-built bars."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith.functions.money import format_money
from barsmith.operators import bars as B
from barsmith.operators import ranges as R
from barsmith.operators import summary as S

BAR_SCHEMA = ("symbol string, id string, ts timestamp_ntz, time_zone string, open double, high double, "
              "low double, close double, volume double")


def _bars(spark, rows):
    return spark.createDataFrame(rows, BAR_SCHEMA)


def _four_bars(spark):
    times = ["2024-05-01 00:00:00", "2024-05-01 09:00:00", "2024-05-02 00:00:00", "2024-05-02 09:00:00"]
    rows = [("IBM", f"id{i}", dt.datetime.fromisoformat(t), "US/Eastern", 100.0 + i, 103.0 + i, 99.0 - i,
             101.0 + i, 1000.0) for i, t in enumerate(times)]
    return _bars(spark, rows)


def test_time_range_bounds(spark):
    bars = _four_bars(spark)
    assert B.time_range(bars, "2024-05-01", "2024-05-02").count() == 3
    assert B.time_range(bars, "2024-05-01", "2024-05-02", include_end_day=True).count() == 4
    assert B.time_range(bars, "2024-05-01", "2024-05-01").count() == 1
    assert B.time_range(bars, "2024-05-03", "2024-05-01").count() == 0


def test_default_range_summary_leaves_out_the_last_day_but_midnight(spark):
    bars = _four_bars(spark)
    row = S.summarize_default_range(bars).collect()[0]
    assert row["bars"] == 3
    assert row["current_price"] == 103.0  # close of the 2024-05-02 00:00 bar
    assert row["last_bar_change"] == pytest.approx(1.0)
    assert row["period_high"] == 105.0
    assert row["period_low"] == 97.0
    everything = S.summarize(bars).collect()[0]
    assert everything["bars"] == 4 and everything["current_price"] == 104.0


def test_summary_matches_brute_force_on_random_bars(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for sym in ("A", "B", "C"):
        base = dt.datetime(2024, 1, 30, 0, 0)
        for k in range(rnd.randint(1, 60)):
            ts = base + dt.timedelta(hours=rnd.choice([0, 1, 7, 24]) * k)
            rows.append((sym, f"{k:03d}", ts, "UTC", rnd.uniform(0, 9), rnd.uniform(0, 9), rnd.uniform(0, 9),
                         rnd.uniform(0, 9), 1.0))
    bars = _bars(spark, rows)
    got = {r["symbol"]: r for r in S.summarize_default_range(bars).collect()}
    for sym in ("A", "B", "C"):
        mine = sorted((r for r in rows if r[0] == sym), key=lambda r: (r[2], r[1]))
        cutoff = dt.datetime.combine(mine[-1][2].date(), dt.time())
        kept = [r for r in mine if r[2] <= cutoff]
        if not kept:
            assert sym not in got
            continue
        assert got[sym]["bars"] == len(kept)
        assert got[sym]["current_price"] == kept[-1][7]
        assert got[sym]["period_high"] == max(r[5] for r in kept)
        assert got[sym]["period_low"] == min(r[6] for r in kept)


def test_default_range_for_symbols_without_bars(spark):
    bars = _four_bars(spark)
    wl = spark.createDataFrame([("IBM",), ("NEW",)], "symbol string")
    out = {r["symbol"]: r for r in R.default_ranges(bars, wl, "2024-05-10").collect()}
    assert out["NEW"]["start_date"] == dt.date(2024, 5, 3)
    assert out["NEW"]["end_date"] == dt.date(2024, 5, 10)
    assert out["NEW"]["has_bars"] is False
    assert out["IBM"]["start_date"] == dt.date(2024, 5, 1) and out["IBM"]["end_date"] == dt.date(2024, 5, 2)


def test_format_money_matches_python(spark):
    values = [1234.5, -1.5, 99.5, 2.675, 0.125, -0.001, 1e20, 0.0, -0.0, 0.005, 1.005, 123456789.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(format_money("x")).collect()]
    assert got == [f"${v:.2f}" for v in values]


def test_list_symbols_code_point_order(spark):
    wl = spark.createDataFrame([("IBM",), ("ibm",), ("BRK.L",), ("Zeta",)], "symbol string")
    store = spark.createDataFrame([("stock_aapl",), ("stock_ibm",), ("other",)], "table_name string")
    out = R.list_symbols(wl, store).orderBy("rn").collect()
    assert [r["symbol"] for r in out] == sorted({"IBM", "BRK.L", "ZETA", "AAPL"})
    assert [r["rn"] for r in out] == [1, 2, 3, 4]


def test_store_checks_quarantine_bad_rows(spark):
    rows = [("stock_ibm", "a", "2024-05-01 09:00:00", "IBM", "US/Eastern", 1.0, 2.0, 0.0, 1.0, 0.0),
            ("stock_ibm", "b", "None", "IBM", "None", 1.0, 2.0, 0.5, 1.0, 5.0),
            ("stock_ibm", "c", "2024-05-01 10:00:00", "IBM", "US/Eastern", float("nan"), 2.0, 0.5, 1.0, 5.0),
            ("stock_ibm", "d", "2024-05-01 11:00:00", "IBM", "US/Eastern", 1.0, float("inf"), 0.5, 1.0, 5.0),
            ("stock_ibm", "e", "2025-02-29 10:00:00", "IBM", "US/Eastern", 1.0, 2.0, 0.5, 1.0, 5.0)]
    store = spark.createDataFrame(rows, "table_name string, id string, timestamp string, symbol string, "
                                        "time_zone string, open double, high double, low double, close double, "
                                        "volume double")
    reasons = {r["id"]: r["reason"] for r in B.store_validation(store).collect()}
    assert reasons == {"b": "bad_timestamp", "c": "bad_number", "d": "bad_number", "e": "bad_timestamp"}
    assert [r["id"] for r in B.usable_bars(store).collect()] == ["a"]


def test_bar_id_is_case_sensitive(spark):
    from barsmith.functions.ids import bar_id

    df = spark.createDataFrame([("IBM", "2024-05-01 09:00:00"), ("ibm", "2024-05-01 09:00:00")], "s string, t string")
    ids = [r[0] for r in df.select(bar_id("s", "t")).collect()]
    assert ids == ["efc14e5396434698923ee4c90078966b", "a0719aab8bb4cdcebc45a7016f3357ac"]
    assert df.select(bar_id(F.lit(None).cast("string"), "t")).first()[0] is None


def test_symbols_are_numbered_in_code_point_order(spark):
    from barsmith.operators.ranges import list_symbols

    # Made-up symbol texts covering short names, shared prefixes and non-ASCII letters.
    texts = ["A", "AB", "ABC", "AA", "B", "BRK.L", "Z", "ÄX", "AAB", "AZ", "B1", "B.", "", "Ω"]
    watchlist = spark.createDataFrame([(t,) for t in texts], "symbol string")
    store = spark.createDataFrame([("stock_a",), ("other",)], "table_name string")
    got = [(r["symbol"], r["rn"]) for r in list_symbols(watchlist, store).orderBy("rn").collect()]
    assert got == [(t, i + 1) for i, t in enumerate(sorted(texts))]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_summary_brute_force_with_ties_and_midnights(spark, seed):
    import random

    rnd = random.Random(seed)
    rows = []
    for sym in ("A", "B", "C", "D"):
        day0 = dt.datetime(2024, 2, 27)
        for k in range(rnd.randint(1, 40)):
            ts = day0 + dt.timedelta(days=rnd.randint(0, 4), hours=rnd.choice([0, 0, 9, 15]))
            ident = rnd.choice(["a", "b", "c"]) + f"{k:03d}"
            rows.append((sym, ident, ts, "UTC", float(rnd.randint(0, 9)), float(rnd.randint(0, 9)),
                         float(rnd.randint(0, 9)), float(rnd.randint(0, 9)), 1.0))
    bars = _bars(spark, rows)
    got = {r["symbol"]: r for r in S.summarize_default_range(bars).collect()}
    for sym in ("A", "B", "C", "D"):
        mine = sorted((r for r in rows if r[0] == sym), key=lambda r: (r[2], r[1]))
        cutoff = dt.datetime.combine(mine[-1][2].date(), dt.time())
        kept = [r for r in mine if r[2] <= cutoff]
        if not kept:
            assert sym not in got
            continue
        last = kept[-1]
        assert (got[sym]["bars"], got[sym]["current_price"], got[sym]["last_bar_change"]) == (
            len(kept), last[7], last[7] - last[4])
        assert (got[sym]["period_high"], got[sym]["period_low"]) == (max(r[5] for r in kept),
                                                                   min(r[6] for r in kept))


def test_intraday_gaps_against_the_usual_interval(spark):
    hours = [4, 5, 6, 9, 10, 10, 13]  # one 3-hour and one 3-hour step, and a repeated 10:00 instant
    rows = [("IBM", f"a{i}", dt.datetime(2024, 5, 1, h), "UTC", 1.0, 1.0, 1.0, 1.0, 1.0) for i, h in enumerate(hours)]
    rows += [("IBM", f"b{h}", dt.datetime(2024, 5, 2, h), "UTC", 1.0, 1.0, 1.0, 1.0, 1.0) for h in (4, 5, 6)]
    out = {r["day"]: r for r in B.intraday_gaps(_bars(spark, rows)).collect()}
    first = out[dt.date(2024, 5, 1)]
    assert (first["bars"], first["interval_seconds"], first["missing"], first["largest_gap_seconds"]) == (
        7, 3600, 4, 3 * 3600)
    assert out[dt.date(2024, 5, 2)]["missing"] == 0
