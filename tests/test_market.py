"""Whole-market views against plain pandas computations."""

import datetime as dt
import threading
import uuid

import numpy as np
import pandas as pd
import pytest

from barsmith.operators import market as MK
from barsmith.operators.store import STORE_SCHEMA, upsert


def test_equal_returns_have_no_correlation(spark):
    rows = [(symbol, str(day), dt.datetime(2024, 1, day, 5), 1.0, 1.0, 1.0, close, 1.0) for symbol, closes in
            {"A": [1, 2, 4, 8], "B": [1, 3, 4, 9], "C": [3, 9, 12, 27], "D": [1, 0, 1, 1]}.items() for day, close in enumerate(map(float, closes), 1)]
    bars = spark.createDataFrame(rows, "symbol string, id string, ts timestamp_ntz, open double, high double, low double, close double, volume double")
    wl = spark.createDataFrame([("a",), ("B",), ("C",), ("D",)], "symbol string")
    got = sorted(tuple(r) for r in MK.symbol_correlation(bars, wl).collect())
    assert got == [("A", "B", 3, None), ("A", "C", 3, None), ("B", "C", 3, pytest.approx(1.0))]


def test_local_times_meet_on_one_timeline(spark):
    schema = "symbol string, id string, ts timestamp_ntz, time_zone string, open double, close double, volume double"
    rows = [("A", "1", dt.datetime(2024, 11, 3, 1, 30), "us/eastern", 10.0, 11.0, 1.0),
            ("B", "2", dt.datetime(2024, 3, 31, 2, 30), "Europe/Berlin", 0.0, 1.0, 2.0),
            ("C", "3", dt.datetime(2024, 11, 3, 5, 10), "UTC", 10.0, 13.0, 4.0),
            ("D", "4", dt.datetime(2024, 11, 3, 5, 10), "None", 10.0, 13.0, 4.0)]
    got = sorted(tuple(r) for r in MK.market_hours_utc(spark.createDataFrame(rows, schema)).collect())
    assert got == [(dt.datetime(2024, 3, 31, 1), 1, None, 2.0), (dt.datetime(2024, 11, 3, 5), 2, pytest.approx(0.2), 5.0)]


def test_refetch_plan(spark):
    schema = "symbol string, month string, open double, high double, low double, close double"
    rows = [("A", "2024-01", 1.0, 2.0, 1.0, 2.0), ("A", "2024-03", 1.0, 2.0, 0.0, 2.0), ("B", "2024-02", 3.0, 2.0, 1.0, 2.0),
            ("Z", "2024-02", 0.0, 0.0, 0.0, 0.0)]
    wl = spark.createDataFrame([("a",), ("B",)], "symbol string")
    got = sorted(tuple(r) for r in MK.refetch_plan(spark.createDataFrame(rows, schema), wl).collect())
    assert got == [("A", "2024-02", 0, 0, 0), ("A", "2024-03", 1, 1, 0), ("B", "2024-01", 0, 0, 0), ("B", "2024-02", 1, 0, 1),
                   ("B", "2024-03", 0, 0, 0)]
