"""Versions of bars over time."""

import datetime as dt
from barsmith.operators.store import version_history
from barsmith.schemas import STORED_BAR_COLUMNS

VALUES = [c for c in STORED_BAR_COLUMNS if c != "month"]


def test_versions_of_one_bar(spark):
    def bar(close, day=None, offset=0):
        return ("A", "x", dt.datetime(2024, 1, 1), None, 1.0, 1.0, 1.0, close, 1.0, day and dt.datetime(2024, 2, day), 0, offset)

    schema = ("symbol string, id string, ts timestamp_ntz, time_zone string, open double, high double, low double, close double, "
              "volume double, v_time timestamp, v_partition int, v_offset long")
    stored = spark.createDataFrame([bar(5.0)], schema)
    sent = spark.createDataFrame([bar(5.0, 1), bar(6.0, 2, 1), bar(7.0, 2, 2), bar(7.0, 2, 2), bar(7.0, 3), bar(5.0, 4)], schema)
    got = version_history(stored, sent).sort("version").collect()
    assert [(r.version, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.close) for r in got] == [
        (1, None, 2, 5.0), (2, 2, 4, 7.0), (3, 4, None, 5.0)]
