"""Compaction of the bar store, finished and interrupted."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from barsmith.operators import store as S


def bars(spark, version, count=3):
    """Invented bars of two symbols and two months."""
    rows = [(symbol, str(i), dt.datetime(2024, month, 1 + i), "UTC", 1.0, 1.0, 1.0, float(version), 1.0, f"2024-0{month}",
             dt.datetime(2024, 5, version), 0, i) for symbol in "AB" for month in (1, 2) for i in range(count)]
    return spark.createDataFrame(rows, S.STORE_SCHEMA)


def state(spark, path):
    files = {(r.symbol, r.month): r["count"] for r in S.live_files(spark, path).groupBy("symbol", "month").count().collect()}
    return sorted(tuple(r) for r in S.stored_bars(spark, path).collect()), files


@pytest.fixture()
def store(spark, tmp_path):
    path = f"{tmp_path}/store"
    for version in (1, 3, 2):
        S.upsert(path, bars(spark, version))
    S.upsert(path, bars(spark, 4).where("symbol = 'B' and month = '2024-02'"))
    return path


def test_small_partitions_become_one_file(spark, tmp_path, store):
    held, before = state(spark, store)
    assert sorted(before.values()) == [3, 3, 3, 4]
    S.compact(spark, store, f"{tmp_path}/1")
    assert state(spark, store) == (held, dict.fromkeys(before, 1))
    names = {r.file for r in S.live_files(spark, store).collect()}
    S.compact(spark, store, f"{tmp_path}/2")
    assert {r.file for r in S.live_files(spark, store).collect()} == names
    S.upsert(store, bars(spark, 5))
    assert {row[7] for row in state(spark, store)[0]} == {5.0}
    S.compact(spark, store, f"{tmp_path}/3")
    assert set(state(spark, store)[1].values()) == {1}


def test_files_of_equal_names_are_told_apart(spark, tmp_path):
    """One task writes files of the same name into several partitions, of which only some are merged."""
    path, rows = f"{tmp_path}/store", bars(spark, 1)
    rows.coalesce(1).write.partitionBy("symbol", "month").parquet(path)
    S.upsert(path, bars(spark, 2).where("symbol = 'A'"))
    held, _ = state(spark, path)
    S.compact(spark, path, f"{tmp_path}/1")
    assert state(spark, path)[0] == held and set(state(spark, path)[1].values()) == {1}


def test_large_partitions_stay(spark, tmp_path, store):
    before = state(spark, store)
    S.compact(spark, store, f"{tmp_path}/1", below=10)
    assert state(spark, store) == before


def test_an_interrupted_run_changes_no_bar(spark, tmp_path, store, monkeypatch):
    held, _ = state(spark, store)

    def die(path):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        real = S.upsert
        # Stops between adding the merged files and retiring the old ones.
        patch.setattr(S, "upsert", lambda path, rows: (real(path, rows), die(path)))
        with pytest.raises(KeyboardInterrupt):
            S.compact(spark, store, f"{tmp_path}/1")
    assert state(spark, store)[0] == held
    S.compact(spark, store, f"{tmp_path}/2")
    assert state(spark, store)[0] == held and set(state(spark, store)[1].values()) == {1}


def test_files_of_a_store_by_month_do_not_grow_with_the_symbols(spark, tmp_path):
    path = f"{tmp_path}/store"
    for version in (1, 3, 2):
        many = bars(spark, version).coalesce(1).withColumn("symbol", F.explode(F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat("symbol", i.cast("string")))))
        S.upsert(path, many, by_month=True)
    assert len(spark.read.parquet(path).inputFiles()) == 3 * 2
    stored = S.stored_bars(spark, path)
    assert stored.count() == 60 * 3 and {r.close for r in stored.select("close").distinct().collect()} == {3.0}


def test_store_without_files(spark, tmp_path):
    S.compact(spark, f"{tmp_path}/none", f"{tmp_path}/1")
    assert S.live_files(spark, f"{tmp_path}/none").count() == 0


def test_many_replaced_files_are_passed_over_quickly(spark, store):
    names = [f"symbol=S{i}/month=2024-01/part-0.parquet" for i in range(5000)]
    spark.createDataFrame([(name,) for name in names], "file string").coalesce(1).write.parquet(S.retired_list(store))
    assert S.stored_bars(spark, store).count() == 6
    start = time.perf_counter()
    S.read_versions(spark, store)
    took = time.perf_counter() - start
    start = time.perf_counter()
    F.col("file").isin(names)
    assert took < time.perf_counter() - start


def test_symbols_with_quotes_are_compacted(spark, tmp_path):
    path = f"{tmp_path}/store"
    for version in (1, 2):
        S.upsert(path, bars(spark, version).withColumn("symbol", F.lit("O'X\\")))
    held, _ = state(spark, path)
    S.compact(spark, path, f"{tmp_path}/1")
    after, files = state(spark, path)
    assert after == held and set(files.values()) == {1}
