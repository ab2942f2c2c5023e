"""Properties: decoding undoes encoding; results do not depend on row order or partitioning."""

import datetime as dt
import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith.operators import messages as M
from barsmith.operators import payloads as PL
from barsmith.schemas import MESSAGE_SCHEMA, WIRE_FIELDS

FIELD_TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[FIELD_TEXT] * len(WIRE_FIELDS)), min_size=1, max_size=6))
def test_decode_undoes_encode(spark, records):
    rows = [("IBM",) + rec for rec in records]
    df = spark.createDataFrame(rows, "request_symbol string, " + ", ".join(f"{f} string" for f in WIRE_FIELDS))
    encoded = PL.encode(df)
    messages = encoded.select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded = M.decode(messages).select(*WIRE_FIELDS).collect()
    assert sorted(map(tuple, decoded), key=repr) == sorted(records, key=repr)


def _messages(n, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for offset in range(n):
        minute = rnd.randrange(30)
        stamp = f"2024-05-0{1 + minute % 3} 09:{minute:02d}:00"
        # Made-up wire records for the test (invented prices).
        rec = {"id": f"id{minute}", "timestamp": stamp, "open": "1", "high": "2", "low": "0.5",
               "close": str(rnd.randrange(100)), "volume": rnd.choice(["", "5", None]),
               "symbol": rnd.choice(["IBM", "ibm"]), "time_zone": "US/Eastern"}
        rows.append(("IBM_topic", rnd.randrange(2), offset, None, json.dumps(rec).encode(),
                     base + dt.timedelta(seconds=rnd.randrange(5)), 0))
    return rows


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=0, max_value=10_000))
def test_ingest_ignores_order_partitioning_and_replays(spark, seed):
    rows = _messages(60, seed)
    wl = spark.createDataFrame([("IBM",)], "symbol string")
    expected = sorted(map(tuple, M.ingest_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), wl).collect()))
    shuffled = rows + rows[:10]
    random.Random(seed).shuffle(shuffled)
    again = spark.createDataFrame(shuffled, MESSAGE_SCHEMA).repartition(7)
    assert sorted(map(tuple, M.ingest_batch(again, wl).collect())) == expected
    halves = [spark.createDataFrame(rows[:30], MESSAGE_SCHEMA), spark.createDataFrame(rows[30:], MESSAGE_SCHEMA)]
    merged = M.latest_versions(M.ingest_batch(halves[0], wl).unionByName(M.ingest_batch(halves[1], wl)))
    assert sorted(map(tuple, merged.collect())) == expected


NUMBER_TEXT = st.from_regex(r"\A[ \t\n]{0,2}[+-]?([0-9]{1,12}(\.[0-9]{0,8})?|\.[0-9]{1,8})([eE][+-]?[0-9]{1,3})?[ \t\n]{0,2}\Z")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_number_texts_match_python_float(spark, texts):
    import math

    from barsmith.functions.numbers import coerce_number

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", coerce_number(F.col("t")).alias("v")).collect()}
    for i, text in enumerate(texts):
        value = float(text.strip())
        expected = value if math.isfinite(value) else None
        assert got[i] == expected, (text, got[i], expected)
