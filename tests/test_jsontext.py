"""Strict reading of JSON objects. All texts are made up."""

import pytest
from pyspark.sql import functions as F

from barsmith.functions.jsontext import json_object

GOOD = {
    '{"id":": 5,","open":1.50}': (": 5,", "1.50"),
    '{"id":"a\\"b: 7,","open":-1.20e+5}': ('a"b: 7,', "-1.20e+5"),
    '\n\t{"id" : 5 }\n': ("5", None),
    '{"id":"NaN","open":null}': ("NaN", None),
    '{"id":"' + "a1" * 30_000 + '","open":3}': ("a1" * 30_000, "3"),
    "{}": (None, None),
}
BAD = ['{"id":"x"}]', '{"id":"x"}}', '{"id":"x"} x', '{"id":"x"},{"id":"y"}', '{"id":NaN}', "{'id':'x'}", '{"id":01}',
       '{"id":1.5.2}', '{"id":"x",}', '{"id":"x"', '[{"id":"x"}]', "null", "5", "", None]


@pytest.mark.parametrize("kind", ["struct<id:string,open:string>", "map<string,string>"])
def test_only_whole_objects_are_read(spark, kind):
    rows = spark.createDataFrame([(t,) for t in [*GOOD, *BAD]], "t string").select(json_object(F.col("t"), kind).alias("v"))
    got = [r.v for r in rows.collect()]
    if kind.startswith("map"):
        assert [(v.get("id"), v.get("open")) for v in got[:len(GOOD)]] == list(GOOD.values())
    else:
        assert [tuple(v) for v in got[:len(GOOD)]] == list(GOOD.values())
    assert got[len(GOOD):] == [None] * len(BAD)
