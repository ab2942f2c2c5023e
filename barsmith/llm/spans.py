"""Character spans of pattern matches, built from native column functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,text:string>>"


def match_spans(text: Column, pattern: str) -> Column:
    """Every leftmost non-overlapping match of ``pattern`` with its code-point offsets (end exclusive).

    The text between two matches and the matches themselves alternate, so running
    lengths over both give the offsets. Texts without a match cost one search.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPAN_TYPE})").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    spans = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.expr(f"cast(array() as {SPAN_TYPE})"))


def span_list(findings: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined in the given order."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def count_of(findings: Column, kind: str) -> Column:
    return F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("long")
