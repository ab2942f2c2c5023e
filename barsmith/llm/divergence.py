"""How the sources of each language differ in their words, over a vocabulary held in minimal transducers."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.storage import write_step
from barsmith.llm.term_transducer import Transducer, TransducerBuilder

LEAST_DOCUMENTS = 3
LISTED_TERMS = 200
SHARD_TERMS = 1_000_000
# Transducers that go to all tasks at once; a larger vocabulary takes several passes over the texts.
TABLE_BYTES = 128 * 2 ** 20
COUNTERS_AT_ONCE = 1_000_000
# Terms and sources of one comparison.
BLOCK_TERMS = 4096
TILE_SOURCES = 256

# Terms are runs of letters and characters beyond ASCII, A-Z in lower case; everything else separates.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_TABLE = "edges binary, targets binary, skips binary, ends binary"


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_FOLD).split()


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a language each term stands, counted before anything is shuffled."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                ["lang", "term", "texts"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
            counts[lang].update(set(terms(text.as_py())))
            if len(counts[lang]) > COUNTERS_AT_ONCE:
                yield from flush()
    yield from flush()


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transducers of a task's ascending keys, at most ``SHARD_TERMS`` each."""
    def row(builder: TransducerBuilder, first: bytes) -> pa.RecordBatch:
        table = builder.finish()
        arrays = [table.edges, table.targets, table.skips, table.ends]
        return pa.RecordBatch.from_arrays(
            [pa.array([first], pa.binary()), pa.array([builder.keys], pa.int64()), *[pa.array([x.tobytes()], pa.binary()) for x in arrays]],
            ["first", "terms", "edges", "targets", "skips", "ends"])

    builder, first = TransducerBuilder(), b""
    for batch in batches:
        for key in batch.column(0).to_pylist():
            if builder.keys == SHARD_TERMS:
                yield row(builder, first)
                builder = TransducerBuilder()
            first = key if not builder.keys else first
            builder.add(key)
    if builder.keys:
        yield row(builder, first)


class Vocabulary:
    """Some transducers with the ordinal of each one's first key."""

    def __init__(self, parts: list[tuple[int, Transducer]]):
        self.parts = parts

    def ordinals(self, lang: str, words: list[bytes]) -> np.ndarray:
        found = np.full(len(words), -1, np.int64)
        for start, table in self.parts:
            own = table.ordinals(lang.encode() + b"\0", words)
            found = np.where(own >= 0, own + start, found)
        return found

    def term(self, ordinal: int) -> str:
        start, table = max((part for part in self.parts if part[0] <= ordinal), key=lambda part: part[0])
        return table.key(ordinal - start).rpartition(b"\0")[2].decode("utf-8", "replace")


@dataclass(frozen=True)
class Part:
    """Neighbouring shards that fit ``TABLE_BYTES`` together, and the ordinals of their terms."""

    first: bytes
    last: bytes
    size: int
    start: int
    end: int


def _parts(shards: DataFrame) -> list[Part]:
    parts: list[Part] = []
    start = 0
    for first, terms, size in shards.select("first", "terms", F.octet_length("edges") * 2).sort("first").collect():
        first, end = bytes(first), start + terms
        if parts and parts[-1].size + size <= TABLE_BYTES:
            parts[-1] = replace(parts[-1], last=first, size=parts[-1].size + size, end=end)
        else:
            parts.append(Part(first, first, size, start, end))
        start = end
    return parts


@contextmanager
def _shared_vocabulary(spark: SparkSession, shards: DataFrame, part: Part) -> Iterator[Broadcast]:
    """The part's transducers in all tasks, for as long as they are needed."""
    tables, start = [], part.start
    for row in shards.where(F.col("first").between(F.lit(part.first), F.lit(part.last))).sort("first").collect():
        tables.append((start, Transducer(np.frombuffer(row["edges"], np.int64), np.frombuffer(row["targets"], np.int32),
                                         np.frombuffer(row["skips"], np.int64), np.frombuffer(row["ends"], bool))))
        start += row["terms"]
    shared = spark.sparkContext.broadcast(Vocabulary(tables))
    try:
        yield shared
    finally:
        shared.destroy()


def _recount(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                ordinals = vocabulary.value.ordinals(lang, list(found))
                kept = ordinals >= 0
                n = int(kept.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(ordinals[kept]),
                     pa.array(np.fromiter(found.values(), np.int64, len(found))[kept])], ["lang", "source", "ordinal", "n"])
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                group = counts[lang, source]
                held -= len(group)
                group.update(terms(text.as_py()))
                held += len(group)
                if held > COUNTERS_AT_ONCE:
                    yield from flush()
                    held = 0
        yield from flush()

    return run


def _name(vocabulary):
    """Terms in place of their ordinals."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = pa.array([vocabulary.value.term(x) for x in batch.column("ordinal").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], items, *batch.columns[3:]], ["lang", "source", "item", "value", "rank"])

    return run


def _share(count: str, total: str) -> Column:
    """1 + floor(10^9 * (count + 1) / total), exactly."""
    return F.expr(f"1 + (cast(1000000000 as decimal(10,0)) * ({count} + 1)) div {total}")


def _excess(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _compare_block(block: pa.Table) -> pa.Table:
    """Divergence of every source of one tile from every source of another, over one block of terms."""
    rows = block.to_pylist()
    places = {x: at for at, x in enumerate(sorted({x for row in rows for x in row["ordinals"] or ()}))}

    def shares(side: str) -> tuple[list[str], np.ndarray]:
        own = [row for row in rows if row[side]]
        # The last column stands for each term of the block that no source here has.
        counts = np.zeros((len(own), len(places) + 1), object)
        for line, row in zip(counts, own, strict=True):
            line[[places[x] for x in row["ordinals"] or ()]] = row["counts"] or []
        totals = np.array([[max(row["total"], 1)] for row in own], object).reshape(-1, 1)
        return [row["source"] for row in own], (1 + 10 ** 9 * (counts + 1) // totals).astype(np.int64)

    sources, p = shares("left")
    others, q = shares("right")
    absent = rows[0]["terms"] - len(places)
    found = [], [], []
    for source, line in zip(sources, p, strict=True):
        excess = (line - q) ** 2 // q
        sums = excess[:, :-1].sum(1) + absent * excess[:, -1]
        found[0].extend([source] * len(others))
        found[1].extend(others)
        found[2].extend(sums.tolist())
    n = len(found[0])
    return pa.table([pa.array([rows[0]["lang"]] * n, pa.string()), pa.array(found[0], pa.string()), pa.array(found[1], pa.string()),
                     pa.array(found[2], pa.int64())], ["lang", "source", "item", "value"])


def _source_pairs(groups: DataFrame, cells: DataFrame, kept: DataFrame) -> DataFrame:
    """The divergence of every source from every other of its language, summed over all kept terms.

    Terms are compared in blocks and sources in tiles, so that a task holds one block of two tiles.
    """
    block = F.floor(F.col("ordinal") / BLOCK_TERMS).alias("block")
    blocks = kept.groupBy("lang", block).agg(F.count("*").alias("terms"))
    lists = cells.groupBy("lang", "source", block).agg(F.collect_list(F.struct("ordinal", "n")).alias("cells")).select(
        "lang", "source", "block", F.col("cells.ordinal").alias("ordinals"), F.col("cells.n").alias("counts"))
    tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE_SOURCES).cast("int").alias("tiles"))
    placed = (groups.join(tiles, "lang").withColumn("tile", F.pmod(F.hash("source"), "tiles"))
              .join(blocks, "lang", "left").na.fill(0, ["terms"]).na.fill(-1, ["block"])
              .join(lists, ["lang", "source", "block"], "left"))
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    # A source meets its own tile once, in both roles.
    meetings = F.flatten(F.transform(every, lambda other: F.when(other == F.col("tile"), F.array(
        F.struct(other.alias("a"), other.alias("b"), F.lit(True).alias("left"), F.lit(True).alias("right")))).otherwise(F.array(
            F.struct(F.col("tile").alias("a"), other.alias("b"), F.lit(True).alias("left"), F.lit(False).alias("right")),
            F.struct(other.alias("a"), F.col("tile").alias("b"), F.lit(False).alias("left"), F.lit(True).alias("right"))))))
    sent = placed.select("lang", "source", "block", "terms", "total", "ordinals", "counts", F.explode(meetings).alias("m")).select(
        "lang", "source", "block", "terms", "total", "ordinals", "counts", "m.*")
    compared = sent.groupBy("lang", "block", "a", "b").applyInArrow(_compare_block, "lang string, source string, item string, value long")
    return compared.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(spark: SparkSession, docs: DataFrame, folder: str, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source") -> DataFrame:
    """How each source's words differ from its language's other sources, and which terms set it apart.

    A language keeps the terms that stand in at least three of its documents. They are sorted and built into
    transducers, through which the texts stream again: the transducer gives a term's ordinal in
    lexicographic order, under which it is counted and which breaks ties. A term's share of a source or
    language is p = 1 + floor(10^9 (count + 1) / (N + V)), N and V being the numbers of kept occurrences there and of
    kept terms, and p exceeds another share q by floor((p - q)^2 / q).

    Rows of part ``pair`` have every other source as ``item`` and the sum over all kept terms as ``value``; rows of
    part ``term`` have the 200 terms whose share exceeds the language's most. ``rank`` orders each part from the
    largest value, ties by ``item``.

    Null texts, languages and sources count as empty; repeated rows each count; a source without terms is compared
    all the same; an empty table gives no rows; other columns are ignored. Intermediate tables go to ``folder``.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    found = (texts.mapInArrow(_document_counts, "lang string, term binary, texts long").groupBy("lang", "term")
             .agg(F.sum("texts").alias("texts")).where(F.col("texts") >= LEAST_DOCUMENTS))
    key = F.concat(F.encode("lang", "UTF-8"), F.lit(b"\0"), "term").alias("key")
    shards = write_step(spark, found.select(key).repartitionByRange("key").sortWithinPartitions("key")
                        .mapInArrow(_build, f"first binary, terms long, {_TABLE}"), f"{folder}/vocabulary")
    parts = _parts(shards)
    cells = spark.createDataFrame([], "lang string, source string, ordinal long, n long")
    for part in parts:
        with _shared_vocabulary(spark, shards, part) as vocabulary:
            counted = texts.mapInArrow(_recount(vocabulary), cells.schema)
            counted = counted.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))
            cells = cells.union(write_step(spark, counted, f"{folder}/cells-{part.start}"))

    kept = write_step(spark, cells.groupBy("lang", "ordinal").agg(F.sum("n").alias("lang_n")), f"{folder}/kept")
    langs = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    held = cells.groupBy("lang", "source").agg(F.sum("n").alias("held"))
    groups = (texts.select("lang", "source").distinct().join(held, ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", (F.coalesce("held", F.lit(0)) + F.coalesce("v", F.lit(0))).alias("total"),
                      (F.col("lang_total") + F.col("v")).alias("lang_total")))
    groups = write_step(spark, groups, f"{folder}/groups")

    def ranked(rows: DataFrame, tie: str) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)))

    pairs = ranked(_source_pairs(groups, cells, kept), "item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", "rank")
    shares = (cells.join(kept, ["lang", "ordinal"]).join(groups, ["lang", "source"])
              .select("lang", "source", "ordinal", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q")))
    top = ranked(shares.where("p > q").select("lang", "source", "ordinal", _excess("p", "q").alias("value")), "ordinal")
    top = write_step(spark, top.where(F.col("rank") <= LISTED_TERMS), f"{folder}/terms")

    for part in parts:
        with _shared_vocabulary(spark, shards, part) as vocabulary:
            named = top.where(F.col("ordinal").between(part.start, part.end - 1)).mapInArrow(
                _name(vocabulary), "lang string, source string, item string, value long, rank int")
            rows = write_step(spark, named, f"{folder}/named-{part.start}")
        pairs = pairs.union(rows.select("lang", "source", F.lit("term"), "item", "value", "rank"))
    return pairs
