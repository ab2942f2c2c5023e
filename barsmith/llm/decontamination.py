"""Benchmark passages in documents, found by one automaton over all benchmark windows.

A benchmark too large for one automaton is dealt to several. Each scans the documents in its own job, so that
executors hold one at a time, and their hits are joined back to the texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.schemas import with_id
from barsmith.llm.storage import write_step
from barsmith.session import new_run_folder

WINDOW_WORDS = 13
# Benchmark text for one automaton, which takes about 350 MB in every Python worker.
AUTOMATON_BYTES = 2**19
# Long items are cut into pieces of so many windows.
PIECE_WINDOWS = 5000

# Words are runs of digits, lower-case letters and characters beyond ASCII; everything else separates.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_LOWER = {c: c + 32 for c in range(65, 91)}


def normalise(text: str | None) -> str:
    """Lower-case words with one space before, between and after them; one character per UTF-8 byte."""
    words = (text or "").encode("utf-8", "replace").translate(_FOLD).split()
    return f" {b' '.join(words).decode('latin-1')} " if words else ""


class PassageIndex:
    """Windows of consecutive benchmark words; every process builds the automaton once."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW_WORDS):
        self.items, self.window = items, window

    def __getstate__(self):
        return {"items": self.items, "window": self.window}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        owners: dict[str, set[str]] = {}
        for item_id, text in self.items:
            words = normalise(text).split(" ")[1:-1]
            for at in range(max(1, len(words) - self.window + 1) if words else 0):
                owners.setdefault(f" {' '.join(words[at:at + self.window])} ", set()).add(item_id)
        automaton = ahocorasick.Automaton()
        for passage, ids in owners.items():
            automaton.add_word(passage, (len(passage), passage.count(" ") - 1, frozenset(ids)))
        if owners:
            automaton.make_automaton()
        return automaton

    def find(self, text: str | None) -> tuple[list[tuple[int, int]], list[str]]:
        """Runs of words inside passages, as numbers of their first word and the one behind them, and the items met."""
        folded = normalise(text)
        found = list(self.automaton.iter(folded)) if folded and len(self.automaton) else []
        if not found:
            return [], []
        spaces = np.flatnonzero(np.frombuffer(folded.encode("latin-1"), np.uint8) == 32)
        first = np.searchsorted(spaces, [end - length + 1 for end, (length, _, _) in found]).tolist()
        runs = [(at, at + n) for at, (_, (_, n, _)) in zip(first, found, strict=True)]
        return join_runs(runs), sorted(set().union(*[ids for _, (_, _, ids) in found]))


def join_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in as few runs as possible."""
    joined: list[tuple[int, int]] = []
    for first, end in sorted(runs):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((first, end))
    return joined


def describe(text: str | None, runs: list[tuple[int, int]]) -> tuple[int, int, list[dict]]:
    """Number of words, of words inside ``runs``, and the runs' places in ``text``."""
    n_words = max(0, normalise(text).count(" ") - 1)
    if not runs:
        return n_words, 0, []
    places = [m.span() for m in WORD.finditer(text.translate(_LOWER))]
    passages = [{"start": places[first][0], "end": places[end - 1][1]} for first, end in runs]
    return n_words, sum(end - first for first, end in runs), passages


def _benchmark_pieces(benchmark: DataFrame, window: int) -> DataFrame:
    """Items cut so that each window of words lies in exactly one piece, whatever an item's length."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(PIECE_WINDOWS))
    return (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.regexp_extract_all(lower, F.lit(WORD.pattern), F.lit(0)).alias("words"))
            .where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("at"))
            .select("item_id", F.array_join(F.slice("words", F.col("at") + 1, PIECE_WINDOWS + window - 1), " ").alias("piece"))
            .distinct())


_RUNS = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
_PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _described(ids: pa.Array, texts: pa.Array, found: list[tuple[list[tuple[int, int]], list[str]]]) -> pa.RecordBatch:
    rows = [describe(text.as_py(), runs) for text, (runs, _) in zip(texts, found, strict=True)]
    words, hits, passages = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(words, pa.int64()), pa.array(hits, pa.int64()),
         pa.array([items for _, items in found], pa.list_(pa.string())), pa.array(passages, _PASSAGES)],
        ["id", "n_words", "n_hit", "items", "passages"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            window: int = WINDOW_WORDS) -> DataFrame:
    """Per input row its id, n_words, n_hit (words inside benchmark passages), items and passages.

    A passage is any occurrence of ``window`` consecutive words of an item, or of a whole
    shorter item. ``passages`` holds code-point offsets in the original text, end
    exclusive. Null and empty texts have no words; items without words match nothing;
    repeated rows are each kept; other columns are ignored. For every ``AUTOMATON_BYTES`` of
    benchmark text the documents are scanned once.
    """
    spark = docs.sparkSession
    pieces = _benchmark_pieces(benchmark, window)
    automata = -(-(pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 1) // AUTOMATON_BYTES)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = with_id(rows, "n_words long, n_hit long, items array<string>, passages array<struct<start:int,end:int>>")

    def index(number: int) -> Broadcast[PassageIndex]:
        dealt = pieces.where(F.pmod(F.xxhash64("item_id", "piece"), F.lit(automata)) == number)
        return spark.sparkContext.broadcast(PassageIndex([tuple(row) for row in dealt.collect()], window))

    if automata == 1:
        only = index(0)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _described(batch.column(0), batch.column(1), [only.value.find(text.as_py()) for text in batch.column(1)])

        return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)

    rows = rows.withColumn("key", F.sha2("text", 256))
    folder = new_run_folder(spark, "benchmark-hits")
    parts = [_write_hits(rows, index(number), f"{folder}/{number}") for number in range(automata)]
    hits = (reduce(DataFrame.unionAll, parts).groupBy("key").agg(F.collect_set(F.struct("runs", "items")).alias("hits"))
            .select("key", F.flatten("hits.runs").alias("runs"), F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [join_runs([(run["first"], run["end"]) for run in found or []]) for found in batch.column(2).to_pylist()]
            items = [found or [] for found in batch.column(3).to_pylist()]
            yield _described(batch.column(0), batch.column(1), list(zip(runs, items, strict=True)))

    return (rows.join(hits, "key", "left").select("id", "text", "runs", "items")
            .mapInArrow(merge, schema).withColumnRenamed("id", id_col))


def _write_hits(rows: DataFrame, index: Broadcast[PassageIndex], path: str) -> DataFrame:
    """What one automaton finds, by the texts' keys; frees the automaton."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, *index.value.find(text.as_py())) for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)]
            keys, runs, items = zip(*[row for row in found if row[1]], strict=True) if any(row[1] for row in found) else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array([[{"first": a, "end": b} for a, b in own] for own in runs], _RUNS),
                 pa.array(items, pa.list_(pa.string()))], ["key", "runs", "items"])

    hits = rows.select("key", "text").mapInArrow(scan, "key string, runs array<struct<first:int,end:int>>, items array<string>")
    written = write_step(rows.sparkSession, hits, path)
    index.destroy()
    return written


def is_contaminated(n_hit, n_words):
    """At least one word in twenty stands inside a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
