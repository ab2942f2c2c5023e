"""Near-duplicate documents: an exact Jaccard join on word shingles over token-combination prefixes.

Shingles are ordered by their hash. Two sets with a Jaccard similarity of at least 0.8 share at least
0.8 of either, so they share one of the first fifth of their shingles, and ``need`` of them
when that prefix is extended by a tenth of the set. The join narrows down in steps that lose no pair:

1. count in how many texts each prefix shingle stands, and keep those of more than one;
2. drop texts with fewer than ``need`` such shingles;
3. order each text's remaining shingles from rare to frequent and index its shortest sufficient prefix:
   rare shingles alone, frequent ones in pairs;
4. texts that share an index entry, directly or through others, form a neighbourhood;
5. take neighbourhoods apart that passages of many texts hold together, by the rarest fifth of their whole sets;
6. compare whole sets within neighbourhoods, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.storage import write_step

WORDS = 5
# Shingles in more texts than this, and than one text of so many, are frequent.
FREQUENT = 1000
FREQUENT_SHARE = 256
# Neighbourhoods with more sets or more shingles are compared block by block, and every block meets all others.
BLOCK_SETS = 1 << 14
BLOCK_SHINGLES = 1 << 21
# Filters have 2^26 to 2^29 bits (8 to 64 MB), as their values need.
FILTER_BITS = range(26, 30)
BITS_A_VALUE = 8
WORDS_AT_ONCE = 1 << 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the hash base and of its inverse, as long as the longest stretch of text so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, 2 * n), _powers(pow(_BASE, -1, 2 ** 64), 2 * n)


def shingle_hashes(text: str | None) -> np.ndarray:
    """Ascending different 64-bit hashes of all runs of five words; of all words if there are fewer.

    Words end at ASCII white space, and A-Z count as lower case.
    """
    data = b" ".join((text or "").encode("utf-8", "replace").translate(_LOWER).split())
    if not data:
        return np.zeros(0, np.uint64)
    letters = np.frombuffer(data + b" ", np.uint8)
    ends = np.flatnonzero(letters == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(WORDS, len(ends))
    parts = []
    for at in range(0, len(ends) - size + 1, WORDS_AT_ONCE):
        first = starts[at:min(at + WORDS_AT_ONCE, len(ends) - size + 1)]
        last = ends[at + size - 1:at + size - 1 + len(first)]
        piece = letters[first[0]:last[-1]]
        _Tables.reach(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece + np.uint64(1)) * _Tables.up[:len(piece)], out=sums[1:])
        hashed = (sums[last - first[0]] - sums[first - first[0]]) * _Tables.down[first - first[0]]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashed = (hashed ^ (hashed >> np.uint64(shift))) * np.uint64(factor)
        parts.append(hashed ^ (hashed >> np.uint64(31)))
    hashed = np.sort(np.concatenate(parts))
    return hashed[np.concatenate(([True], hashed[1:] != hashed[:-1]))]


def prefix_size(n: int) -> tuple[int, int]:
    """Length of the extended prefix of a set of ``n`` shingles, and how many of it every similar set shares."""
    shared = -(-8 * n // 10)
    return min(n, n - shared + 1 + n // 10), 1 + shared // 10


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *[len(part) for part in parts]])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.int64), *[p.view(np.int64) for p in parts]])))


def _bitmap(spark: SparkSession, values: DataFrame, column: str) -> np.ndarray:
    """A filter that passes every value of the column and few others. It grows with the number of values."""
    size = min(max((BITS_A_VALUE * values.count()).bit_length(), FILTER_BITS[0]), FILTER_BITS[-1])
    bit = F.col(column).bitwiseAND((1 << size) - 1)
    words = (values.select(F.shiftright(bit, 5).alias("at"), F.expr(f"shiftleft(1L, cast({column} & 31 as int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << (size - 5), np.uint32)
    out[words["at"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return out


def _passes(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    bit = (values & np.uint64(32 * len(bitmap) - 1)).astype(np.uint32)
    return (bitmap[bit >> 5] >> (bit & np.uint32(31)) & 1).astype(bool)


def similar_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links between positions that join exactly the sets connected by similarities of at least 0.8.

    Sets outside the largest group so far look for similar ones until none is left that has not;
    sets within one group need no further comparison. A similar set holds one of the rarest fifth of a set's
    shingles, so that only holders of those are compared in full.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    tokens, owners = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    _, token = np.unique(tokens, return_inverse=True)
    order = np.argsort(token, kind="stable")
    holders, counts = owners[order], np.bincount(token)
    starts, bounds = np.concatenate(([0], np.cumsum(counts)[:-1])), np.concatenate(([0], np.cumsum(sizes)))
    matched = np.bincount(owners, weights=counts[token] > 1, minlength=n)
    label, done, links = np.arange(n), matched * 10 < 8 * sizes, []
    # A set that shares most of its tokens is likely to be the one that the others were copied from.
    central = np.argsort(sizes - np.bincount(owners, weights=counts[token] - 1, minlength=n) / n, kind="stable")
    token = token[np.lexsort((counts[token], owners))]
    own = np.zeros(len(counts), bool)

    def ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
        return np.repeat(first - np.concatenate(([0], np.cumsum(length)[:-1])), length) + np.arange(length.sum())

    while True:
        largest = np.bincount(label, minlength=n).argmax()
        waiting = central[~done[central] & (label[central] != largest)]
        if not len(waiting):
            return links
        for x in waiting[:16]:
            done[x] = True
            held = token[bounds[x]:bounds[x + 1]]
            rare = held[:sizes[x] + 1 - -(-8 * sizes[x] // 10)]
            near = np.unique(holders[ranges(starts[rare], counts[rare])])
            near = near[(label[near] != label[x]) & (10 * np.minimum(sizes[near], sizes[x]) >= 8 * np.maximum(sizes[near], sizes[x]))]
            if not len(near):
                continue
            own[held] = True
            both = np.add.reduceat(own[token[ranges(bounds[near], sizes[near])]], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            own[held] = False
            for y in near[180 * both >= 80 * (sizes[x] + sizes[near])]:
                if label[y] != label[x]:
                    links.append((int(x), int(y)))
                    label[label == label[y]] = label[x]


def _different_sets(batches: Iterator[pa.RecordBatch], chosen) -> Iterator[tuple[int, np.ndarray]]:
    """Key and shingles of each different text (``key``, ``text``) whose key passes the broadcast filter ``chosen``."""
    seen: set[int] = set()
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for row in np.flatnonzero(_passes(chosen.value, keys.view(np.uint64))).tolist():
            if (key := int(keys[row])) not in seen:
                seen.add(key)
                yield key, shingle_hashes(batch.column(1)[row].as_py())


def _neighbours(index: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all keys with a common index entry."""
    leads = index.groupBy("entry").agg(F.min("key").alias("lead"), F.max("key").alias("last")).where("lead <> last")
    return index.join(leads.select("entry", "lead"), "entry").select(F.col("key").alias("a"), F.col("lead").alias("b"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """``root`` and the number of ``blocks`` of each neighbourhood."""
    return nodes.groupBy("root").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))


def closer_neighbourhoods(spark: SparkSession, texts: DataFrame, crowded: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` of the smaller neighbourhoods into which the texts of ``crowded`` (``node``) fall.

    Similar sets share four fifths of either. Sets of which other texts hold less are left out, as are most
    that only have a common passage. Ordered from rare to frequent, the others' shared shingles up to the last
    four fifths of the set are their index, so a passage of many texts links only texts that consist of it.
    """
    is_crowded = spark.sparkContext.broadcast(_bitmap(spark, crowded, "node"))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, hashes in _different_sets(batches, is_crowded):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), key)), pa.array(hashes.view(np.int64))], ["key", "token"])

    held = texts.select("key", "text").mapInArrow(shingles, "key long, token long").groupBy("token").agg(
        F.count("*").alias("texts"), F.min("key").alias("least"), F.max("key").alias("last"))
    shared = write_step(spark, held.where("least <> last").select("token", "texts"), f"{folder}/shared-shingles")
    is_shared = spark.sparkContext.broadcast(_bitmap(spark, shared, "token"))

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, hashes in _different_sets(batches, is_crowded):
            need, passing = -(-8 * len(hashes) // 10), hashes[_passes(is_shared.value, hashes)]
            if len(passing) >= need:
                yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([need]), _lists([passing])], ["key", "need", "tokens"])

    rows = texts.select("key", "text").mapInArrow(matched, "key long, need long, tokens array<long>")
    ordered = (rows.select("key", "need", F.explode("tokens").alias("token")).join(shared, "token").groupBy("key", "need")
               .agg(F.sort_array(F.collect_set(F.struct("texts", "token"))).alias("tokens")).where("size(tokens) >= need"))
    entries = F.expr("slice(tokens, 1, cast(size(tokens) - need + 1 as int)).token")
    index = write_step(spark, ordered.select("key", F.explode(entries).alias("entry")), f"{folder}/index")
    is_crowded.destroy()
    is_shared.destroy()
    return connected_components(spark, _neighbours(index), f"{folder}/areas")


def block_places(nodes: DataFrame) -> DataFrame:
    """The pairs of blocks in which each ``node`` of a neighbourhood ``root`` is compared; one for all but very large ones.

    ``n`` is the number of a node's shingles. A set is sent once for every block of its neighbourhood.
    """
    placed = nodes.join(_blocks(nodes), "root").withColumn("own", F.pmod(F.hash("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (placed.select("node", "root", "own", other.alias("other"))
            .select("node", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, folder: str, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Per input row its id, n_shingles and component_id, the smallest id reachable through similar texts.

    ``class`` tells components apart even where ids repeat, and ``text_key`` is the text's hash.

    Texts are similar when their sets of five-word shingles have a Jaccard similarity of at
    least 0.8. Null texts and texts without words have no shingles and are linked with nothing.
    Repeated rows share their component; null ids count as larger than any other; other
    columns are ignored. Ids are integers. Texts and shingles are told apart by 64-bit hashes.
    Intermediate tables go to ``folder``, which every executor reaches.
    """
    def keep(rows: DataFrame, name: str) -> DataFrame:
        return write_step(spark, rows, f"{folder}/{name}")

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("key"),
                        F.col(text_col).cast("string").alias("text"))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if key not in seen:
                    seen.add(key)
                    hashes = shingle_hashes(text.as_py())
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[:prefix_size(len(hashes))[0]].view(np.int64))], ["token"])

    counted = texts.select("key", "text").mapInArrow(prefixes, "token long").groupBy("token").agg(F.count("*").alias("texts"))
    shared = keep(counted.where("texts > 1"), "shared-shingles")
    is_shared = spark.sparkContext.broadcast(_bitmap(spark, shared, "token"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, needs, tokens = [], [], []
            for key, text in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                hashes = shingle_hashes(text.as_py())
                length, need = prefix_size(len(hashes))
                passing = hashes[:length][_passes(is_shared.value, hashes[:length])]
                sizes.append(len(hashes))
                needs.append(need)
                tokens.append(passing if len(passing) >= need and key not in seen else hashes[:0])
                seen.add(key)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                                              pa.array(needs, pa.int32()), _lists(tokens)], ["id", "key", "n", "need", "tokens"])

    measured = keep(texts.mapInArrow(measure, "id long, key long, n long, need int, tokens array<long>"), "documents")

    is_shared.destroy()
    held = measured.where(F.size("tokens") > 0).select("key", "need", F.explode("tokens").alias("token"))
    matched = (held.join(shared, "token").groupBy("key", "need")
               .agg(F.sort_array(F.collect_set(F.struct("texts", "token"))).alias("tokens"))
               .where(F.size("tokens") >= F.col("need")))
    # In proportion to the texts, so that the number of pairs is as well.
    often = max(FREQUENT, measured.count() // FREQUENT_SHARE)
    spare = F.size("tokens") - F.col("need")
    single = F.filter(F.slice("tokens", 1, spare + 1), lambda t: (t["texts"] <= often) | (F.col("need") == 1))
    frequent = F.filter(F.slice("tokens", 1, spare + 2), lambda t: t["texts"] > often)
    pairs = F.flatten(F.transform("frequent", lambda a, i: F.transform(
        F.slice("frequent", i + 2, F.size("frequent")), lambda b: F.xxhash64(a["token"], b["token"]))))
    index = keep(matched.select("key", F.transform(single, lambda t: t["token"]).alias("single"), frequent.alias("frequent"))
                 .select("key", F.explode(F.concat("single", pairs)).alias("entry")), "index")
    areas = keep(connected_components(spark, _neighbours(index), f"{folder}/areas"), "neighbourhoods")
    sizes = measured.groupBy(F.col("key").alias("node")).agg(F.first("n").alias("n"))
    nodes = keep(areas.join(sizes, "node"), "nodes")
    crowded = keep(nodes.join(_blocks(nodes).where("blocks > 1"), "root", "left_semi").select("node", "n"), "crowded")
    if not crowded.isEmpty():
        closer = closer_neighbourhoods(spark, texts, crowded, f"{folder}/closer").join(crowded, "node")
        nodes = keep(nodes.join(crowded, "node", "left_anti").unionByName(closer), "closer-nodes")
    is_near = spark.sparkContext.broadcast(_bitmap(spark, nodes, "node"))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, hashes in _different_sets(batches, is_near):
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), _lists([hashes])], ["node", "tokens"])

    def compare(block: pa.Table) -> pa.Table:
        keys, first = np.unique(block["node"].to_numpy(), return_index=True)
        column = block["tokens"].combine_chunks()
        ends, values = column.offsets.to_numpy(), column.values.to_numpy()
        links = similar_links([values[ends[i]:ends[i + 1]] for i in first.tolist()])
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table([pa.array(keys[a]), pa.array(keys[b])], ["a", "b"])

    placed = block_places(nodes)
    sets = texts.select("key", "text").mapInArrow(whole_sets, "node long, tokens array<long>")
    links = keep(sets.join(placed, "node").groupBy("root", "low", "high").applyInArrow(compare, "a long, b long"), "links")
    is_near.destroy()

    classes = connected_components(spark, links, f"{folder}/classes").withColumnsRenamed({"node": "key", "root": "class"})
    members = keep(measured.select("id", "key", "n").join(classes, "key", "left")
                   .select("id", "key", "n", F.coalesce("class", "key").alias("class")), "members")
    smallest = keep(members.groupBy("class").agg(F.min("id").alias("smallest")), "smallest")
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("smallest"))
    return members.join(smallest, "class").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                                                  component.alias("component_id"), F.col("key").alias("text_key"), "class")


def one_of_each_class(docs: DataFrame, classes: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``classes`` names first: of each class the one with the smallest id.

    Rows that repeat both id and text count once; documents without words all stay.
    """
    place = F.struct(F.coalesce(id_col, F.lit(2 ** 63 - 1)).alias("id"), "text_key")
    loner = F.when(F.col("n_shingles") == 0, F.coalesce(id_col, F.lit(2 ** 63 - 1)))
    first = classes.groupBy("class", loner.alias("loner")).agg(F.min(place).alias("first")).select("first.id", "first.text_key")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(2 ** 63 - 1)).alias("id"),
                       F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_key"))
    return rows.dropDuplicates(["id", "text_key"]).join(first, ["id", "text_key"], "left_semi").select("row.*")
