"""Vector search and near duplicates against plain comparisons of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import near_duplicates, vector_search
from barsmith.llm.components import connected_components
from barsmith.llm.near_duplicates import block_places, closer_neighbourhoods, near_duplicate_classes, one_of_each_class, shingle_hashes, similar_links
from barsmith.llm.vector_search import top_k


@pytest.mark.parametrize("small_parts", [False, True])
def test_top_k_equals_a_plain_search(spark, monkeypatch, small_parts):
    if small_parts:
        monkeypatch.setattr(vector_search, "PIVOTS", 7)
        monkeypatch.setattr(vector_search, "QUERIES_PER_GROUP", 5)
        monkeypatch.setattr(vector_search, "ROWS_PER_BLOCK", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8)) * 3
    vectors = [(i, (centres[i % 6] + rng.normal(size=8) * 0.2).round(2).tolist()) for i in range(300)]
    vectors += [(i, [1.0] * 8) for i in range(300, 340)]
    odd = [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8), (1200, []), (1250, [2.0])]
    rows = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in top_k(rows, F.col("vec_id") % 50 == 0).collect())
    whole = {i: np.zeros(8, np.int64) for i, _ in [*vectors, (1200, 0), (1250, 0)]}
    for i, v in [*vectors, (1250, [2.0])]:
        whole[i][:len(v)] = np.floor(np.array(v, np.float32).astype(float) * 256)
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(expected)


def test_rows_that_share_the_querys_id_hide_no_neighbour(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PIVOTS", 20)
    rows = [(0, [9.0 + i / 8, 0.0]) for i in range(8)] + [(i, [-float(i), 1.0]) for i in range(1, 30)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == sorted((rank, rank) for rank in range(1, 6) for _ in range(8))


def test_top_k_of_few_rows(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 131072)]
    assert top_k(rows.limit(0), F.lit(True)).count() == top_k(rows, F.lit(False)).count() == 0


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def corpus(rng, groups=12):
    def word():
        return "".join(rng.choices("abcdefg", k=4))

    common = [word() for _ in range(40)]
    texts = [None, "", "  ", "One two", "one  TWO", "x"]
    for _ in range(groups):
        base = [word() for _ in range(rng.randint(3, 160))] + (common if rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + rng.choice(["", "\n"]))
    return texts


@pytest.mark.parametrize("seed, frequent", [(5, 1000), (6, 3)])
def test_classes_equal_all_pairs(spark, documents, folder, monkeypatch, seed, frequent):
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    texts = corpus(random.Random(seed))
    docs = documents(texts)
    found = near_duplicate_classes(spark, docs, folder)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}
    assert got == {i: (len(shingles(texts[i])), root) for i, root in enumerate(classes(texts))}
    kept = one_of_each_class(docs.union(docs), found)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes(texts)))


def test_empty_table_has_no_classes(spark, documents, folder):
    assert near_duplicate_classes(spark, documents(["a"]).limit(0), folder).count() == 0


def test_long_texts_are_hashed_piece_by_piece(monkeypatch):
    rng = random.Random(7)
    text = " ".join(str(rng.randrange(50)) for _ in range(3000))
    whole = shingle_hashes(text)
    monkeypatch.setattr(near_duplicates, "WORDS_AT_ONCE", 11)
    assert np.array_equal(shingle_hashes(text), whole) and len(whole) == len(shingles(text))


def test_links_join_chains_of_similar_sets():
    sets = [np.arange(i, i + 40, dtype=np.int64) for i in range(0, 60, 4)] + [np.arange(500, 540, dtype=np.int64)]
    label = list(range(len(sets)))
    for a, b in similar_links(sets):
        label = [label[a] if x == label[b] else x for x in label]
    assert len(set(label)) == 2


def test_sets_of_a_large_neighbourhood_are_sent_once_while_they_fit(spark):
    nodes = spark.range(5000).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("root"), F.lit(100).cast("long").alias("n"))
    assert block_places(nodes).count() == 5000
    assert block_places(nodes.withColumn("n", F.lit(1000).cast("long"))).count() == 3 * 5000


def test_a_common_passage_holds_no_neighbourhood_together(spark, folder):
    """Invented texts that end with one passage; every tenth has a near copy."""
    def text(i, last):
        return " ".join([*(f"w{i}x{j}" for j in range(30)), last, *(f"common{j}" for j in range(12))])

    rows = [(i, text(i, "a")) for i in range(100)] + [(1000 + i, text(i, "b")) for i in range(0, 100, 10)]
    texts = spark.createDataFrame(rows, "key long, text string")
    found = closer_neighbourhoods(spark, texts, texts.select(F.col("key").alias("node")), folder).collect()
    assert sorted((r.root, r.node) for r in found) == sorted((i, i + more) for i in range(0, 100, 10) for more in (0, 1000))


def test_filters_grow_with_their_values(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FILTER_BITS", range(10, 20))
    values = spark.range(5000).select(F.xxhash64("id").alias("token"))
    others = np.random.default_rng(9).integers(0, 2 ** 63, 100_000, np.uint64)
    assert near_duplicates._passes(near_duplicates._bitmap(spark, values, "token"), others).mean() < 0.15


def test_components(spark, folder):
    rng = random.Random(8)
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 100)] + [(200, 200 + i) for i in range(1, 30)]
    rng.shuffle(chain)
    got = connected_components(spark, spark.createDataFrame(chain, "a long, b long"), folder)
    expected = {i: 0 for i in range(61)} | {200 + i: 200 for i in range(30)}
    rows = got.collect()
    assert len(rows) == len(expected) and {r.node: r.root for r in rows} == expected
