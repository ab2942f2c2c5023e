"""Language, contamination and mixing on small invented texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barsmith.llm import decontamination, language
from barsmith.llm.decontamination import PassageIndex, describe, find_benchmark_passages
from barsmith.llm.mixing import fit_rates, learn_domains

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "und", "ich", "ter"], "cc": ["eau", "oux", "que", "ent"]}


def invented(lang, rng, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, invented(lang, rng), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    train, test = rows[:90], rows[90:]
    odd = [(1000, None, "aa"), (1001, "", None), (1002, "123 ?!", None), (1003, "ka " * 200_000, None)]
    schema = "doc_id long, text string, lang string"
    model = language.train(spark.createDataFrame([*train, *odd], schema))
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame([*test, *odd], schema), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in test) == len(test)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "aa"]


def test_pieces_of_long_texts_join_seamlessly(monkeypatch):
    text = "Große Wörter, klein3 und 𝄞 lang" * 40
    whole = np.concatenate(list(language.ngrams(text)))
    monkeypatch.setattr(language, "AT_ONCE", 7)
    assert np.array_equal(np.concatenate(list(language.ngrams(text))), whole)


@pytest.mark.parametrize("n", range(1, 12))
def test_codewords_differ(n):
    codes = language.codewords(n)
    assert len({tuple(row) for row in codes}) == n


def test_model_without_labels_knows_no_language(spark):
    model = language.train(spark.createDataFrame([(1, "x", None)], "doc_id long, text string, lang string"))
    assert model.decode("some text") == ("und", 0.0, False)


def plain_scan(text, items, window):
    def fold(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    words, hit, met = fold(text), set(), set()
    for item, passage in items:
        own = fold(passage)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            part = own[at:at + window]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    met.add(item)
    return len(words), len(hit), sorted(met)


def test_passages_match_a_plain_scan():
    rng = random.Random(2)

    def word():
        return rng.choice(["a", "B", "É", "c3"])

    items = [(str(i), " ".join(word() for _ in range(rng.randint(0, 7)))) for i in range(12)]
    index = PassageIndex(items, window=4)
    for _ in range(200):
        text = "".join(word() + rng.choice([" ", ", ", "\n", "-"]) for _ in range(rng.randint(0, 25)))
        runs, met = index.find(text)
        n_words, n_hit, passages = describe(text, runs)
        assert (n_words, n_hit, met) == plain_scan(text, items, 4)
        assert sum(plain_scan(text[p["start"]:p["end"]], [], 4)[0] for p in passages) == n_hit


def test_a_benchmark_dealt_to_several_automata_gives_the_same_rows(spark, documents, monkeypatch):
    rng = random.Random(4)

    def words(n):
        return " ".join(rng.choice(["a", "B", "É", "c3", "d"]) for _ in range(n))

    items = [(str(i), words(rng.randint(0, 30))) for i in range(20)] + [("long", words(200))]
    docs = documents([None, "", *[words(rng.randint(0, 60)) for _ in range(60)], items[-1][1], items[-1][1]])
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    whole = find_benchmark_passages(docs, benchmark, window=5).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 400)
    monkeypatch.setattr(decontamination, "PIECE_WINDOWS", 7)
    assert find_benchmark_passages(docs, benchmark, window=5).orderBy("doc_id").collect() == whole
    assert [(row.n_words, row.n_hit, row["items"]) for row in whole] == [plain_scan(r.text, items, 5) for r in docs.orderBy("doc_id").collect()]


def test_contamination_of_odd_rows(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three"), (1, "one two three"), (2, None), (3, "...")], "item_id long, text string")
    got = {r.doc_id: r for r in find_benchmark_passages(documents([None, "", "say: One, TWO three!", "one two"]), benchmark).collect()}
    assert [got[i].n_hit for i in range(4)] == [0, 0, 3, 0]
    assert [(p.start, p.end) for p in got[2].passages] == [(5, 19)] and got[2]["items"] == ["1"]
    assert find_benchmark_passages(documents(["one"]), benchmark.limit(0)).first().n_hit == 0


def test_rates_reach_the_target_shares(spark, documents):
    rng = random.Random(3)
    texts = [invented("aa", rng) + (" ### $$$" if i % 4 == 0 else "") for i in range(400)]
    docs = documents([*texts, None, ""])
    labels = spark.createDataFrame([(i, "odd" if i % 4 == 0 else "good") for i in range(200)] + [(None, "odd"), (5, None)],
                                   "doc_id long, domain string")
    model = learn_domains(docs, labels)
    scored = model.score(docs).cache()
    good = {r.doc_id: r.posteriors[model.domains.index("good")] for r in scored.collect()}
    assert all((good[i] > 0.5) == (i % 4 != 0) for i in range(200, 400))
    rate, reached = fit_rates(scored, [0.9, 0.1])
    assert np.allclose(reached, [0.9, 0.1], atol=1e-3)
    assert scored.select(F.min(rate)).first()[0] >= 0 and scored.count() == 402
    assert fit_rates(scored.limit(0), [0.5, 0.5])[1] == [0.0, 0.0]
    with pytest.raises(ValueError):
        learn_domains(docs, labels.limit(0))


def scored_documents(spark, *kinds):
    """Documents of 100 tokens, so many of each kind with the same posteriors."""
    rows = [(100, posteriors) for count, posteriors in kinds for _ in range(count)]
    return spark.createDataFrame(rows, "tokens long, posteriors array<double>").cache()


def test_scarce_domains_stay_below_their_targets(spark):
    docs = scored_documents(spark, (980, [1.0, 0.0, 0.0]), (18, [0.0, 1.0, 0.0]), (2, [0.0, 0.0, 1.0]))
    rate, reached = fit_rates(docs, [0.94, 0.05, 0.01])
    assert docs.select(F.min(rate)).first()[0] == 1
    assert np.allclose(reached, [0.98, 0.018, 0.002])


def test_targets_are_met_or_warned_of(spark):
    docs = scored_documents(spark, (900, [0.995, 0.001, 0.004]), (60, [0.1, 0.85, 0.05]), (30, [0.3, 0.1, 0.6]), (10, [0.01, 0.01, 0.98]))
    rate, reached = fit_rates(docs, [0.94, 0.05, 0.01])
    assert np.all(np.array(reached[1:]) <= [0.0502, 0.0102])
    assert docs.where("posteriors[0] > 0.9").select(F.min(rate)).first()[0] == 1
    assert np.allclose(fit_rates(docs, [0.94, 0.05, 0.01], total=20_000)[1], [0.94, 0.05, 0.01], atol=1e-3)
    with pytest.warns(UserWarning, match="no rates were found"):
        fit_rates(scored_documents(spark, (10, [0.8, 0.2])), [0.99, 0.01])


def test_markers_are_words_that_chance_does_not_explain(spark, documents):
    rng = random.Random(5)

    def learnt(n, held):
        texts = [" ".join([invented("aa", rng), *[word for word, ids in held.items() if i in ids]]) for i in range(n)]
        labels = spark.createDataFrame([(i, "odd" if i % 10 == 0 else "good") for i in range(n)], "doc_id long, domain string")
        return learn_domains(documents(texts), labels).shares

    assert "telling" in learnt(100, {"telling": range(0, 80, 10)})
    assert "chance" not in learnt(400, {"chance": {*range(0, 70, 10), *range(1, 131, 10)}})
