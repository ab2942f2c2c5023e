"""Term transducers against sorted lists, and the divergence of sources against plain counting."""

import random
import re
from collections import Counter

import pytest

from barsmith.llm import divergence
from barsmith.llm.divergence import source_divergence
from barsmith.llm.term_transducer import TransducerBuilder


@pytest.mark.parametrize("seed", range(5))
def test_ordinals_are_places_in_the_sorted_list(seed):
    rng = random.Random(seed)
    keys = sorted({bytes(rng.choices(b"ab\x00\xff", k=rng.randint(0, 6))) for _ in range(10 ** (seed % 4))})
    builder = TransducerBuilder()
    for key in keys:
        builder.add(key)
    table = builder.finish()
    assert [table.key(i) for i in range(len(keys))] == keys
    words = [*keys, b"c", b"a" * 50]
    assert table.ordinals(b"", words).tolist() == [keys.index(word) if word in keys else -1 for word in words]
    prefixed = [key[1:] for key in keys if key[:1] == b"a"]
    assert table.ordinals(b"a", prefixed).tolist() == [keys.index(b"a" + word) for word in prefixed]
    assert set(table.ordinals(b"zz", words)) == {-1}


def test_equal_endings_share_states():
    builder = TransducerBuilder()
    for key in (b"bake", b"baked", b"take", b"taked"):
        builder.add(key)
    assert len(builder.finish().ends) == 6


def plain(rows, listed):
    counts, langs, texts = {}, {}, {}
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts.setdefault((lang, source), Counter()).update(words)
        langs.setdefault(lang, Counter()).update(words)
        texts.setdefault(lang, Counter()).update(set(words))
    kept = {lang: sorted((t for t, n in own.items() if n >= 3), key=str.encode) for lang, own in texts.items()}

    def shares(own, terms):
        total = sum(own[t] for t in terms) + len(terms)
        return {t: 1 + 10 ** 9 * (own[t] + 1) // total for t in terms}

    out = []
    for (lang, source), own in counts.items():
        p, q = shares(own, kept[lang]), shares(langs[lang], kept[lang])
        pairs = []
        for (other_lang, other), others in counts.items():
            if other_lang == lang and other != source:
                r = shares(others, kept[lang])
                pairs.append((other, sum((p[t] - r[t]) ** 2 // r[t] for t in kept[lang])))
        terms = [(t, (p[t] - q[t]) ** 2 // q[t]) for t in kept[lang] if own[t] and p[t] > q[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            ordered = sorted(found, key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)
                    if part == "pair" or rank <= listed]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_divergence_equals_plain_counting(spark, folder, monkeypatch, small):
    if small:
        for name, value in {"SHARD_TERMS": 9, "TABLE_BYTES": 3000, "COUNTERS_AT_ONCE": 5, "BLOCK_TERMS": 8, "TILE_SOURCES": 2,
                            "LISTED_TERMS": 4}.items():
            monkeypatch.setattr(divergence, name, value)
    rng = random.Random(2)

    def word():
        return rng.choice(["", "É", "Z"]) + "".join(rng.choices("aBc𝄞", k=rng.randint(1, 3)))

    rows = [(" ".join(word() + rng.choice(["", ",", "3"]) for _ in range(rng.randint(0, 30))), rng.choice(["de", "en", None, "d"]),
             rng.choice(["s1", "s2", "s3", "", None, "ü"])) for _ in range(150)]
    rows += [(None, "de", "silent"), ("", "fr", "a"), ("once", "fr", "b"), ("one " * 50_000, "en", "s1"), *rows[:5]]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, item int")
    got = sorted(tuple(r) for r in source_divergence(spark, docs, folder).collect())
    assert got == plain(rows, divergence.LISTED_TERMS)


def test_table_without_rows(spark, folder):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence(spark, docs, folder).count() == 0
