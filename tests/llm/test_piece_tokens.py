"""SentencePiece ids and texts against the library's own."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from barsmith.llm import piece_tokens
from barsmith.llm.piece_tokens import PieceTokenizer, decode_pieces, encode_pieces, load_tokenizer

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def own_ids(tokenizer, text):
    return np.frombuffer(tokenizer.encode(text), np.int32).tolist()


@pytest.mark.parametrize("remembered", [500_000, 3])
def test_ids_equal_the_librarys(library, monkeypatch, remembered):
    monkeypatch.setattr(piece_tokens, "REMEMBERED_WORDS", remembered)
    tokenizer = PieceTokenizer(open(MODEL, "rb").read())
    rng = random.Random(1)
    pieces = list(tokenizer.pieces)

    def part():
        other = chr(rng.choice([32, 32, 10, 0, 0x2581, 0x4E00, 0x1F600, 0x301, rng.randrange(1, 0x3000)]))
        return rng.choice(pieces) if rng.random() < 0.6 else other

    for _ in range(3000):
        text = "".join(part() for _ in range(rng.randint(0, 8)))
        assert own_ids(tokenizer, text) == library.encode(text)


def test_common_words_stay_remembered(monkeypatch):
    monkeypatch.setattr(piece_tokens, "REMEMBERED_WORDS", 10)
    tokenizer = PieceTokenizer(open(MODEL, "rb").read())
    taken_apart, split = [], tokenizer.split
    monkeypatch.setattr(tokenizer, "split", lambda word: taken_apart.append(word) or split(word))
    for other in "abcdefghijklmnopqrstuvwxyz":
        tokenizer.encode(f"common {other}{other}, common.\ncommon")
    assert taken_apart.count("▁common") == 1


def test_long_runs(library):
    tokenizer = PieceTokenizer(open(MODEL, "rb").read())
    for text in ("a" * 100_000, " " * 50_001 + "b", "<s></s><unk><0x0A>", "12,345.67 ▁▁x"):
        assert own_ids(tokenizer, text) == library.encode(text)


def test_rows_and_round_trip(spark, documents, library):
    texts = [None, "", "Hello  world\n", "Hello  world\n", " \x00é𝄞", "word " * 30_000]
    tokenizer = load_tokenizer(spark, MODEL)
    encoded = encode_pieces(documents(texts), tokenizer)
    assert [(r.doc_id, r.ids) for r in encoded.sort("doc_id").collect()] == [
        (i, library.encode(text or "")) for i, text in enumerate(texts)]
    decoded = decode_pieces(encoded, tokenizer)
    assert [r.decoded for r in decoded.sort("doc_id").collect()] == [text or "" for text in texts]
    assert encode_pieces(documents(["a"]).limit(0), tokenizer).count() == 0


def test_ids_that_are_no_text(spark):
    rows = spark.createDataFrame([(1, None), (2, [3 + 0xC3]), (3, [])], "id long, ids array<int>")
    got = decode_pieces(rows, load_tokenizer(spark, MODEL))
    assert {r.id: r.decoded for r in got.collect()} == {1: "", 2: "�", 3: ""}
