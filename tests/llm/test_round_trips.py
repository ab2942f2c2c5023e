"""Token shards and web archives give back exactly what was written."""

import base64
import hashlib
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from barsmith.llm import token_shards
from barsmith.llm.token_shards import ShardReader, SharedTokenizer, ShardWriter, read_token_shards, write_token_shards
from barsmith.llm.warc import encode_record, read_archives, read_records, write_archives


def test_shard_frames_are_read_alone_and_checked():
    out = io.BytesIO()
    out.close, parts = (lambda: None), [np.arange(n, dtype="<u4").tobytes() for n in (3, 0, 1000)]
    writer = ShardWriter(out)
    for doc_id, raw in zip((7, None, -1), parts, strict=True):
        writer.add(doc_id, raw)
    writer.close()
    data = out.getvalue()

    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    reader = ShardReader(File(data))
    assert reader.documents == [7, None, -1]
    assert [reader.read(i) for i in (2, 0, 1)] == [parts[2], parts[0], parts[1]]
    with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True) as stream:
        assert stream.read() == b"".join(parts)
    reader.table = reader.table.copy()
    reader.table[0, 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        reader.read(0)


def test_words_looked_up_once_keep_the_tokenizers_ids(monkeypatch):
    """Small blocks and a short memory, so that words are forgotten, met again and cut off at block borders."""
    monkeypatch.setattr(token_shards, "TEXT_AT_ONCE", 500)
    monkeypatch.setattr(token_shards, "REMEMBERED_WORDS", 100)
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), random.Random(6)
    texts = ["".join(rng.choices("aAbBéÉ.,'! \n\t\v\fJ\u030cΣσ12İß\x01", k=rng.randint(0, 40))) for _ in range(2000)]
    with open(path, encoding="utf-8") as file:
        got = SharedTokenizer(file.read()).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [x.ids for x in expected]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_shards(spark, documents, folder, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["Some words, and\nmore words.", None, "", "it's \x01 odd\x1c text here", "é" * 3000, "İstanbul ve İzmir.", "Some words, and\nmore words."]
    docs = documents(texts).union(documents(["again", "again"], first=3))
    manifest = write_token_shards(spark, docs, folder, path, end_id=2)
    tokenizer, start, rows = Tokenizer.from_file(path), 0, read_token_shards(manifest).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    for row in rows:
        assert row.start == start
        start += len(row.ids) // 4
    expected = sorted(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for r in docs.collect())
    assert sorted(bytes(r.ids) for r in rows) == expected
    empty = write_token_shards(spark, docs.limit(0), folder + "-empty", path, end_id=2)
    assert read_token_shards(empty).count() == 0


def test_archive_round_trip(spark, folder):
    pages = [(1, "http://a b\r\nx: y", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n"),
             (5, "u", "é\r\n\r\nWARC/1.1\r\n"), (None, "u", "same")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = read_archives(write_archives(spark, table, folder)).collect()
    got = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in rows)
    assert got == [(0, "revisit", 2, 4), (1, "revisit", 2, 4), (2, "response", None, 4), (3, "revisit", 4, 0), (4, "response", None, 0),
                   (5, "response", None, 16), (5, "response", None, 16)]
    for row in rows:
        html = next(h or "" for p, _, h in pages if p == row.page_id)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == html.encode()
    assert read_archives(write_archives(spark, table.limit(0), folder + "-empty")).count() == 0


def test_damaged_and_cut_archives_are_refused():
    record = encode_record(1, "u", b"payload", None, False, "2026-01-01T00:00:00Z")
    assert next(read_records(io.BytesIO(record)))[1].endswith(b"payload")
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(record[:-20])))
    changed = zlib.decompress(record, 31).replace(b"payload\r\n\r\n", b"pay1oad\r\n\r\n")
    member = zlib.compressobj(wbits=31)
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(io.BytesIO(member.compress(changed) + member.flush())))
