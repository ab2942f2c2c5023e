"""Token ids in seekable compressed shards: one frame per document and a trailing seek table."""

from __future__ import annotations

import codecs
import os
import re
import struct
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.storage import create_file, open_seekable

# Numbers of the public seekable format: skippable frames for tables and for other data, and the footer.
SEEK_TABLE_FRAME = 0x184D2A5E
DOCUMENTS_FRAME = 0x184D2A50
FOOTER = 0x8F92EAB1
CHECKSUMS = 0x80
TEXT_AT_ONCE = 2**23
DOCUMENTS_AT_ONCE = 64
WORDS_AT_ONCE = 1024
REMEMBERED_WORDS = 250_000
MARK = "\x01"
POINTS = (".", ",")
PROBE = ("The", "QUICK", "brown", "foxes", "jumpoverthelazydog", "zyxwvutsrqponmlkjihgfedcba", "s", "ll",
         "Größe", "ÉLÈVE", "Жизнь")
# Byte-level vocabularies write each byte as a letter: visible Latin-1 characters as themselves, all others from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = "".join(chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b) for b in range(256))
# Words of Latin letters up to U+017F, but for the dotted I, are always composed and have small forms of one letter each.
LATIN = re.compile("[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017F]+").fullmatch


class ShardWriter:
    """Writes one document per frame, so that the decompressed file is the plain sequence of all ids.

    Behind the frames come a skippable frame with the document ids (a byte that is 1 for
    null, then 8 bytes each) and the seek table with each frame's sizes and checksum.
    """

    def __init__(self, out):
        self.out, self.entries, self.documents = out, [], []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, raw: bytes) -> None:
        """``raw`` holds the document's ids as little-endian 32-bit integers."""
        frame = self.compressor.compress(raw)
        self.out.write(frame)
        self._note(frame, raw)
        self.documents.append(struct.pack("<?q", doc_id is None, doc_id or 0))

    def _note(self, frame: bytes, raw: bytes) -> None:
        self.entries.append(struct.pack("<III", len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))

    def close(self) -> None:
        names = b"".join(self.documents)
        frame = struct.pack("<II", DOCUMENTS_FRAME, len(names)) + names
        self.out.write(frame)
        self._note(frame, b"")
        table = b"".join(self.entries) + struct.pack("<IBI", len(self.entries), CHECKSUMS, FOOTER)
        self.out.write(struct.pack("<II", SEEK_TABLE_FRAME, len(table)) + table)
        self.out.close()


class ShardReader:
    """Reads single documents: the seek table first, then only the frames asked for."""

    def __init__(self, file):
        self.file, size = file, file.size()
        frames, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != FOOTER:
            raise ValueError("not a seekable shard: its footer is missing")
        self.table = np.frombuffer(self._at(size - 9 - 12 * frames, 12 * frames), "<u4").reshape(-1, 3)
        self.starts = np.concatenate(([0], np.cumsum(self.table[:, 0], dtype=np.int64)))
        names = self._at(int(self.starts[-2]) + 8, int(self.table[-1, 0]) - 8)
        self.documents = [None if null else doc_id for null, doc_id in struct.iter_unpack("<?q", names)]
        self.decompressor = zstandard.ZstdDecompressor()

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def read(self, position: int) -> bytes:
        """The ids of the document at ``position`` as little-endian 32-bit integers, checked."""
        size, raw_size, checksum = (int(x) for x in self.table[position])
        raw = self.decompressor.decompress(self._at(int(self.starts[position]), size), max_output_size=raw_size)
        if len(raw) != raw_size or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {position} is damaged")
        return raw


def _is_plain(word: str) -> bool:
    """Composed letters of the older alphabets, whose lower case is letters too and doesn't depend on their neighbours."""
    return LATIN(word) is not None or (
        word.isalpha() and max(word) < "\u2000" and "Σ" not in word and word.lower().isalpha()
        and unicodedata.is_normalized("NFC", word))


class SharedTokenizer:
    """A tokenizer definition that every process loads once.

    Where white space only separates words and leaves no token, as a probe finds out, each
    different word is encoded once and its ids are remembered while the word keeps occurring.
    """

    def __init__(self, definition: str):
        self.definition = definition

    def __getstate__(self):
        return {"definition": self.definition}

    @cached_property
    def older(self) -> dict[str, bytes]:
        """Words met before the last time that ``words`` was full."""
        return {}

    @cached_property
    def tokenizer(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    @cached_property
    def words(self) -> dict[str, bytes] | None:
        mark, text = self._ids([MARK, f" one\n two\t,{MARK} \r\n\v\f3 "])
        apart = b"".join(self._ids(["one", "two", f",{MARK}", "3"]))
        return {} if len(mark) == 4 and text == apart else None

    def _ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @cached_property
    def points(self) -> dict[str, bytes]:
        return dict(zip(POINTS, self._ids(list(POINTS)), strict=True))

    @cached_property
    def model(self):
        """The tokenizer's model, if it alone gives the ids of lower-cased words; points and commas stand apart then."""
        model = self.tokenizer.model
        whole = self._ids([f"{word}{end}" for word in PROBE for end in ("", *POINTS)])
        parts = [self._word_ids(model, word) + end for word in PROBE for end in (b"", *self.points.values())]
        return model if whole == parts else None

    @staticmethod
    def _word_ids(model, word: str) -> bytes:
        text = word.lower()
        if not text.isascii():
            text = codecs.charmap_decode(text.encode(), "strict", BYTE_LETTERS)[0]
        return array("I", [token.id for token in model.tokenize(text)]).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words.

        Plain words go to the model directly. The others are encoded together, joined
        by a mark that none of them holds, and their ids are cut at the marks.
        """
        rest = []
        for word in words:
            if self.model is not None and _is_plain(word):
                self.words[word] = self._word_ids(self.model, word)
            else:
                rest.append(word)
        plain = [word for word in rest if MARK not in word]
        self.words.update(zip(marked := [word for word in rest if MARK in word], self._ids(marked), strict=True))
        mark = np.frombuffer(self._ids([MARK])[0], "<u4")[0]
        for at in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[at:at + WORDS_AT_ONCE]
            ids = self._ids([f" {MARK} ".join(part)])[0]
            cuts = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == mark)).tolist()
            for word, begin, end in zip(part, [0, *[cut + 4 for cut in cuts]], [*cuts, len(ids)], strict=True):
                self.words[word] = ids[begin:end]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; texts are taken together until they hold ``TEXT_AT_ONCE`` bytes."""
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // TEXT_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for begin, end in pairwise(cuts):
            part = texts[begin:end]
            yield from self._ids(part.to_pylist()) if self.words is None else self._encode_words(part)

    def _encode_words(self, texts: pa.Array) -> Iterator[bytes]:
        """Look up each different word once, then lay out the ids of all words in order."""
        if self.model is not None:
            # The tokenizer makes all letters small itself; done here, words in both cases are learnt once.
            texts = pc.if_else(pc.string_is_ascii(texts), pc.ascii_lower(texts), texts)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        known = self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids, starts = np.frombuffer(b"".join(known), "<u4"), np.cumsum(sizes) - sizes
        word = words.indices.to_numpy()
        length = sizes[word]
        ends = np.concatenate(([0], np.cumsum(length)))
        laid = ids[np.repeat(starts[word] - ends[:-1], length) + np.arange(ends[-1])].tobytes()
        for begin, end in pairwise((4 * ends[split.offsets.to_numpy()]).tolist()):
            yield laid[begin:end]

    def _look_up(self, words: list[str]) -> list[bytes]:
        """Ids of different words. Points behind plain words are looked up apart, so that such words are learnt once."""
        if len(self.words) > REMEMBERED_WORDS:
            self.older = dict(self.words)
            self.words.clear()
        ends = {}
        if self.model is not None:
            words = list(words)
            for at, word in enumerate(words):
                if word[-1:] in self.points and _is_plain(word[:-1]):
                    words[at], ends[at] = word[:-1], self.points[word[-1]]
        known = list(map(self.words.get, words))
        missing = [at for at, ids in enumerate(known) if ids is None]
        self.words.update((words[at], self.older[words[at]]) for at in missing if words[at] in self.older)
        self._learn(list({words[at] for at in missing if words[at] not in self.words}))
        for at in missing:
            known[at] = self.words[words[at]]
        for at, end in ends.items():
            known[at] += end
        return known


def write_token_shards(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, write shards in ascending id order and return their manifest.

    The manifest, a table in ``folder``, names each shard with its position, document and
    token counts and the tokens of all shards before it. Null texts count as empty and hold only
    the end id; null ids come first; rows that repeat an id follow each other in an order
    fixed by their texts; an empty table gives an empty manifest. Ids are integers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(SharedTokenizer(file.read()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, uri, tokens, end = None, None, 0, struct.pack("<I", end_id)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            if doc_ids and writer is None:
                out, uri = create_file(folder, ".tokens.zst")
                writer = ShardWriter(out)
            for doc_id, ids in zip(doc_ids, shared.value.encode(batch.column(1)), strict=True):
                writer.add(doc_id, ids + end)
                tokens += len(ids) // 4 + 1
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "uri": uri, "documents": len(writer.documents),
                "tokens": tokens}])

    text = F.coalesce(F.col(text_col), F.lit(""))
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("tie"))
               .repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text"))
    written = ordered.mapInArrow(write, "shard long, uri string, documents long, tokens long")
    written.write.parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").withColumn(
        "tokens_before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_shards(manifest: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document of the shards: its id, ``start`` in the sequence of all tokens, and ``ids``.

    ``ids`` holds little-endian 32-bit integers. A damaged frame raises ``ValueError``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_seekable(row["uri"]) as file:
                    shard, start = ShardReader(file), row["tokens_before"]
                    for at in range(0, len(shard.documents), DOCUMENTS_AT_ONCE):
                        names = shard.documents[at:at + DOCUMENTS_AT_ONCE]
                        ids = [shard.read(at + i) for i in range(len(names))]
                        ends = start + np.cumsum([0, *[len(x) // 4 for x in ids]])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(names, pa.int64()), pa.array(ends[:-1], pa.int64()), pa.array(ids, pa.binary())],
                            ["id", "start", "ids"])
                        start = int(ends[-1])

    shards = manifest.select("uri", "tokens_before")
    return (shards.repartition(max(1, shards.count())).mapInArrow(read, "id long, start long, ids binary")
            .withColumnRenamed("id", id_col))
