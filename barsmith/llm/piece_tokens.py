"""SentencePiece BPE ids of texts by one pass over prefixes, and texts from ids.

Merging gives every prefix of a text exactly one last token: the piece that ends there and stands next to
the last token of what is before it without merging with it. One automaton reports the pieces that end at
each place, a table keeps each prefix's last token, and the ids are read off backwards from the end.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barsmith.llm.schemas import with_id

SPACE = "▁"
REMEMBERED_WORDS = 300_000
REMEMBERED_PIECES = 1 << 16
REMEMBERED_PAIRS = 1 << 18
TEXTS_AT_ONCE = 64


class PieceTokenizer:
    """A SentencePiece BPE model that every process builds once from the model file's bytes."""

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self):
        return {"model": self.model}

    @cached_property
    def library(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def pieces(self) -> dict[str, tuple[float, int]]:
        """Score and id of every piece that merging can produce."""
        own = self.library
        skipped = {i for i in range(own.get_piece_size()) if own.is_control(i) or own.is_unknown(i) or own.is_byte(i)}
        return {own.id_to_piece(i): (own.get_score(i), i) for i in range(own.get_piece_size()) if i not in skipped}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the pieces that merging reaches, and their single characters."""
        automaton = ahocorasick.Automaton()
        for piece in {*self.pieces, *chain.from_iterable(self.pieces)}:
            if self.merged(piece) == [piece]:
                automaton.add_word(piece, (piece, len(piece)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def words_apart(self) -> re.Pattern:
        """Stretches of a text that no piece reaches out of, each with the spaces before it.

        These are runs of characters that pieces connect, such as those of one script, and single other characters.
        If some piece has a space after another character, a text stays whole.
        """
        groups = {}
        for left, right in {pair for piece in self.pieces for pair in zip(piece, piece[1:])}:
            if right == SPACE != left:
                return re.compile(r"(?s).+")
            if left != SPACE:
                group = groups.get(left, {left}) | groups.get(right, {right})
                groups.update(dict.fromkeys(group, group))
        runs = sorted({"".join(sorted(group)) for group in groups.values()}, key=len, reverse=True)
        one = "|".join([*[f"[{re.escape(run)}]+" for run in runs], f"[^{SPACE}]"])
        return re.compile(f"(?s){SPACE}*+(?:{one})|{SPACE}+")

    def _best(self, parts: list[str]) -> tuple[float, int] | None:
        """The next merge, as its negated score and place: the best score first, then the leftmost pair."""
        return min(((-self.pieces[a + b][0], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces), default=None)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by repeated merging."""
        parts = list(text)
        while best := self._best(parts):
            parts[best[1]:best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return parts

    def _ends(self, piece: str) -> tuple[list, list] | None:
        """The parts that begin and that end ``piece`` while it is merged, each with the score of the merge that takes it up.

        None if its merges aren't in order of their scores, as between runs of spaces.
        """
        parts, before, first, last = list(piece), math.inf, [], []
        while len(parts) > 1:
            score, at = self._best(parts)
            if -score >= before:
                return None
            before = -score
            if at == 0:
                first.append((parts[0], before))
            if at == len(parts) - 2:
                last.append((parts[-1], before))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [*first, (piece, -math.inf)], [*last, (piece, -math.inf)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge ever joins the end of ``left`` and the beginning of ``right``."""
        ends, begins = self.ends(left), self.ends(right)
        if ends is None or begins is None:
            return self.merged(left + right) == [left, right]
        ends, begins, i, j = ends[1], begins[0], 0, 0
        while True:
            (a, until_a), (b, until_b) = ends[i], begins[j]
            across = self.pieces.get(a + b)
            # Of equal merges the leftmost comes first.
            if across is not None and until_a < across[0] >= until_b:
                return False
            if until_a == until_b == -math.inf:
                return True
            if until_a >= until_b:
                i += 1
            else:
                j += 1

    @cached_property
    def ends(self):
        return cache(self._ends)

    @cached_property
    def stand_together(self):
        """Whether two pieces stay as they are side by side."""
        return lru_cache(REMEMBERED_PAIRS)(self._stay_apart)

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; characters outside the vocabulary stand alone."""
        last, together = [""], self.stand_together
        for at, (piece, length) in self.automaton.iter(text):
            filled = len(last)
            if filled <= at:
                last += text[filled - 1:at]
            elif filled > at + 1:
                # The last token of this prefix is known, and there is only one.
                continue
            before = last[at + 1 - length]
            if not before or together(before, piece):
                last.append(piece)
        last += text[len(last) - 1:]
        found, end = [], len(text)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def _piece_ids(self, piece: str) -> bytes:
        if piece in self.pieces:
            found = [self.pieces[piece][1]]
        else:
            # A character outside the vocabulary: its bytes, where the model has them.
            found = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]
        return array("i", found).tobytes()

    @cached_property
    def piece_ids(self):
        return lru_cache(REMEMBERED_PIECES)(self._piece_ids)

    def _word_ids(self, word: str) -> bytes:
        return b"".join(map(self.piece_ids, self.split(word)))

    @cached_property
    def word_ids(self):
        """Ids of one word. Those of the words that were used last are remembered."""
        return lru_cache(REMEMBERED_WORDS)(self._word_ids)

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers."""
        return b"".join(map(self.word_ids, self.words_apart.findall(self.library.normalize(text))))


def load_tokenizer(spark: SparkSession, model_file: str):
    """A broadcast of the tokenizer in ``model_file``, a path on the driver; about the size of that file."""
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(PieceTokenizer(file.read()))


def encode_pieces(docs: DataFrame, tokenizer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row its id and ``ids``, the text's piece ids without begin or end marks.

    The ids are those that the SentencePiece library gives. Null and empty texts have none; repeated
    rows are each kept; an empty table gives no rows; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = [tokenizer.value.encode(text) for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *[len(ids) // 4 for ids in found]])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(run, with_id(rows, "ids array<int>")).withColumnRenamed("id", id_col)


def decode_pieces(rows: DataFrame, tokenizer, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``rows`` with the text of their ids in ``text_col`` instead of the column ``ids_col``.

    The text is that of the SentencePiece library: without the space put before the first word, and
    with U+FFFD for bytes that aren't UTF-8. Null and empty lists give an empty text.
    """
    others = [c for c in rows.columns if c != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = part.column(len(others))
                ends = np.cumsum(ids.value_lengths().fill_null(0))
                texts = [tokenizer.value.library.decode(own.tolist()) for own in np.split(ids.flatten().to_numpy(), ends[:-1])]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], [*others, text_col])

    schema = StructType([*[rows.schema[c] for c in others], StructField(text_col, StringType())])
    return rows.select(*others, ids_col).mapInArrow(run, schema)
