"""Language identification by error-correcting output codes over character n-grams."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.schemas import with_id

FEATURES = 1 << 15
SMOOTHING = 0.5
AT_ONCE = 1 << 18
UNKNOWN = "und"
# Up to this many languages every possible split of them is one bit of the code.
EXHAUSTIVE = 6


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Hashed letter trigrams of the whole text, in pieces; words are fenced by blanks and nothing else is seen."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    for at in range(0, len(points), AT_ONCE):
        piece = points[max(0, at - 2):at + AT_ONCE]
        piece = np.where(_letters()[piece], piece, np.uint32(32))
        if at == 0:
            piece = np.concatenate(([32], piece)).astype(np.uint32)
        if at + AT_ONCE >= len(points):
            piece = np.concatenate((piece, [32])).astype(np.uint32)
        hashed = piece[:-2] * np.uint32(2654435761) ^ piece[1:-1] * np.uint32(2246822519) ^ piece[2:] * np.uint32(3266489917)
        hashed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(17)
        yield hashed[piece[1:-1] != 32]


def codewords(n: int) -> np.ndarray:
    """One row of bits per language: every split of the languages, or for many languages random splits."""
    if n <= EXHAUSTIVE:
        rest = list(itertools.product((0, 1), repeat=max(0, n - 1)))[:-1] or [()]
        return np.array([(1, *split) for split in rest], np.int8).T
    bits = np.random.default_rng(7).random((n, 15 * int(np.ceil(np.log2(n)))), np.float32) < 0.5
    return bits[:, bits.any(0) & ~bits.all(0)].astype(np.int8)


class LanguageCode:
    """Binary n-gram classifiers, one per bit, and the codeword of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.codes = codewords(len(languages)) * 2.0 - 1 if languages else np.zeros((0, 0))
        shares = (counts + SMOOTHING) / (counts.sum(1, keepdims=True) + SMOOTHING * FEATURES)
        weights, trust = [], []
        for bit in self.codes.T:
            one, zero = shares[bit > 0].mean(0), shares[bit < 0].mean(0) if (bit < 0).any() else shares.mean(0)
            weights.append(np.log(one / zero))
            trust.append(((one - zero) * weights[-1]).sum())
        self.weights = np.array(weights, np.float32).T.copy()
        self.trust = np.array(trust) / max(sum(trust), 1e-12)

    def decode(self, text: str | None) -> tuple[str, float, bool]:
        """The language with the nearest codeword, its score from 0 to 1, and whether another one is about as near."""
        total, n = np.zeros(self.weights.shape[1] if self.languages else 0), 0
        for piece in ngrams(text):
            n += len(piece)
            if self.languages:
                total += self.weights[piece].sum(0)
        if not n or not self.languages:
            return UNKNOWN, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        losses = np.logaddexp(0, -self.codes * (total / np.sqrt(n))) @ self.trust
        nearness = np.exp(-2 * (losses - losses.min()))
        nearness /= nearness.sum()
        order = np.argsort(-nearness, kind="stable")
        return self.languages[order[0]], float(nearness[order[0]]), bool(nearness[order[0]] < 1.25 * nearness[order[1]])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageCode:
    """Learn from all rows with a language: n-grams are counted per language, one table of fixed width each.

    Null languages and texts teach nothing; without any labelled row the result knows no language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held = counts.setdefault(lang, [np.zeros(FEATURES, np.int64), [], 0])
                for piece in ngrams(text.as_py()):
                    held[1].append(piece)
                    held[2] += len(piece)
                    if held[2] > AT_ONCE:
                        held[0] += np.bincount(np.concatenate(held[1]), minlength=FEATURES)
                        held[1], held[2] = [], 0
        for lang, (total, pieces, _) in counts.items():
            total += np.bincount(np.concatenate([np.zeros(0, np.int64), *pieces]).astype(np.int64), minlength=FEATURES)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])],
                ["lang", "feature", "n"])

    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)
    counted = (rows.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
               .toPandas())
    languages = sorted(counted["lang"].unique())
    table = np.zeros((len(languages), FEATURES))
    table[np.searchsorted(languages, counted["lang"]) if languages else [], counted["feature"]] = counted["n"]
    return LanguageCode(languages, table)


def identify(docs: DataFrame, model: LanguageCode, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row its id, lang_pred, score (0 to 1) and ambiguous, from the text alone.

    Texts that are null or hold no letter are ``und`` with score 0. Repeated rows are each
    kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.decode(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                 pa.array([x[2] for x in found], pa.bool_())], ["id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return (rows.mapInArrow(predict, with_id(rows, "lang_pred string, score double, ambiguous boolean"))
            .withColumnRenamed("id", id_col))
