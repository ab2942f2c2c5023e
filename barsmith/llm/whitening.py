"""Whitening of embeddings: their leading directions of variance, each scaled to variance 1."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.bidiagonal import leading_directions
from barsmith.llm.storage import write_step
from barsmith.llm.vector_search import matrix, whole_vectors

SCALE = 64
COMPONENTS = 32
ROWS_AT_ONCE = 1024
# Triangular factors that one task, or the driver, puts together.
FACTORS_AT_ONCE = 16


def _triangular(blocks: Iterator[np.ndarray], width: int) -> np.ndarray:
    """R of the QR factorisation of all blocks on top of each other, one block at a time."""
    factor = np.zeros((0, width))
    for block in blocks:
        factor = np.linalg.qr(np.vstack((factor, block)), mode="r")
    return np.vstack((factor, np.zeros((width - len(factor), width))))


def _factor_row(factor: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([factor.ravel()], pa.list_(pa.float64()))], ["factor"])


def _deviations(centred: np.ndarray) -> pa.Array:
    """Exact sums of squares per row; null where one exceeds a long."""
    if float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < 2 ** 62:
        return pa.array((centred ** 2).sum(1), pa.int64())
    sums = (centred.astype(object) ** 2).sum(1)
    return pa.array([x if x < 2 ** 63 else None for x in sums], pa.int64())


def whiten(spark: SparkSession, rows: DataFrame, folder: str, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Per vector and component: the vector's whitened coordinate, and how far the vector lies from the mean.

    Entries count as floor(scale * x). Every task reduces its centred vectors to one triangular factor of
    the vectors' width, and factors are reduced further until the driver puts the last few together; its
    singular values and right vectors are those of all centred vectors. Intermediate factors go to ``folder``.

    ``component`` runs from 1 by falling variance. ``n`` counts the vectors, ``deviation`` is the exact sum of
    squares of n * x - S (S: the sums over all vectors), null beyond a long; ``explained`` is the component's part of
    the total variance. ``identity_error``, the same in all rows, is the largest entry by which the covariance of
    the whitened vectors differs from the identity.

    Vectors that are null or hold null or non-finite entries are left out; shorter ones continue with zeros.
    Repeated rows each count. Directions without variance can't be whitened and have no component,
    so an empty table, or one with equal vectors only, gives no rows.
    """
    vectors = whole_vectors(rows, id_col, vector_col, scale)
    sums = (vectors.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).collect())
    n, width = vectors.count(), len(sums)
    total = np.zeros(width, np.int64)
    total[[r["at"] for r in sums]] = [r["sum"] for r in sums]

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Ids and n * x - S, which is exact."""
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                yield part.column(0), n * matrix(part.column(1), width) - total

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _factor_row(_triangular((block / n for _, block in centred(batches)), width))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = (np.array(x.as_py()).reshape(width, width) for batch in batches for x in batch.column(0))
        yield _factor_row(_triangular(factors, width))

    factors = write_step(spark, vectors.mapInArrow(reduce, "factor array<double>"), f"{folder}/factors-0")
    step = 0
    while (count := factors.count()) > FACTORS_AT_ONCE:
        step += 1
        fewer = factors.repartition(-(-count // FACTORS_AT_ONCE)).mapInArrow(combine, "factor array<double>")
        factors = write_step(spark, fewer, f"{folder}/factors-{step}")
    factor = _triangular((np.array(r["factor"]).reshape(width, width) for r in factors.collect()), width)
    squares, directions = leading_directions(factor, components)
    variances, k = squares / max(n, 1), len(squares)
    explained = squares / max(float((factor ** 2).sum()), np.finfo(float).tiny)
    # Applied to n * x - S.
    to_white = directions / np.sqrt(variances) / max(n, 1)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        covariance = np.zeros((k, k))
        for _, block in centred(batches):
            white = block @ to_white
            covariance += white.T @ white / n
        yield pa.RecordBatch.from_arrays([pa.array(range(k * k), pa.int32()), pa.array(covariance.ravel())], ["entry", "part"])

    identity = (F.col("entry") % (k + 1) == 0).cast("double") if k else F.lit(0.0)
    error = (vectors.mapInArrow(products, "entry int, part double").groupBy("entry").agg(F.sum("part").alias("value"))
             .agg(F.max(F.abs(F.col("value") - identity))).first()[0])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in centred(batches):
            each = np.repeat(np.arange(len(ids)), k)
            number = np.tile(np.arange(k), len(ids))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(each)), pa.array(number + 1, pa.int32()), _deviations(block).take(pa.array(each)),
                 pa.array((block @ to_white).ravel()), pa.array(explained[number])],
                ["id", "component", "deviation", "whitened", "explained"])

    found = vectors.mapInArrow(project, "id long, component int, deviation long, whitened double, explained double")
    return found.select(F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        "explained", F.lit(error).cast("double").alias("identity_error"))
