"""Exact inner-product search as a nearest-neighbour join over Voronoi cells."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 64
QUERIES_PER_GROUP = 8192
ROWS_PER_BLOCK = 65536
SCORES_AT_ONCE = 1 << 22


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``v``: each component turned into floor(scale * x). Vectors that are null or hold null
    or non-finite components are left out."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (rows.where(F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v")))


def matrix(column: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones continue with zeros, which leaves inner products as they are."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Cells:
    """Pivots in a space with one more coordinate, where the nearest vector has the largest inner product.

    That coordinate is sqrt(L - |x|^2) for data, L being the largest squared length, and 0
    for queries: the squared distance is then |q|^2 + L - 2 q.x.
    """

    def __init__(self, pivots: np.ndarray, longest: float):
        self.longest = longest
        self.pivots = self.lift(pivots)

    def lift(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        floats = vectors.astype(float)
        rest = np.zeros(len(floats)) if query else np.sqrt(np.maximum(0, self.longest - (floats ** 2).sum(1)))
        return np.column_stack((floats, rest))

    def nearest(self, vectors: np.ndarray, query: bool = False) -> tuple[np.ndarray, np.ndarray]:
        points = self.lift(vectors, query)
        squares = (points ** 2).sum(1)[:, None] + (self.pivots ** 2).sum(1) - 2 * points @ self.pivots.T
        cell = squares.argmin(1)
        return cell, np.sqrt(np.maximum(0, squares[np.arange(len(cell)), cell]))


def _plan(cells: Cells, data: dict, queries: dict, needed: int) -> tuple[dict, np.ndarray, np.ndarray, list[int]]:
    """Groups of query cells and, per data cell and group, the distances from the pivot that a neighbour can have."""
    apart = np.sqrt(np.maximum(0, ((cells.pivots[:, None] - cells.pivots[None]) ** 2).sum(2)))
    slack = 1e-6 * (1 + np.sqrt(cells.longest))
    groups, filled = {}, [0]
    for cell in sorted(queries, key=lambda c: apart[min(queries), c]):
        if filled[-1] and filled[-1] + queries[cell][0] > QUERIES_PER_GROUP:
            filled.append(0)
        parts = -(-queries[cell][0] // QUERIES_PER_GROUP)
        groups[cell] = (len(filled) - 1, parts)
        filled[-1] += queries[cell][0]
        filled += [0] * (parts - 1)
    low = np.full((len(cells.pivots), len(filled)), np.inf)
    high = np.full_like(low, -np.inf)
    blocks = [0] * len(filled)
    for cell, (first, parts) in groups.items():
        reach = queries[cell][1]
        # So many rows, the k nearest and those with the query's own id, lie within the cells whose farthest members are nearest.
        bound, held = np.inf, 0
        for upper, n in sorted((reach + apart[cell, c] + far, n) for c, (n, far) in data.items()):
            held += n
            if held >= needed:
                bound = upper
                break
        for group in range(first, first + parts):
            low[:, group] = np.minimum(low[:, group], apart[cell] - reach - bound - slack)
            high[:, group] = np.maximum(high[:, group], apart[cell] + reach + bound + slack)
    for group in range(len(filled)):
        rows = sum(n for c, (n, far) in data.items() if far >= low[c, group] and high[c, group] >= 0)
        blocks[group] = max(1, -(-rows // ROWS_PER_BLOCK))
    return groups, low, high, blocks


def _best(ids: np.ndarray, scores: np.ndarray, query_id: int, k: int) -> np.ndarray:
    """Positions of the k largest scores without the query's own rows; ``ids`` ascend, so ties keep the smaller id."""
    own = slice(*np.searchsorted(ids, [query_id, query_id + 1]))
    allowed = np.ones(len(ids), bool)
    allowed[own] = False
    rest = np.flatnonzero(allowed)
    if len(rest) > k:
        values = scores[rest]
        rest = rest[values >= np.partition(values, len(values) - k)[len(values) - k]]
    return rest[np.argsort(-scores[rest], kind="stable")[:k]]


def top_k(rows: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 256) -> DataFrame:
    """The k largest inner products of every query row with all other rows: query_id, rank, id and score.

    Components count as floor(scale * x). Queries and data are grouped by their nearest
    pivot. From each cell's size and radius follows how far the neighbours of a query group can
    lie from every pivot; only rows within those distances are sent to the group, in
    blocks of bounded size that are solved by themselves and merged. Pivots are picked by a
    hash of the id; any choice gives the same result.

    Vectors that are null or hold null or non-finite components take no part; shorter
    vectors continue with zeros. Ties go to the smaller id. Rows that share the query's id
    are not its neighbours; other repeated rows each count. An empty table gives no rows.
    """
    spark = rows.sparkSession
    data = whole_vectors(rows, id_col, vector_col, scale)
    asked = (whole_vectors(rows.where(is_query), id_col, vector_col, scale)
             .withColumn("query", F.xxhash64("id", "v")).dropDuplicates(["id", "query"]))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = data.agg(F.max(F.size("v")), F.max(square)).first()
    result = f"query_id long, query long, {id_col} long, score long"
    if not width:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    pivots = [r["v"] for r in data.orderBy(F.xxhash64("id", "v")).limit(PIVOTS).collect()]
    cells = Cells(matrix(pa.array(pivots, pa.list_(pa.int64())), width), longest)

    def place(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell, far = cells.nearest(matrix(batch.column(0), width), query)
                yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), pa.array(far)], ["cell", "far"])
        return run

    def summary(vectors: DataFrame, query: bool) -> dict[int, tuple[int, float]]:
        placed = vectors.select("v").mapInArrow(place(query), "cell int, far double")
        return {r[0]: (r[1], r[2]) for r in placed.groupBy("cell").agg(F.count("*"), F.max("far")).collect()}

    query_cells = summary(asked, True)
    if not query_cells:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    repeats = data.groupBy("id").count().agg(F.max("count")).first()[0]
    groups, low, high, blocks = _plan(cells, summary(data, False), query_cells, k + repeats)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, far = cells.nearest(matrix(batch.column("v"), width))
            spread = batch.column("id").to_numpy()
            for group, parts in enumerate(blocks):
                needed = np.flatnonzero((far >= low[cell, group]) & (far <= high[cell, group]))
                if len(needed):
                    part = batch.take(pa.array(needed))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(needed), group), pa.int32()), pa.array(spread[needed] % parts, pa.int32()),
                         *part.columns], ["group", "block", "id", "v"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, _ = cells.nearest(matrix(batch.column("v"), width), True)
            keys = batch.column("query").to_numpy()
            group = np.array([groups[c][0] + key % groups[c][1] for c, key in zip(cell.tolist(), keys.tolist(), strict=True)])
            for block in range(max(blocks)):
                here = np.flatnonzero(np.array(blocks)[group] > block) if len(group) else []
                if len(here):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group[here], pa.int32()), pa.array(np.full(len(here), block), pa.int32()),
                         *batch.take(pa.array(here)).columns], ["group", "block", "id", "v", "query"])

    def solve(queries: pa.Table, near: pa.Table) -> pa.Table:
        near = near.sort_by("id")
        ids, vectors, wanted = near["id"].to_numpy(), matrix(near["v"], width), matrix(queries["v"], width)
        exact = float(np.abs(vectors).max(initial=0)) * float(np.abs(wanted).max(initial=0)) * width < 2 ** 53
        kind = np.float64 if exact else np.int64
        found: list[tuple] = []
        step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
        names = list(zip(queries["id"].to_pylist(), queries["query"].to_pylist(), strict=True))
        right = vectors.astype(kind).T
        for at in range(0, len(names), step):
            scores = (wanted[at:at + step].astype(kind) @ right)
            for (query_id, query), line in zip(names[at:at + step], scores, strict=True):
                best = _best(ids, line, query_id, k)
                found += [(query_id, query, int(ids[i]), int(line[i])) for i in best]
        columns = list(zip(*found, strict=True)) or [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "query", id_col, "score"])

    near = data.mapInArrow(send, "group int, block int, id long, v array<long>")
    queries = asked.select("id", "v", "query").mapInArrow(ask, "group int, block int, id long, v array<long>, query long")
    partial = queries.groupBy("group", "block").cogroup(near.groupBy("group", "block")).applyInArrow(solve, result)
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), id_col)
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
