"""Exact highest inner products through distances to pivots.

With M the largest norm, one more coordinate sqrt(M^2 - |x|^2) puts all vectors
on a sphere and turns the highest inner product with a query into the smallest
distance from it.  Each vector is filed under its nearest pivot by its distance
from that pivot, in annuli.  If a query lies ``d`` from a pivot, a vector ``r``
from the same pivot is at least ``|d - r|`` from the query.  So a search starts
in the annulus of the query's own distance, expands to both sides, and stops
where that bound cannot beat the results in hand; whole annuli are skipped alike.

The annuli of all pivots are a table of bounded size.  One that holds many
vectors is divided among tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.llm.common import stored

PIVOTS = 32
RINGS = 128
BLOCK_ROWS = 20_000
STEP = 512
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Index:
    """Pivots, and the annuli with their sizes, merged into blocks of similar size."""

    pivots: np.ndarray
    largest: float
    block_of: np.ndarray | None = None
    blocks: list[tuple[int, float, float, int]] | None = None
    query_parts: int = 1

    @property
    def width(self) -> float:
        return max(2 * self.largest, 1e-9) * 1.001 / RINGS

    def lifted(self, x: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.largest**2 - (x * x).sum(1), 0)
        return np.hstack([x, np.sqrt(rest)[:, None]])

    def distances(self, x: np.ndarray) -> np.ndarray:
        """Distance of each lifted vector from each pivot."""
        p = self.lifted(self.pivots)
        square = (x * x).sum(1)[:, None] + (p * p).sum(1) - 2 * x @ p.T
        return np.sqrt(np.maximum(square, 0))

    def queries(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([x, np.zeros((len(x), 1))])

    def best_scores(self, x: np.ndarray) -> np.ndarray:
        """Upper bound of the score of each query (row) in each block (column)."""
        d = self.distances(self.queries(x))
        pivot, low, high = (np.array([b[i] for b in self.blocks]) for i in range(3))
        own = d[:, pivot.astype(int)]
        gap = np.maximum(np.maximum(low - own, own - high), 0)
        return self.bound((x * x).sum(1)[:, None], gap)

    def bound(self, square: np.ndarray, gap: np.ndarray) -> np.ndarray:
        # Slightly high, so that rounding never hides a result.
        reach = square + self.largest**2
        return (reach - gap * gap) / 2 + 1e-6 * (reach + 1)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)


def _filed(batches: Iterator[pa.RecordBatch], index: Index) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        d = index.distances(index.lifted(_matrix(batch.column("vector"))))
        pivot = d.argmin(axis=1)
        distance = d[np.arange(len(d)), pivot]
        ring = np.minimum((distance / index.width).astype(np.int32), RINGS - 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("vector"), pa.array(pivot.astype(np.int32)), pa.array(ring),
             pa.array(distance)], ["vec_id", "vector", "pivot", "ring", "distance"])


def _merge_rings(index: Index, counts: dict[tuple[int, int], int]) -> None:
    """Join neighbouring annuli until a block has enough rows; split crowded ones."""
    index.block_of, index.blocks = np.zeros((len(index.pivots), RINGS), np.int32), []
    for pivot in range(len(index.pivots)):
        first, rows = 0, 0
        for ring in range(RINGS):
            rows += counts.get((pivot, ring), 0)
            index.block_of[pivot, ring] = len(index.blocks)
            if rows >= BLOCK_ROWS / 4 or (ring == RINGS - 1 and rows):
                index.blocks.append((pivot, first * index.width, (ring + 1) * index.width, rows))
                first, rows = ring + 1, 0


def _visits(batches: Iterator[pa.RecordBatch], index: Index, k: int, first: bool) -> Iterator[pa.RecordBatch]:
    """Blocks that each query looks at: the likeliest ones that together hold
    enough rows, or afterwards all others that could still beat its results."""
    sizes = np.array([b[3] for b in index.blocks])
    splits = -(-sizes // BLOCK_ROWS)
    for whole in batches:
        for at in range(0, len(whole), 1000):
            batch = whole.slice(at, 1000)
            best = index.best_scores(_matrix(batch.column("vector")))
            order = np.argsort(-best, axis=1, kind="stable")
            # Repeated rows of the query itself may fill a block, so take one more.
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            start = np.zeros(best.shape, bool)
            np.put_along_axis(start, order, before < k + 1, axis=1)
            least = batch.column("least").to_numpy(zero_copy_only=False)
            chosen = start if first else ~start & ~(best < least[:, None])
            query, block = np.nonzero(chosen)
            query, block = np.repeat(query, splits[block]), np.repeat(block, splits[block])
            split = np.arange(len(block)) - np.searchsorted(query * len(sizes) + block, query * len(sizes) + block)
            part = [xxhash.xxh64_intdigest(str(i)) % index.query_parts for i in batch.column("vec_id").to_pylist()]
            taken = batch.take(pa.array(query))
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.astype(np.int32)), pa.array(split.astype(np.int32)),
                 pa.array(np.array(part, np.int32)[query]), taken.column("vec_id"), taken.column("vector"),
                 taken.column("least")], ["block", "split", "part", "vec_id", "vector", "least"])


def _search(queries: pa.Table, rows: pa.Table, index: Index, k: int) -> pa.Table:
    """Best ``k`` rows of a block for each query, from its own distance outwards."""
    out: list[tuple] = []
    if len(queries) and len(rows):
        rows = rows.sort_by([("distance", "ascending"), ("vec_id", "ascending")]).combine_chunks()
        ids, distance = (rows.column(c).to_numpy() for c in ("vec_id", "distance"))
        x = _matrix(rows.column("vector").combine_chunks())
        pivot = rows.column("pivot")[0].as_py()
        q = _matrix(queries.column("vector").combine_chunks())
        own = index.distances(index.queries(q))[:, pivot]
        square = (q * q).sum(1)
        for i, (query_id, least) in enumerate(zip(queries.column("vec_id").to_pylist(), queries.column("least").to_pylist())):
            low = high = int(np.searchsorted(distance, own[i]))
            best = np.empty((0, 2))
            while low > 0 or high < len(ids):
                down = own[i] - distance[low - 1] if low > 0 else np.inf
                up = distance[high] - own[i] if high < len(ids) else np.inf
                if index.bound(square[i], min(down, up)) < least:
                    break
                a, b = (max(0, low - STEP), low) if down <= up else (high, min(len(ids), high + STEP))
                low, high = min(low, a), max(high, b)
                scores = x[a:b] @ q[i]
                keep = np.flatnonzero((scores >= least) & (ids[a:b] != query_id))
                if len(keep):
                    best = np.concatenate([best, np.column_stack([-scores[keep], ids[a:b][keep]])])
                    best = best[np.lexsort((best[:, 1], best[:, 0]))][:k]
                    if len(best) == k:
                        least = max(least, -best[-1, 0])
            out += [(query_id, int(vec_id), -score) for score, vec_id in best]
    columns = list(zip(*out)) if out else [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner product.

    Queries are the rows for which ``is_query`` holds; all rows but those with the
    query's own id are candidates.  Equal scores go to the smaller id.  Rows
    without an id take no part, nor do vectors that are null, empty, hold null
    or non-finite components, or differ in length from most.  Repeated rows are
    one row.  Results are exact while products stay below 2^53.
    """
    number = F.col(vector).cast("array<double>")
    odd = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    points = (vectors.where(F.col(vec_id).isNotNull() & (F.size(vector) > 0) & ~odd)
              .select(F.col(vec_id).cast("long").alias("vec_id"), number.alias("vector"), is_query.alias("asks")))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    common = (points.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("most"))
              .orderBy(F.desc("n"), F.desc("size")).first())
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = points.where(F.size("vector") == common["size"]).distinct()
    chosen = points.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("vector").collect()
    index = Index(np.unique(np.array([r[0] for r in chosen]), axis=0), float(np.sqrt(common["most"])))
    filed = stored(points.select("vec_id", "vector").mapInArrow(
        lambda b: _filed(b, index), "vec_id long, vector array<double>, pivot int, ring int, distance double"), "vectors")
    # At most PIVOTS * RINGS rows.
    _merge_rings(index, {(r[0], r[1]): r[2] for r in filed.groupBy("pivot", "ring").count().collect()})
    asked = points.where("asks").select("vec_id", "vector")
    index.query_parts = 1 + asked.count() // BLOCK_ROWS

    splits = np.array([-(-b[3] // BLOCK_ROWS) for b in index.blocks])

    @F.arrow_udf("struct<block: int, split: int>")
    def place(pivot: pa.Array, ring: pa.Array, ids: pa.Array) -> pa.Array:
        block = index.block_of[pivot.to_numpy(), ring.to_numpy()]
        split = [xxhash.xxh64_intdigest(str(i)) % int(s) for i, s in zip(ids.to_pylist(), splits[block])]
        return pa.StructArray.from_arrays([pa.array(block), pa.array(split, pa.int32())], ["block", "split"])

    rows = (filed.withColumn("_at", place("pivot", "ring", "vec_id"))
            .select("vec_id", "vector", "pivot", "distance", "_at.block", "_at.split",
                    F.explode(F.sequence(F.lit(0), F.lit(index.query_parts - 1))).alias("part")))
    keys = ["block", "split", "part"]

    def searched(queries: DataFrame, first: bool) -> DataFrame:
        visits = queries.mapInArrow(lambda b: _visits(b, index, k, first),
                                    "block int, split int, part int, vec_id long, vector array<double>, least double")
        return (visits.groupBy(*keys).cogroup(rows.groupBy(*keys))
                .applyInArrow(lambda q, r: _search(q, r, index, k), FOUND))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    start = stored(ranked(searched(asked.withColumn("least", F.lit(float("-inf"))), True)), "first-results")
    least = (start.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
             .where(F.col("n") == k).drop("n"))
    rest = asked.join(least, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    return (ranked(start.drop("rank").unionByName(searched(rest, False)))
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
