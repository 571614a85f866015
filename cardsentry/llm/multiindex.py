"""Approximate nearest neighbours by inner product with an inverted multi-index.

Each half of the vectors gets centroids of its own, and every vector is filed under its pair
of them, so a few hundred centroids make tens of thousands of cells.  A query walks through
the pairs by falling summed score, using a heap, until the cells it has passed hold a set
share of all vectors.  The vectors in those cells are then compared exactly.

Centroids and that share are fitted on a bounded sample: the share is what it takes there to
find ``RECALL`` of the true neighbours.  Clustered vectors need a small one; vectors without
any structure need to look at a large part of the table.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.workers import ship_with_functions
from cardsentry.llm.topk import usable
from cardsentry.plans.workspace import stored

ship_with_functions(__name__)

# Vectors that the index is fitted on, and how many of them try it out as queries.
SAMPLE, TRIALS = 20_000, 256
CENTROIDS = 128
RECALL = 0.96
# Vectors and queries that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 200_000, 50_000


def searchable(embedding: Column) -> Column:
    """Whether a vector can be compared: finite components, not all of them zero."""
    return usable(embedding) & F.exists(embedding, lambda x: x != 0)


def cluster(points: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """k centroids of the points (k-means from evenly spread first ones)."""
    centroids = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(steps):
        own = nearest(points, centroids)
        counts = np.bincount(own, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids * centroids).sum(1) - 2 * points @ centroids.T, axis=1)


@dataclass
class MultiIndex:
    """Centroids of both halves, how many vectors each pair holds, and the share to look at."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray | None = None
    share: float = 1.0

    @property
    def dims(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[..., : self.first.shape[1]], vectors[..., self.first.shape[1] :]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's pair of centroids."""
        a, b = self.halves(vectors)
        return nearest(a, self.first) * len(self.second) + nearest(b, self.second)

    def walk(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """(summed score, cell) of all pairs, best first.

        With both halves' centroids sorted, a pair is due only after the one before it in
        either list, so the heap stays small.
        """
        a, b = self.halves(query)
        x, y = self.first @ a, self.second @ b
        rows, columns = np.argsort(-x, kind="stable").tolist(), np.argsort(-y, kind="stable").tolist()
        x, y = sorted(x.tolist(), reverse=True), sorted(y.tolist(), reverse=True)
        heap = [(-(x[0] + y[0]), 0, 0)]
        while heap:
            score, i, j = heapq.heappop(heap)
            yield -score, rows[i] * len(columns) + columns[j]
            if j + 1 < len(y):
                heapq.heappush(heap, (-(x[i] + y[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(x):
                heapq.heappush(heap, (-(x[i + 1] + y[0]), i + 1, 0))

    def reach(self, query: np.ndarray) -> float:
        """The score of the last pair to look at."""
        wanted, passed = self.share * self.counts.sum(), 0
        for score, cell in self.walk(query):
            passed += self.counts[cell]
            if passed >= wanted:
                # Equal sums may differ in their last bits where they are added up again.
                return score - 1e-9 * (1 + abs(score))
        return -math.inf


def fit(sample: np.ndarray, k: int = 20, recall: float = RECALL) -> MultiIndex:
    """An index fitted on sampled vectors; ``k`` neighbours are what it will be asked for."""
    half = (sample.shape[1] + 1) // 2
    size = max(1, min(CENTROIDS, math.isqrt(len(sample))))
    index = MultiIndex(cluster(sample[:, :half], size), cluster(sample[:, half:], size))
    cells = index.cells(sample)
    index.counts = np.bincount(cells, minlength=size * size)
    depths = []
    for trial in np.unique(np.linspace(0, len(sample) - 1, TRIALS).astype(int)):
        scores = sample @ sample[trial]
        scores[trial] = -np.inf
        best = np.argsort(-scores)[: min(k, len(sample) - 1)]
        order = np.array([cell for _, cell in index.walk(sample[trial])])
        passed = np.empty(len(order))
        passed[order] = index.counts[order].cumsum()
        depths.append(passed[cells[best]])
    needed = np.sort(np.concatenate(depths))
    index.share = float(needed[math.ceil(recall * len(needed)) - 1] / len(sample)) if len(needed) else 1.0
    return index


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _fitted(vectors: DataFrame, rows: int, k: int) -> MultiIndex | None:
    """An index for the most common vector length, from about ``SAMPLE`` rows spread over the table."""
    every = max(1, rows // SAMPLE)
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0) if every > 1 else vectors
    lists = drawn.orderBy("vec_id", "v").toArrow()["v"].combine_chunks() if rows else []
    if not len(lists):
        return None
    sizes = np.diff(lists.offsets.to_numpy())
    dims = int(np.bincount(sizes).argmax())
    return fit(_matrix(lists.filter(pa.array(sizes == dims)), dims), k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of about the k largest inner products per query.

    Both frames have vec_id and embedding, and may have other columns.  A query's own vec_id
    is no candidate; ties go to the smaller vec_id; scores are exact, in double precision.
    Vectors that are null, empty, zero or hold a null or non-finite component take no part,
    nor do those of another length than most.  Fewer than k candidates are all returned.
    """
    spark = vectors.sparkSession

    def usable_rows(frame: DataFrame) -> DataFrame:
        good = frame.where(F.col("vec_id").isNotNull() & searchable(F.col("embedding")))
        return good.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))

    entries, asked = usable_rows(vectors), usable_rows(queries)
    result = "query_id long, rank int, vec_id long, score double"
    index = _fitted(entries, entries.count(), k)
    if index is None:
        return spark.createDataFrame([], result)
    dims = index.dims
    shape = spark.sparkContext.broadcast(index)

    @F.pandas_udf("int")
    def cell_of(v: pd.Series) -> pd.Series:
        return pd.Series(shape.value.cells(np.stack(v.to_numpy())))

    filed = stored(entries.where(F.size("v") == dims).withColumn("cell", cell_of("v")), "vector-cells")
    # One number for each pair of centroids.
    counts = filed.groupBy("cell").count().toArrow()
    cells, held = counts["cell"].to_numpy(), counts["count"].to_numpy()
    index.counts = np.zeros(len(index.first) * len(index.second), "int64")
    index.counts[cells] = held
    rows = int(held.sum())
    if k >= rows - 1:
        index.share = 1.0

    # Neighbouring cells lie in one block and a crowded cell in several.
    blocks = max(2 * spark.sparkContext.defaultParallelism, math.ceil(rows / BLOCK_ROWS))
    before = index.counts.cumsum() - index.counts
    plan = spark.sparkContext.broadcast((index, before, blocks / max(rows, 1)))

    @F.pandas_udf("int")
    def block_of(cell: pd.Series, spread: pd.Series) -> pd.Series:
        whole, first, scale = plan.value
        return pd.Series(((first[cell] + spread % whole.counts[cell]) * scale).astype("int32"))

    @F.pandas_udf("reach double, blocks array<int>")
    def route(v: pd.Series) -> pd.DataFrame:
        whole, first, scale = plan.value
        low, high = (first * scale).astype(int), ((first + whole.counts - 1) * scale).astype(int)
        found = []
        for query in np.stack(v.to_numpy()):
            reach = whole.reach(query)
            a, b = whole.halves(query)
            near = np.flatnonzero(((whole.first @ a)[:, None] + whole.second @ b >= reach).ravel() & (whole.counts > 0))
            edges = np.zeros(blocks + 1, int)
            np.add.at(edges, low[near], 1)
            np.add.at(edges, high[near] + 1, -1)
            found.append((reach, np.flatnonzero(edges.cumsum()[:-1])))
        return pd.DataFrame(found, columns=["reach", "blocks"])

    def compare(cells: pa.Table, wanted: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(cells) and len(wanted):
            whole = plan.value[0]
            cells, wanted = cells.sort_by("cell").combine_chunks(), wanted.combine_chunks()
            ids, points = cells["vec_id"].to_numpy(), _matrix(cells["v"].combine_chunks(), dims)
            own, sizes = np.unique(cells["cell"].to_numpy(), return_counts=True)
            i, j = np.divmod(own, len(whole.second))
            for query_id, reach, query in zip(
                wanted["vec_id"].to_pylist(), wanted["reach"].to_pylist(), _matrix(wanted["v"].combine_chunks(), dims), strict=True
            ):
                a, b = whole.halves(query)
                open_cells = (whole.first @ a)[i] + (whole.second @ b)[j] >= reach
                near = np.flatnonzero(np.repeat(open_cells, sizes) & (ids != query_id))
                scores = np.einsum("ij,j->i", points[near], query)
                if len(near) > k:
                    good = scores >= np.partition(scores, len(near) - k)[len(near) - k]
                    near, scores = near[good], scores[good]
                best = np.lexsort((ids[near], -scores))[:k]
                found["query_id"].append(np.full(len(best), query_id))
                found["vec_id"].append(ids[near][best])
                found["score"].append(scores[best])
        types = {"query_id": "int64", "vec_id": "int64", "score": "float64"}
        return pa.table({c: np.concatenate([np.empty(0, t), *found[c]]) for c, t in types.items()})

    searched = asked.where(F.size("v") == dims)
    parts = math.ceil(searched.count() / BLOCK_QUERIES)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))).cast("int")
    routed = searched.withColumn("way", route("v")).select("vec_id", "v", "way.reach", part.alias("part"), F.explode("way.blocks").alias("block"))
    spread = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(2**40))
    laid = filed.withColumn("block", block_of("cell", spread)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(0, parts - 1)))))
    key = ["block", "part"]
    found = laid.groupBy(*key).cogroup(routed.groupBy(*key)).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
