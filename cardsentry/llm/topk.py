"""Exact top-k search by inner product with the threshold algorithm.

Vectors become small integers, so scores are exact.  Each task sorts its vectors once per
dimension.  A query walks down the sorted lists of all dimensions at once: the best score
that an unseen vector can still reach is known from the depth, and the walk stops as soon
as it can't beat the k-th result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.functions.workers import ship_with_functions

ship_with_functions(__name__)

SCALE = 256
# Queries sent to all tasks at once; more are answered in further passes.
QUERIES_AT_ONCE = 10_000
# Vectors whose lists are sorted together.
BLOCK = 8192
FIRST_DEPTH = 32


def quantized(embedding: Column) -> Column:
    """floor(256 x) of each component."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE))


def usable(embedding: Column) -> Column:
    """Whether a vector has components, and all of them are finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(embedding) > 0)


class SortedLists:
    """A block of integer vectors with, for every dimension, their order by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def top(self, query: np.ndarray, own: int, k: int, least: float) -> list[tuple[int, int]]:
        """(score, id) of the k best vectors other than ``own`` that score at least ``least``.

        A list is walked from its large end for a positive query component and from its
        small end for a negative one; a dimension where the query is 0 is left out.
        """
        n, dims = len(self.ids), np.flatnonzero(query)
        weights, up = query[dims], query[dims] > 0
        scores, seen = np.full(n, -math.inf), np.zeros(n, bool)
        depth, done = FIRST_DEPTH, 0
        while True:
            stop = min(depth, n)
            if stop == n:
                fresh = np.flatnonzero(~seen)
            else:
                high, low = self.order[n - stop : n - done, dims[up]], self.order[done:stop, dims[~up]]
                new = np.zeros(n, bool)
                new[high.ravel()] = new[low.ravel()] = True
                fresh = np.flatnonzero(new & ~seen)
            scores[fresh] = self.vectors[fresh] @ query
            seen[fresh] = True
            scores[self.ids == own] = -math.inf
            kth = max(least, np.partition(scores, n - k)[n - k] if n > k else -math.inf)
            edge = self.values[np.where(up, n - stop, stop - 1), dims]
            if stop == n or edge @ weights < kth:
                break
            # Once most vectors have been seen, the rest costs less than more steps.
            depth, done = (n if seen.mean() > 0.5 else depth * 2), stop
        good = np.flatnonzero(scores >= kth) if kth > -math.inf else np.flatnonzero(scores > -math.inf)
        best = good[np.lexsort((self.ids[good], -scores[good]))][:k]
        return [(int(scores[i]), int(self.ids[i])) for i in best]


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best vectors for every query.

    Both frames have vec_id and embedding.  A query's own vec_id is no candidate; ties go
    to the smaller vec_id; fewer candidates give fewer rows.  Vectors that are null, empty,
    or hold a null or non-finite component take no part, and vectors of different lengths
    are never compared.
    """
    wanted = queries.where(usable(F.col("embedding"))).select("vec_id", quantized(F.col("embedding")).alias("v"))
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", quantized(F.col("embedding")).alias("v"))
    passes = max(1, math.ceil(wanted.count() / QUERIES_AT_ONCE))
    partial = None
    for part in range(passes):
        asked = wanted.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).collect()
        shared = vectors.sparkSession.sparkContext.broadcast([(r["vec_id"], np.array(r["v"], "float64")) for r in asked])

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            least: dict[int, list[int]] = {}
            for batch in batches:
                for at in range(0, len(batch), BLOCK):
                    block = batch.iloc[at : at + BLOCK]
                    for size, same in block.groupby(block["v"].map(len)):
                        lists = SortedLists(same["vec_id"].to_numpy(), np.stack(same["v"].to_numpy()).astype("float64"))
                        found = []
                        for query_id, query in shared.value:
                            if len(query) == size:
                                best = least.setdefault(query_id, [])
                                own = lists.top(query, query_id, k, best[-1] if len(best) == k else -math.inf)
                                least[query_id] = sorted([*best, *(s for s, _ in own)], reverse=True)[:k]
                                found += [(query_id, vec_id, score) for score, vec_id in own]
                        yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

        found = rows.mapInPandas(search, "query_id long, vec_id long, score long")
        partial = found if partial is None else partial.unionByName(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
