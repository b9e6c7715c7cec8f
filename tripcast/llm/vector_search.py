"""Exact top-k inner-product search with cover trees over the data and over the queries.

Data and queries are dealt into blocks by a hash of their id. Every pair of a query block and a data
block is one task. It builds a cover tree over each side and walks both trees together. With
centres q and p and covering radii r and s, no inner product under a pair of nodes exceeds
``q.p + |q| s + |p| r + r s``; the pair is dropped when that is below the worst k-th score so far of
every query under its node. What remains is scored exactly, so ties and repeated vectors are safe.
Each block pair returns at most k rows per query, which one more shuffle merges.

Vectors that are null, or hold a null or non-finite component, or differ in length from the first
usable query take no part. Ids are expected to be unique; equal scores go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.plans.tables import table_path

#: Rows of a data block and of a query block.
DATA_BLOCK, QUERY_BLOCK = 100_000, 10_000
#: Points below which a node is not divided.
LEAF_POINTS = 512
#: Children of a node, at most.
CHILDREN = 8


class CoverTree:
    """A tree of balls over the rows of ``points``.

    A node's children are found by farthest-first choice: their centres lie at least as far apart as
    the distance within which every row has a centre.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        #: By node: first row and end in ``order``, centre, its length, covering radius, children.
        self.first, self.end, self.children = [], [], []
        self.centres: list[np.ndarray] = []
        self.lengths, self.radii = [], []
        pending = [(0, len(points), -1, points[0])]
        while pending:
            first, end, parent, centre = pending.pop()
            node, rows = len(self.first), self.order[first:end]
            if parent >= 0:
                self.children[parent].append(node)
            away = self._away(rows, centre)
            self.first.append(first)
            self.end.append(end)
            self.children.append([])
            self.centres.append(centre)
            self.lengths.append(float(np.sqrt(centre @ centre)))
            self.radii.append(float(away.max()))
            if end - first > LEAF_POINTS and self.radii[-1] > 0:
                pending += [(first + a, first + b, node, c) for a, b, c in self._divide(first, end, away)]

    def _away(self, rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - centre) ** 2).sum(axis=1))

    def _divide(self, first: int, end: int, away: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """Group the rows by their nearest centre; the first is the node's own."""
        rows, owner, centres = self.order[first:end].copy(), np.zeros(end - first, int), [self.centres[-1]]
        while len(centres) < CHILDREN and away.max() > 0:
            centres.append(self.points[rows[away.argmax()]])
            other = self._away(rows, centres[-1])
            owner[other < away] = len(centres) - 1
            away = np.minimum(away, other)
        self.order[first:end] = rows[np.argsort(owner, kind="stable")]
        ends = np.cumsum(np.bincount(owner, minlength=len(centres)))
        return [(int(b - n), int(b), c) for b, n, c in zip(ends, np.diff(ends, prepend=0), centres, strict=True) if n]


def top_products(
    queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For every query the ids and scores of its best ``k`` data rows other than itself (missing: score -inf)."""
    best = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    if not len(queries) or not len(data):
        return ids, best
    left, right = CoverTree(queries), CoverTree(data)

    def bound(q: int, p: int) -> float:
        return (
            float(left.centres[q] @ right.centres[p])
            + left.lengths[q] * right.radii[p] + right.lengths[p] * left.radii[q] + left.radii[q] * right.radii[p]
        ) * (1 + 1e-12) + 1e-6

    def score(rows: np.ndarray, points: np.ndarray) -> None:
        for at in range(0, len(points), 4096):
            part = points[at:at + 4096]
            found = queries[rows] @ data[part].T
            found[query_ids[rows][:, None] == data_ids[part][None, :]] = -np.inf
            every = np.concatenate([best[rows], found], axis=1)
            names = np.concatenate([ids[rows], np.broadcast_to(data_ids[part], found.shape)], axis=1)
            hopeful = np.flatnonzero((found >= best[rows, -1:]).any(axis=1))
            for i in hopeful:
                keep = np.flatnonzero(every[i] >= best[rows[i], -1])
                keep = keep[np.lexsort((names[i, keep], -every[i, keep]))[:k]]
                best[rows[i]], ids[rows[i]] = every[i, keep], names[i, keep]

    pending = [(-bound(0, 0), 0, 0)]
    while pending:
        most, q, p = heapq.heappop(pending)
        rows = left.order[left.first[q]:left.end[q]]
        if -most < best[rows, -1].min():
            continue
        split_left, split_right = left.children[q], right.children[p]
        if split_right and (right.radii[p] >= left.radii[q] or not split_left):
            pairs = [(q, child) for child in split_right]
        elif split_left:
            pairs = [(child, p) for child in split_left]
        else:
            score(rows, right.order[right.first[p]:right.end[p]])
            continue
        for pair in pairs:
            heapq.heappush(pending, (-bound(*pair), *pair))
    return ids, best


def top_k(data: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner product for each of ``queries``, a row never with itself.

    Both have vec_id and ``vector``, an array of whole numbers or doubles. Returns query_id, rank, vec_id, score.
    """
    usable = "vec_id IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    data, queries = (side.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(usable) for side in (data, queries))
    data_blocks = max(data.count() // DATA_BLOCK + 1, min(32, data.sparkSession.sparkContext.defaultParallelism))
    query_blocks = queries.count() // QUERY_BLOCK + 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    right = data.select("vec_id", "vector", dealt(data_blocks).alias("p"), every(query_blocks).alias("q"))
    left = queries.select("vec_id", "vector", dealt(query_blocks).alias("q"), every(data_blocks).alias("p"))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or there.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        size = len(asked["vector"].iloc[0])
        asked, there = (side[side["vector"].map(len) == size] for side in (asked, there))
        names = asked["vec_id"].to_numpy()
        ids, scores = top_products(
            np.stack(asked["vector"]), names,
            np.stack(there["vector"]) if len(there) else np.empty((0, size)), there["vec_id"].to_numpy(), k,
        )
        found = np.isfinite(scores)
        return pd.DataFrame({"query_id": np.repeat(names, found.sum(axis=1)), "vec_id": ids[found], "score": scores[found]})

    found = left.groupBy("q", "p").cogroup(right.groupBy("q", "p")).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, on components scaled to whole numbers."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", F.expr("transform(embedding, x -> floor(1024 * double(x)))").alias("vector"),
        F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))").alias("whole"),
    ).where("whole").select("vec_id", "vector")
    found = top_k(rows, rows.where("vec_id % 100 = 0"), 10)
    return found.withColumn("score", F.col("score").cast("long"))
