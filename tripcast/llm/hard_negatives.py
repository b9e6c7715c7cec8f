"""Mine hard negatives for contrastive training with a cover tree over norm-augmented candidates.

An anchor's positives are the rows of its own label with the largest inner products. A hard negative has
another label and a score close to a positive's, but clearly below it: within a window given in
percent of the positive's score.

A further component brings all candidates of a block to the same length. Then inner products grow as
distances shrink, and a tree of covering balls bounds them: each level halves the radius within
which every row has a centre. For each anchor the nodes are visited best first. Nodes whose scores
all lie outside the open windows are skipped, and the rows of leaves are scored exactly.

Candidates and anchors are dealt into blocks by a hash of their id, and every pair of blocks is one task,
which returns a few rows per anchor. No label or vector decides where a row goes, so none can be too
frequent. Rows with a null id or label, or a vector that is null, empty or holds a null or
non-finite component take no part. Vectors are compared with those of their own length only. Of rows
that share an id, the one with the smallest label, then vector, counts. Other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of candidates and of a block of anchors.
CANDIDATE_BLOCK, ANCHOR_BLOCK = 100_000, 50_000
#: Rows below which a node is not divided, and centres above which dividing it would not help.
LEAF_ROWS, MOST_CENTRES = 256, 64
#: Anchors whose scores with all centres are computed at once.
ANCHORS_AT_ONCE = 256
USABLE = (
    "vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 "
    "AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
)


class CoverTree:
    """Covering balls over the rows of ``points`` after bringing them to one length.

    ``order`` lists the rows so that each node's stand together, from ``first`` to ``end``.
    """

    def __init__(self, points: np.ndarray):
        squares = (points ** 2).sum(axis=1)
        self.square = float(squares.max())
        self.whole = np.column_stack([points, np.sqrt(self.square - squares)])
        self.order = np.arange(len(points))
        self.first, self.end, self.centres, self.radii = [], [], [], []
        self.children: list[list[int]] = []
        self._add(0, len(points), 0, self._distances(self.order, 0))
        level = [0]
        while level:
            level = [child for node in level for child in self._divide(node)]
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self.whole[rows] - self.whole[centre]) ** 2).sum(axis=1))

    def _add(self, first: int, end: int, centre: int, away: np.ndarray) -> int:
        self.first.append(first)
        self.end.append(end)
        self.centres.append(centre)
        self.radii.append(float(away.max()))
        self.children.append([])
        return len(self.first) - 1

    def _divide(self, node: int) -> list[int]:
        """Cover a node's rows by balls of half its radius; it stays a leaf if that takes too many."""
        first, end, radius = self.first[node], self.end[node], self.radii[node] / 2
        if end - first <= LEAF_ROWS or radius == 0:
            return []
        left, groups, centre = self.order[first:end].copy(), [], self.centres[node]
        while len(left):
            if len(groups) == MOST_CENTRES:
                return []
            away = self._distances(left, centre)
            near = away <= radius
            groups.append((centre, left[near], away[near]))
            left, away = left[~near], away[~near]
            centre = left[away.argmax()] if len(left) else -1
        for centre, rows, away in groups:
            self.order[first:first + len(rows)] = rows
            self.children[node].append(self._add(first, first + len(rows), centre, away))
            first += len(rows)
        return self.children[node]

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest inner product that each anchor can have with a row of each node."""
        both = (anchors ** 2).sum(axis=1)[:, None] + self.square
        away = np.sqrt(np.maximum(both - 2 * anchors @ self.whole[self.centres, :-1].T, 0))
        slack = both * 1e-9 + 1e-6
        most = (both - np.maximum(away - self.radii, 0) ** 2) / 2 + slack
        return (both - (away + self.radii) ** 2) / 2 - slack, most


class Best:
    """The ``k`` best (score, smallest id) found so far with a score between ``low`` and ``high`` percent of ``of``."""

    def __init__(self, k: int, of: float = 0.0, low: float | None = None, high: float | None = None):
        self.k, self.of, self.low, self.high = k, of, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, dtype=np.int64)
        slack = abs(of) * 1e-9
        self.least = -np.inf if low is None else low * of / 100 - slack
        self.most = np.inf if high is None else high * of / 100 + slack

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = scores >= self.least
        if self.low is not None:
            fits = (100 * scores >= self.low * self.of) & (100 * scores <= self.high * self.of)
        scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
        if len(scores) > 8 * self.k:
            keep = scores >= np.partition(scores, -self.k)[-self.k]
            scores, ids = scores[keep], ids[keep]
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = max(self.least, float(self.scores[-1]))


def descend(
    tree: CoverTree, low: np.ndarray, high: np.ndarray, open_: list[Best], score: Callable[[int, int], tuple[np.ndarray, np.ndarray]]
) -> None:
    """Offer the rows of every leaf that can matter to one of the open windows, best nodes first."""
    pending = [(-high[0], 0)]
    while pending:
        most, node = heapq.heappop(pending)
        if -most < min(best.least for best in open_):
            return
        if not any(high[node] >= best.least and low[node] <= best.most for best in open_):
            continue
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(pending, (-high[child], child))
        else:
            found = score(tree.first[node], tree.end[node])
            for best in open_:
                best.offer(*found)


def _one_per_id(rows: pd.DataFrame) -> pd.DataFrame:
    if rows["vec_id"].is_unique:
        return rows
    return rows.assign(_order=rows["vector"].map(tuple)).sort_values(["vec_id", "label", "_order"]).drop_duplicates("vec_id")


def _search(anchors: pd.DataFrame, there: pd.DataFrame, k: int, window: tuple[float, float] | None) -> Iterator[tuple]:
    """(anchor, positive, its score, found ids, their scores) for one pair of blocks."""
    anchors, there = _one_per_id(anchors), _one_per_id(there)
    points, asked = np.stack(there["vector"]), np.stack(anchors["vector"])
    tree = CoverTree(points)
    points, ids, labels = points[tree.order], there["vec_id"].to_numpy()[tree.order], there["label"].to_numpy()[tree.order]
    rows = list(zip(*(anchors[c] for c in anchors.columns if c in ("vec_id", "label", "positives")), strict=True))
    for start in range(0, len(rows), ANCHORS_AT_ONCE):
        low, high = tree.bounds(asked[start:start + ANCHORS_AT_ONCE])
        for i, (anchor, label, *positives) in enumerate(rows[start:start + ANCHORS_AT_ONCE]):
            vector = asked[start + i]

            def score(first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
                wanted = labels[first:end] != label if window else (labels[first:end] == label) & (ids[first:end] != anchor)
                return (points[first:end] @ vector)[wanted], ids[first:end][wanted]

            given = [(p["positive_id"], p["positive_score"]) for p in positives[0]] if window else [(anchor, 0.0)]
            open_ = [Best(k, of, *window) if window else Best(k) for _, of in given]
            descend(tree, low[i], high[i], open_, score)
            for (positive, of), best in zip(given, open_, strict=True):
                yield anchor, positive, of, best.ids, best.scores


def _best_rows(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], k: int, window: tuple[float, float] | None) -> DataFrame:
    """The best ``k`` rows for each anchor and positive, over all pairs of blocks."""
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "a", "c"]
    left = anchors.select("*", F.size("vector").alias("length"), dealt(blocks[0]).alias("a"), every(blocks[1]).alias("c"))
    right = candidates.select("*", F.size("vector").alias("length"), every(blocks[0]).alias("a"), dealt(blocks[1]).alias("c"))

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = list(_search(asked, there, k, window)) if len(asked) and len(there) else []
        sizes = [len(ids) for *_, ids, _ in found]
        columns = {name: np.repeat([row[i] for row in found], sizes) for i, name in enumerate(["anchor_id", "positive_id", "positive_score"])}
        joined = lambda i: np.concatenate([row[i] for row in found]) if found else []
        return pd.DataFrame(columns | {"vec_id": joined(3), "score": joined(4)})

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "anchor_id long, positive_id long, positive_score double, vec_id long, score double"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    candidates: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[float, float] = (50, 95)
) -> DataFrame:
    """The best ``negatives`` rows of other labels within ``window`` percent of each positive's score.

    Both tables have vec_id, label and ``vector``, an array of numbers. Each anchor has up to ``positives``
    positives, never itself. Equal scores go to the smaller id.
    """
    candidates, anchors = (
        side.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).where(USABLE)
        for side in (candidates, anchors)
    )
    parallel = min(32, candidates.sparkSession.sparkContext.defaultParallelism)
    blocks = anchors.count() // ANCHOR_BLOCK + 1, max(candidates.count() // CANDIDATE_BLOCK + 1, parallel)
    near = _best_rows(anchors, candidates, blocks, positives, None).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("positives")
    )
    found = _best_rows(anchors.join(near, "vec_id"), candidates, blocks, negatives, window)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def whole_components(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and ``vector``: components times ``scale``, rounded down, so that inner products are whole numbers.

    The vector is null if a component is null or not finite.
    """
    whole = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    return embeddings.select("vec_id", "label", F.expr(f"if({whole}, transform(embedding, x -> floor({scale} * double(x))), NULL)").alias("vector"))
