"""Hard negatives against scoring every pair."""

import numpy as np
import pytest

from tripcast.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, a int, positives string"


def brute_force(rows, anchors, positives=5, negatives=3):
    found = set()
    best = lambda scored, k: sorted(scored, key=lambda x: (-x[0], x[1]))[:k]
    for anchor, label, vector in anchors:
        scored = [(float(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector)]
        for score, positive, _ in best([x for x in scored if x[2] == label], positives):
            window = [x for x in scored if x[2] != label and 50 * score <= 100 * x[0] <= 95 * score]
            found |= {(anchor, positive, n, x[1], score, x[0]) for n, x in enumerate(best(window, negatives), 1)}
    return found


@pytest.mark.parametrize("spread", [3, 40])
def test_all_pairs_agree(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    random = np.random.default_rng(spread)
    centres = random.normal(0, 40, (6, 5))
    rows = [(i, int(random.integers(0, 4)), np.floor(centres[i % 6] + random.normal(0, spread, 5)).tolist()) for i in range(900)]
    rows += [(i, 1, rows[0][2]) for i in range(900, 960)] + [(i, 2, [0.0] * 5) for i in range(960, 970)] + [(970, 1, [1.0, 2.0]), (975, 1, [2.0, 2.0])]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    found = hard_negatives.mine(table, table.where("vec_id % 25 = 0")).collect()
    assert found and {tuple(r) for r in found} == brute_force(rows, [r for r in rows if r[0] % 25 == 0])
    assert len(found) == len({tuple(r) for r in found})


def test_tree_covers_its_rows_and_bounds_their_scores():
    random = np.random.default_rng(2)
    points = np.concatenate([random.normal(c, 1, (700, 3)) for c in (0, 30, 90)])
    tree, anchors = hard_negatives.CoverTree(points), random.normal(0, 9, (20, 3))
    low, high = tree.bounds(anchors)
    scores = anchors @ points[tree.order].T
    assert len(tree.first) > 10 and sorted(tree.order) == list(range(len(points)))
    for node, (first, end) in enumerate(zip(tree.first, tree.end)):
        assert (low[:, node] <= scores[:, first:end].min(axis=1)).all() and (scores[:, first:end].max(axis=1) <= high[:, node]).all()


def test_unusable_and_repeated_rows(spark):
    rows = [
        (0, 1, [4.0, 0.0]), (1, 1, [5.0, 0.0]), (2, 2, [4.0, 1.0]), (2, 2, [4.0, 1.0]), (2, 3, [4.5, 1.0]), (3, 2, None), (4, None, [4.0, 1.0]),
        (5, 2, [4.0, None]), (6, 2, [4.0, float("nan")]), (7, 2, []), (None, 2, [4.0, 1.0]), (0, 1, [4.0, 0.0]),
    ]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    assert [tuple(r) for r in hard_negatives.mine(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 2, 20.0, 16.0)]
    assert hard_negatives.mine(table.limit(0), table.limit(0)).count() == 0
    assert hard_negatives.mine(table, table.limit(0)).count() == 0
