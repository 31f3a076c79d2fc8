"""Hard negatives against a search through all rows, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import negatives

KIND = "vec_id long, embedding array<float>, label int, score string, anchor_id string"


def brute_force(rows, is_anchor, k=5):
    """rows: {id: (label, whole-number vector)}."""
    found = []
    for a, (label, x) in rows.items():
        if not is_anchor(a):
            continue
        scored = sorted((-int(x @ y), i, other) for i, (other, y) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            fit = [(n, i) for n, i, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p][:k]
            found += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("centres", [3, 40])
def test_negatives_equal_brute_force(spark, monkeypatch, centres):
    monkeypatch.setattr(negatives, "TREE_ROWS", 300)
    draw = np.random.default_rng(centres)
    table = (draw.normal(size=(centres, 9))[draw.integers(0, centres, 900)] + draw.normal(size=(900, 9)) / 4).astype(np.float32)
    table[200:260] = table[200]  # copies tie
    labels = np.where(draw.random(900) < 0.4, 1, draw.integers(0, 5, 900))
    rows = [(i, x.tolist(), int(y), "own", "own") for i, (x, y) in enumerate(zip(table, labels, strict=True))]
    odd = [(1000, None, 1), (1020, [1.0, None], 1), (1040, [float("nan")] * 9, 1), (1060, [float("inf")], 2), (1080, [1.0] * 9, None), (None, [1.0] * 9, 1)]
    vectors = spark.createDataFrame([*rows, rows[20], rows[21], *((*x, None, None) for x in odd)], KIND).repartition(4)
    found = negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()
    whole = np.floor(256 * table.astype(float)).astype(int)
    want = brute_force({i: (labels[i], whole[i]) for i in range(900)}, lambda i: i % 20 == 0)
    assert len(want) > 100 and sorted(map(tuple, found)) == want


def test_few_rows_short_vectors_and_empty_tables(spark):
    rows = [(0, [1.0, 2.0], 1), (1, [2.0], 1), (2, [], 1), (3, [1.85, 0.0, 9.0], 2), (4, [-5.0], 3), (5, [2.0], 2), (5, [9.0], 7)]
    vectors = spark.createDataFrame([(i, x, y, None, None) for i, x, y in rows], KIND)
    found = negatives.hard_negatives(vectors, F.col("vec_id") == 0, scale=10.0).collect()
    # Row 5 counts with its smallest label; the empty vector scores 0 with all, and nothing of another label does.
    assert sorted(map(tuple, found)) == [(0, 1, 1, 5, 200, 200), (0, 1, 2, 3, 200, 180)]
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(vectors.where("label = 1"), F.lit(True)).count() == 0


def test_boxes_bound_the_scores_inside_and_are_skipped():
    draw = np.random.default_rng(1)
    table = draw.integers(-50, 50, (4, 6))[draw.integers(0, 4, 1000)] * 20 + draw.integers(-9, 9, (1000, 6))
    order = negatives.tile_order(table)
    assert sorted(order) == list(range(1000))
    tree, anchors = negatives.Tree(order, np.zeros(1000, int), table[order]), table[:7]
    low, high = tree.bounds(anchors)
    for leaf in range(-(-1000 // negatives.LEAF)):
        scores = anchors @ tree.table[leaf * negatives.LEAF : (leaf + 1) * negatives.LEAF].T
        assert (low[:, leaf] <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high[:, leaf]).all()
    opened = []
    fits = lambda rows: opened.append(rows) or np.ones(len(tree.ids[rows]), bool)
    best = negatives.best_in_windows(tree, anchors[0], low[0].tolist(), high[0].tolist(), [True] * len(tree.children), fits, [(negatives.LOWEST, negatives.HIGHEST)], 5)
    scores = table @ anchors[0]
    assert best == [[(-scores[i], i) for i in np.lexsort((np.arange(1000), -scores))[:5]]]
    assert len(opened) < 20
