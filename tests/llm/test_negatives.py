"""Hard negatives against scoring every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from countwise.llm import negatives


def clusters(seed, n, dims, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dims)) * rng.uniform(0.5, 3, (12, 1))
    return np.floor(64 * (centres[rng.integers(0, 12, n)] + spread * rng.normal(size=(n, dims)))).astype(np.int64), rng


@pytest.mark.parametrize(("dims", "spread"), [(3, 0.05), (16, 0.2), (40, 2.0)])
def test_search_finds_what_scoring_all_rows_finds(dims, spread):
    vectors, rng = clusters(dims, 3000, dims, spread)
    vectors[500:1200] = vectors[7]  # a frequent vector, with ties by id
    ids, labels = rng.permutation(3000), rng.integers(0, 3, 3000)
    chosen = rng.choice(3000, 40, replace=False)
    scores = vectors[chosen] @ vectors.T
    low = np.sort(rng.choice(scores.reshape(-1), (40, 2)), 1)
    high = np.column_stack([low[:, 1], np.full(40, 1 << 60)])
    low[0, 1], high[0, 1] = 5, 4
    for same in (True, False):
        found = negatives.search(vectors, ids, labels, vectors[chosen], ids[chosen], labels[chosen], low, high, same, 7)
        expected = []
        for a, row in enumerate(chosen):
            for w in range(2):
                fits = ((labels == labels[row]) == same) & (ids != ids[row]) & (scores[a] >= low[a, w]) & (scores[a] <= high[a, w])
                best = sorted((-scores[a, r], ids[r]) for r in np.flatnonzero(fits))[:7]
                expected += [(2 * a + w, -score, k) for score, k in best]
        assert [tuple(x) for x in found.T] == expected


def test_radii_cover_all_rows_below_a_node():
    points = clusters(1, 4000, 8, 0.3)[0].astype(float)
    tree = negatives.cover_tree(points)
    assert sorted(tree.order) == [*range(4000)] and len(tree.radius) > 50
    for centre, radius, (start, end) in zip(tree.centre, tree.radius, tree.rows):
        assert np.sqrt(((points[tree.order[start:end]] - points[centre]) ** 2).sum(1).max(initial=0)) <= radius + 1e-6


def test_table_with_odd_rows(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.9, 0.1]), (2, 1, [0.5, 0.5]), (3, 2, [0.6, 0.3]), (4, 2, [0.2, 0.9]), (5, 2, [0.6]),
            (6, None, [1.0, 1.0]), (7, 2, None), (8, 2, [float("nan"), 1.0]), (9, 2, [None, 1.0]), (10, 2, [float("inf"), 0.0]),
            (None, 2, [0.6, 0.3]), (5, 2, [0.6]), (11, 2, [1e30, 0.0]), (12, 2, []), (13, 3, [-1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("score", F.lit("x"))
    found = {tuple(row) for row in negatives.hard_negatives(table, F.col("vec_id") == 0, scale=10).collect()}
    # Scores with row 0 (10, 0): 80 and 50 for rows 1 and 2 (0.9 as a float is just below 0.9), 60 for rows 3 and 5, 20 for row 4.
    assert found == {(0, 1, 1, 3, 80, 60), (0, 1, 2, 5, 80, 60), (0, 2, 1, 4, 50, 20)}
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    alone = table.where("vec_id < 2")
    assert negatives.hard_negatives(alone, F.col("vec_id") == 0).count() == 0
