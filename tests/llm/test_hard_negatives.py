import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stellate.llm.hard_negatives import Leaves, bounds, mine_hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int"


def mine(rows, anchors, positives=5, negatives=5):
    """Compares every anchor with every row."""
    whole = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
             if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor in anchors & set(whole):
        vector, own = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, label) for i, (other, label) in whole.items() if i != anchor)
        for positive_score, positive, _ in [s for s in scored if s[2] == own][:positives]:
            fits = [s for s in scored if s[2] != own and 80 * -positive_score <= 100 * -s[0] <= 100 * -positive_score]
            out |= {(anchor, positive, rank, i, -positive_score, -score)
                    for rank, (score, i, _) in enumerate(fits[:negatives], 1)}
    return out


def vectors(n, size=6, seed=3):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(8, size))
    return [(i, (centres[i % 8] + random.normal(size=size) / 2).astype(np.float32).tolist(), int(random.integers(0, 4)))
            for i in range(n)]


@pytest.mark.parametrize("tile_rows", [20, 150, 8192])
def test_negatives_match_comparing_all_rows(spark, tile_rows):
    rows = vectors(900)
    same = rows[5][1]
    rows += [(i, same, i % 3) for i in range(900, 1300)]  # a third of all rows hold the same vector
    found = mine_hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 50 == 0, tile_rows=tile_rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == mine(rows, {i for i in range(0, 1300, 50)})


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.8, 0.0], 2), (3, [0.8, 0.0], 2), (4, None, 1), (5, [1.0, None], 1),
            (6, [nan, 1.0], 1), (7, [inf, 1.0], 2), (8, [1.0, 1.0], None), (None, [1.0, 1.0], 2), (9, [0.85], 3), (10, [], 4),
            (20, [-1.0, -1.0], 5), (21, [1.0, 1.0], 5)]
    table = spark.createDataFrame(rows, COLUMNS).withColumn("label and id", F.lit("extra")).withColumn("tile", F.lit("clash"))
    found = {tuple(r) for r in mine_hard_negatives(table.union(table), F.col("vec_id") % 10 == 0).collect()}
    want = mine(rows, {0, 10, 20})
    assert found == want and {r[3] for r in want} == {2, 3, 9}
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0


def test_boxes_bound_every_score():
    rows = np.array([v for _, v, _ in vectors(700)])
    tree = Leaves(np.arange(700), np.zeros(700), rows, leaf_rows=20)
    low, high = bounds(rows[:50], tree.low, tree.high)
    assert sum(len(own) for own, _, _ in tree.leaves) == 700 and max(len(own) for own, _, _ in tree.leaves) <= 22
    for leaf, (_, _, inside) in enumerate(tree.leaves):
        scores = rows[:50] @ inside.T
        assert (scores >= low[:, [leaf]] - 1e-9).all() and (scores <= high[:, [leaf]] + 1e-9).all()
