"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aisle.llm import hard_negatives as hn
from aisle.llm.queries import mined_negatives

TABLE = "vec_id long, embedding array<float>, label int, id string, tree int"


def plain(rows, every=50, k=5, n=3, low=50, high=95):
    """Every score by a full sort; ``rows`` are (id, vector, label)."""
    out = []
    ints = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v, _ in rows}
    for a, _, label in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(ints[a], ints[i])), i, other) for i, _, other in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:k]:
            fits = [x for x in scored if x[2] != label and low * -s <= 100 * -x[0] <= high * -s][:n]
            out += [(a, p, r + 1, i, -s, -t) for r, (t, i, _) in enumerate(fits)]
    return sorted(out)


def _clustered(seed, n, spread, size=8):
    """Made-up vectors around a few centres, many of them equal."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    return [(i, (centres[i % 6] + spread * rng.normal(size=size) * (i % 3 > 0)).tolist(), int(rng.integers(3))) for i in range(n)]


@pytest.mark.parametrize("spread,scale", [(0.02, 1), (1.0, 1), (0.3, 1000)])
def test_equal_to_all_pairs(spark, monkeypatch, spread, scale):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hn, "TREE_ANCHORS", 20)
    rows = [(i, [x * scale for x in v], label) for i, v, label in _clustered(1, 400, spread)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], TABLE)
    got = hn.hard_negatives(df, F.col("id") % 5 == 0, positives=4, negatives=2, low_pct=30, high_pct=90)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 4, 2, 30, 90)


def test_bounds_spare_most_scores():
    rows = _clustered(2, 3000, 0.02)
    vectors = np.floor(256 * np.array([v for _, v, _ in rows])).astype(np.int64)
    order, slots, parents, distances = hn.spanning_tree(vectors[:300])
    assert sorted(order) == list(range(300)) and slots.max() <= np.log2(300)
    import pyarrow as pa
    table = pa.table({"id": np.arange(3000), "label": [r[2] for r in rows], "vector": list(vectors)})
    tree = pa.table({"slot": slots, "parent_slot": parents, "distance": distances})
    block, anchors, scored = hn.Block(table, vectors[:300]), vectors[:300][order], 0

    def near_the_top(i, low, high):
        exact = vectors @ anchors[i]
        assert (low <= exact).all() and (exact <= high).all()
        return np.flatnonzero(high >= 0.98 * exact.max())

    for _, places, _ in block.walk(anchors, tree, near_the_top):
        scored += len(places)
    assert scored < 0.3 * 300 * 3000


def test_odd_rows(spark):
    rows = _clustered(3, 120, 0.5)
    odd = [(200, None, 1), (250, [1.0] * 8, None), (300, [float("nan")] * 8, 1), (350, [None] * 8, 1), (None, [1.0] * 8, 1), (400, [], 1),
           (450, [1.0, 2.0], 1), rows[0], (500, [float("inf")] * 8, 2)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], TABLE)
    assert sorted(map(tuple, mined_negatives(df).collect())) == plain(rows)
    assert mined_negatives(spark.createDataFrame([], TABLE)).count() == 0
    assert mined_negatives(df.where("vec_id = 50")).count() == 0
