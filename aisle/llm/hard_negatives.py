"""Hard negatives for contrastive training, found with bounds along a spanning tree of anchors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle.llm.storage import stored

BLOCK_ROWS = 8_192   # vectors, about, that meet a tree in one task
TREE_ANCHORS = 8_192  # anchors, about, in one spanning tree
DENSE = 0.2          # share of a block from which scoring all of it is cheaper than picking rows


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order to visit the vectors along a minimum spanning tree, with slots for what their children need.

    Returns the vectors' numbers in that order, the slot where each keeps its bounds, the
    slot of its parent (-1 for the root) and the distance from it. The child with the most
    vectors below it comes last and takes over its parent's slot, so a tree of n vectors
    needs log2(n) slots.
    """
    n, v = len(vectors), vectors.astype(float)
    squares = (v * v).sum(1)
    near, parent, free = np.full(n, np.inf), np.full(n, -1), np.ones(n, bool)
    added, at = [], 0
    for _ in range(n):
        free[at] = False
        added.append(at)
        distance = squares + squares[at] - 2 * (v @ v[at])
        closer = free & (distance < near)
        near[closer], parent[closer] = distance[closer], at
        at = int(np.where(free, near, np.inf).argmin())
    below, children = np.ones(n, np.int64), [[] for _ in range(n)]
    for i in reversed(added[1:]):
        below[parent[i]] += below[i]
        children[parent[i]].append(i)
    rows, open_ = [], [(0, 0, -1)]
    while open_:
        i, slot, parent_slot = open_.pop()
        rows.append((i, slot, parent_slot))
        last, *others = sorted(children[i], key=lambda c: -below[c]) or [None]
        if last is not None:
            open_.append((last, slot, slot))
            open_ += [(c, slot + 1, slot) for c in others]
    order, slots, parents = np.array(rows).T
    return order, slots, parents, np.sqrt(((v[order] - v[parent[order]]) ** 2).sum(1))


class Block:
    """Vectors of one task, by id, with their norms and the places of each label."""

    def __init__(self, table: pa.Table, anchors: np.ndarray):
        table = table.sort_by("id")
        self.ids, self.labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        vectors = _matrix(table)
        largest = int(np.abs(vectors).max(initial=0)) * int(np.abs(anchors).sum(1).max(initial=0))
        self.kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64  # sums stay exact
        self.vectors, self.norms = vectors.astype(self.kind), np.sqrt((vectors.astype(float) ** 2).sum(1))
        self.own = {label: np.flatnonzero(self.labels == label) for label in np.unique(self.labels)}

    def walk(self, anchors: np.ndarray, tree: pa.Table, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor the places that ``wanted`` picks by lower and upper bounds, and their exact scores.

        A score differs from the one at the parent anchor by at most the distance of the
        two anchors times the vector's norm.
        """
        slots, parents, distances = (tree.column(c).to_numpy() for c in ("slot", "parent_slot", "distance"))
        kept: dict[int, tuple[np.ndarray, np.ndarray]] = {-1: (np.full(len(self.ids), -np.inf), np.full(len(self.ids), np.inf))}
        for i, anchor in enumerate(anchors.astype(self.kind)):
            low, high = kept[parents[i]]
            reach = distances[i] * self.norms * (1 + 1e-9)
            low, high = low - reach, high + reach
            places = wanted(i, low, high)
            if len(places) > DENSE * len(self.ids):
                low = high = self.vectors @ anchor
                scores = low[places]
            else:
                scores = self.vectors[places] @ anchor
                low[places] = high[places] = scores
            kept[slots[i]] = low, high
            yield i, places, scores.astype(np.int64)


def _best(places: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` places with the highest scores, ties to the smaller place; places ascend."""
    if len(places) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, ties = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        on = np.concatenate((above, ties[:k - len(above)]))
        places, scores = places[on], scores[on]
    return places, scores


def _same_label(index: pa.Table, tree: pa.Table, k: int) -> Iterator[tuple[int, int, int]]:
    """Anchor, vector and score of the ``k`` best other vectors of each anchor's label."""
    anchors = _matrix(tree)
    block, labels, ids = Block(index, anchors), tree.column("label").to_numpy(), tree.column("id").to_numpy()

    def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        own = block.own.get(labels[i], np.empty(0, np.int64))
        own = own[block.ids[own] != ids[i]]
        return own if len(own) <= k else own[high[own] >= np.partition(low[own], len(own) - k)[len(own) - k]]

    for i, places, scores in block.walk(anchors, tree, wanted):
        for place, score in zip(*_best(places, scores, k)):
            yield int(ids[i]), int(block.ids[place]), int(score)


def _other_labels(index: pa.Table, tree: pa.Table, k: int, low_pct: int, high_pct: int) -> Iterator[tuple[int, int, int, int]]:
    """Anchor, positive score, vector and score of the ``k`` best vectors of other labels in each positive's window."""
    anchors = _matrix(tree)
    block, labels, ids = Block(index, anchors), tree.column("label").to_numpy(), tree.column("id").to_numpy()
    windows = [sorted({s for s in w if low_pct * s <= high_pct * s}) for w in tree.column("positives").to_pylist()]

    def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if not windows[i]:
            return np.empty(0, np.int64)
        return np.flatnonzero((100 * high >= low_pct * windows[i][0]) & (100 * low <= high_pct * windows[i][-1]) & (block.labels != labels[i]))

    for i, places, scores in block.walk(anchors, tree, wanted):
        for positive in windows[i]:
            on = np.flatnonzero((100 * scores >= low_pct * positive) & (100 * scores <= high_pct * positive))
            for place, score in zip(*_best(places[on], scores[on], k)):
                yield int(ids[i]), positive, int(block.ids[place]), int(score)


def _table(rows: Iterator[tuple[int, ...]], schema: str) -> pa.Table:
    names, rows = [c.split()[0] for c in schema.split(", ")], list(rows)
    return pa.table([pa.array([r[j] for r in rows], pa.int64()) for j in range(len(names))], names)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_pct: int = 50,
                   high_pct: int = 95, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = 256) -> DataFrame:
    """Vectors of another label that score nearly as high with an anchor as its positives do.

    Components become integers ``floor(scale * x)``, and a score is the inner product with
    the anchor; ties go to the smaller id. ``is_anchor`` selects anchors by the column
    ``id``. An anchor's positives are its ``positives`` best other vectors of its label. For
    each, the ``negatives`` best vectors of other labels count whose score is between
    ``low_pct`` and ``high_pct`` percent of the positive's.

    Anchors are dealt into spanning trees and vectors into blocks, both of bounded size.
    Each tree meets each block in a task of its own, where only vectors are scored whose
    bounds allow them to count.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id or label, and vectors that
    are null, empty, or hold null or non-finite components take no part; of rows with the
    same id the one with the smallest label and vector counts. Only vectors of one length are compared.
    """
    vector = F.col(vector_col)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = stored(
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector) > 0) & ~bad)
        .select(F.col(id_col).cast("long").alias("id"), F.struct(
            F.col(label_col).alias("label"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")).alias("r"))
        .groupBy("id").agg(F.min("r").alias("r"))
        .select("id", F.xxhash64("r.label").alias("label"), "r.vector", F.size("r.vector").alias("size")), "labelled-vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    blocks, trees = n_rows // BLOCK_ROWS + 1, n_anchors // TREE_ANCHORS + 1

    def dealt(df: DataFrame, column: str, n: int) -> DataFrame:
        return df.withColumn(column, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))

    def plant(anchors: pa.Table) -> pa.Table:
        anchors = anchors.sort_by("id")
        order, slots, parents, distances = spanning_tree(_matrix(anchors))
        return (anchors.take(order).append_column("step", pa.array(np.arange(len(order)))).append_column("slot", pa.array(slots))
                .append_column("parent_slot", pa.array(parents)).append_column("distance", pa.array(distances)))

    planted = stored(
        rows.where(is_anchor).withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int")).groupBy("size", "tree")
        .applyInArrow(plant, "id long, label long, vector array<long>, size int, tree int, step long, slot long, parent_slot long, distance double"),
        "anchor-trees")
    index = dealt(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")), "tree", trees)

    def search(anchors: DataFrame, find: Callable[[pa.Table, pa.Table], Iterator[tuple[int, ...]]], schema: str) -> DataFrame:
        def run(vectors: pa.Table, tree: pa.Table) -> pa.Table:
            return _table(find(vectors, tree.sort_by("step")) if len(vectors) and len(tree) else iter(()), schema)

        keys = ("size", "tree", "block")
        return index.groupBy(*keys).cogroup(dealt(anchors, "block", blocks).groupBy(*keys)).applyInArrow(run, schema)

    def ranked(df: DataFrame, score: str, own: str, k: int, *keys: str) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), own))).where(F.col("rank") <= k)

    near = stored(ranked(search(planted, lambda v, t: _same_label(v, t, positives), "anchor_id long, positive_id long, positive_score long"),
                         "positive_score", "positive_id", positives, "anchor_id").drop("rank"), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positives"))
    found = search(planted.join(scores, "id", "left").withColumn("positives", F.coalesce("positives", F.array().cast("array<long>"))),
                   lambda v, t: _other_labels(v, t, negatives, low_pct, high_pct),
                   "anchor_id long, positive_score long, negative_id long, negative_score long")
    best = ranked(found, "negative_score", "negative_id", negatives, "anchor_id", "positive_score")
    return near.join(best, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
