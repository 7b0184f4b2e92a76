"""Exact top-k inner-product search over integer vectors with a bit-sliced index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

INDEX_ROWS = 16_384  # vectors, about, in one block of the index
QUERY_ROWS = 1_024   # queries, about, that meet a block in one task
DROPPED_BITS = 3     # lowest bits of each component that the index leaves out


class BitSlices:
    """A block of integer vectors, stored as one bitmap for each component and bit.

    Bitmaps hold one bit for each vector. Components are shifted to start at 0. The
    lowest ``DROPPED_BITS`` bits are left out, so sums over the bitmaps are lower
    bounds, with a known gap, of scores.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        shifted = (vectors - vectors.min()) >> DROPPED_BITS
        self.width = max(1, int(shifted.max()).bit_length())
        padding = -len(ids) % 64
        bits = (shifted.T[:, None, :] >> np.arange(self.width)[:, None]) & 1
        packed = np.packbits(np.pad(bits.astype(np.uint8), ((0, 0), (0, 0), (0, padding))), axis=2)
        packed = np.ascontiguousarray(packed).view(np.uint64)
        self.slices = np.stack((packed, ~packed))  # as they are, and as distances from the largest value
        self.all = np.packbits(np.pad(np.ones(len(ids), np.uint8), (0, padding))).view(np.uint64)

    def sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of each vector's weighted sum of components, lowest bit first.

        A negative weight counts the distance from the largest value instead, which
        adds the same amount to all vectors. Three bitmaps of one weight become one of
        that weight and one carried to the next, until one is left.
        """
        sign, weight = (query < 0).astype(int), np.abs(query)
        levels: list[list[np.ndarray]] = [[] for _ in range(int(weight.max()).bit_length() + self.width)]
        for bit in range(int(weight.max()).bit_length()):
            used = np.flatnonzero(weight >> bit & 1)
            part = self.slices[sign[used], used]
            for k in range(self.width):
                levels[bit + k].append(part[:, k])
        out, carried = [], []
        while levels or carried:
            maps = (levels.pop(0) if levels else []) + carried
            rows, carried = np.concatenate(maps) if maps else np.zeros((0, len(self.all)), np.uint64), []
            while len(rows) > 1:
                n = len(rows) // 3
                if n:
                    a, b, c = rows[:n], rows[n:2 * n], rows[2 * n:3 * n]
                    odd = a ^ b
                    carried.append((a & b) | (odd & c))
                    rows = np.concatenate((odd ^ c, rows[3 * n:]))
                else:
                    carried.append(rows[:1] & rows[1:])
                    rows = rows[:1] ^ rows[1:]
            out.append(rows[0] if len(rows) else np.zeros_like(self.all))
        return out

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but ``own_id``, ties to the smaller id."""
        rows = self.all & ~np.packbits(np.pad(self.ids == own_id, (0, -len(self.ids) % 64))).view(np.uint64)
        if query.any() and np.bitwise_count(rows).sum() > k:
            sums = self.sums(query)
            least, above, level = 0, np.zeros_like(rows), rows
            for bit in reversed(range(len(sums))):  # the k-th largest sum, from its highest bit
                ones = level & sums[bit]
                if np.bitwise_count(above | ones).sum() >= k:
                    least, level = least | 1 << bit, ones
                else:
                    above, level = above | ones, level & ~sums[bit]
            gap = int(np.abs(query).sum()) * ((1 << DROPPED_BITS) - 1)
            least = max(0, least - -(-gap >> DROPPED_BITS) - 1)
            above, level = np.zeros_like(rows), rows
            for bit in reversed(range(len(sums))):  # all vectors whose true score may reach it
                if least >> bit & 1:
                    level = level & sums[bit]
                else:
                    above, level = above | (level & sums[bit]), level & ~sums[bit]
            rows = above | level
        found = np.flatnonzero(np.unpackbits(rows.view(np.uint8), count=len(self.ids)))
        scores = self.vectors[found] @ query
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found][best], scores[best]


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Columns ``id`` and ``vector`` of integers ``floor(scale * x)``, one row for each id.

    Rows without an id, and vectors that are null, empty, or hold null or non-finite
    components are left out. Of rows with the same id the smallest vector counts.
    """
    vector = F.col(vector_col)
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & (F.size(vector) > 0) & ~bad)
            .select(F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector")))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    ``is_query`` selects queries by the column ``id``. Vectors and queries are dealt
    into blocks of bounded size by a hash of their ids, and each block of vectors
    meets each block of queries in a task of its own. Only vectors of a query's
    length are compared with it.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id. A query with fewer candidates has fewer rows.
    """
    rows = quantised(vectors, id_col, vector_col, scale).withColumn("size", F.size("vector"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, chunks = n_rows // INDEX_ROWS + 1, n_queries // QUERY_ROWS + 1

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))))

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(index) and len(queries):
            slices = BitSlices(_matrix(index), index.column("id").to_numpy())
            for own, query in zip(queries.column("id").to_pylist(), _matrix(queries)):
                found += [(own, int(i), int(s)) for i, s in zip(*slices.top(query, own, k))]
        return pa.table([pa.array([f[j] for f in found], pa.int64()) for j in range(3)], ["query_id", "vec_id", "score"])

    keys = ("size", "block", "chunk")
    best = (dealt(rows, "block", blocks, "chunk", chunks).groupBy(*keys)
            .cogroup(dealt(rows.where(is_query), "chunk", chunks, "block", blocks).groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
