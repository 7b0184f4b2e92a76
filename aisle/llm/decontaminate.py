"""Benchmark decontamination: passages that documents share with test items, by winnowing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aisle.llm.arrays import ALNUM_WORDS, gram_hashes, split_words, text_chunks, xxh64
from aisle.llm.hash_filter import filter_of, may_hold
from aisle.llm.storage import numbered, stored

_PRINT = T.StructType([T.StructField("hash", T.LongType()), T.StructField("size", T.IntegerType()),
                       T.StructField("pos", T.IntegerType()), T.StructField("context", T.ArrayType(T.LongType()))])


def _winnowed(grams: np.ndarray, first: np.ndarray, k: int, w: int) -> np.ndarray:
    """Positions of the smallest (leftmost if equal) of each ``w`` consecutive grams inside one text."""
    n = len(grams) - w + 1
    if n <= 0:
        return np.empty(0, np.int64)
    last = first[1:] - (k + w - 1)  # where a text's last window starts
    edges = np.zeros(n + 1, np.int64)
    has = last >= first[:-1]
    np.add.at(edges, first[:-1][has], 1)
    np.add.at(edges, last[has] + 1, -1)
    inside = np.cumsum(edges[:-1]) > 0
    least, pos = grams[w - 1:w - 1 + n].copy(), np.full(n, w - 1)
    for j in range(w - 2, -1, -1):
        lower = grams[j:j + n] <= least
        least[lower], pos[lower] = grams[j:j + n][lower], j
    chosen = np.zeros(len(grams), bool)
    chosen[(pos + np.arange(n))[inside]] = True
    return np.flatnonzero(chosen)


def _prints(texts: pa.Array, k: int, window: int, short_sizes: list[int], items: bool,
            seen: np.ndarray | None) -> tuple[np.ndarray, pa.Array]:
    """Word count and fingerprints of each text.

    The context of a fingerprint is the hashes of the words around and in it, as far
    as a window that holds it can reach; words beyond the text's ends count as 0 in
    items and 1 in documents, so they never agree.
    """
    words = split_words(texts, ALNUM_WORDS)
    counts = np.diff(words.first)
    reach = window - k
    hashes = xxh64(words.data, words.starts, words.ends) | np.uint64(2)
    found = []
    grams = gram_hashes(hashes, k)
    found.append((grams, k, _winnowed(grams, words.first, k, window - k + 1)))
    for size in short_sizes:
        grams = gram_hashes(hashes, size)
        text = np.repeat(np.arange(len(counts)), counts)[:len(grams)]
        whole = np.arange(len(grams)) + size <= words.first[text + 1]
        if items:
            whole &= counts[text] == size
        found.append((grams, -size, np.flatnonzero(whole)))
    at, key, size = [], [], []
    for grams, s, pos in found:
        h = grams[pos]
        if seen is not None:
            hit = may_hold(seen, h)
            pos, h = pos[hit], h[hit]
        at.append(pos)
        key.append(h)
        size.append(np.full(len(pos), s, np.int32))
    at, key, size = np.concatenate(at), np.concatenate(key), np.concatenate(size)
    order = np.argsort(at, kind="stable")
    at, key, size = at[order], key[order], size[order]
    text = np.searchsorted(words.first, at, "right") - 1
    near = at[:, None] + np.arange(-reach, k + reach)
    outside = (near < words.first[text][:, None]) | (near >= words.first[text + 1][:, None])
    context = np.where(outside, np.uint64(0 if items else 1), np.append(hashes, np.uint64(0))[np.clip(near, 0, len(hashes))])
    width = k + 2 * reach
    rows = pa.StructArray.from_arrays([
        pa.array(key.view(np.int64)), pa.array(size), pa.array((at - words.first[text]).astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * width), pa.array(context.view(np.int64).ravel())),
    ], ["hash", "size", "pos", "context"])
    return counts, pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)), rows)


def _with_prints(table: DataFrame, k: int, window: int, short_sizes: list[int], items: bool,
                 seen: np.ndarray | None = None) -> DataFrame:
    """``id`` and ``row`` of a table with ``n_words`` and the array ``prints``."""
    schema = T.StructType([table.schema["id"], T.StructField("row", T.LongType()),
                           T.StructField("n_words", T.LongType()), T.StructField("prints", T.ArrayType(_PRINT))])
    seen_everywhere = table.sparkSession.sparkContext.broadcast(seen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_chunks(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                counts, prints = _prints(part.column("text"), k, window, short_sizes, items, seen_everywhere.value)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("row"), pa.array(counts.astype(np.int64)),
                                                  prints], ["id", "row", "n_words", "prints"])

    return table.select("id", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(run, schema)


def benchmark_hits(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                   text_col: str = "text", window: int = 10, k: int = 5) -> DataFrame:
    """Mark the words of documents that repeat a passage of a test item.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, with
    A-Z in lower case. A passage is ``window`` consecutive words of an item, or a
    whole item of fewer words. Of each ``window - k + 1`` consecutive k-word grams
    the smallest hash is kept on both sides, so any shared passage shares a kept
    gram at the same place; matches are then extended word by word.

    Returns one row for each row of ``docs``: ``id``, ``n_words``, ``n_hit`` (words
    inside a shared passage) and ``items`` (sorted ids, as text, of the items that
    share one). Null and empty texts have no words and no hits. An item without an
    id still marks words but isn't named; repeated items are named once.
    """
    items = items.select(F.col(item_id).alias("id"), F.col(text_col).alias("text"))
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text_col).alias("text"))
    tests = stored(_with_prints(items, k, window, list(range(1, window)), True), "test-fingerprints")
    tests = tests.select("id", "n_words", F.explode("prints").alias("p")).select("id", "n_words", "p.*")
    short_sizes = sorted(r[0] for r in tests.where("size < 0").select(-F.col("size")).distinct().collect())  # below window
    found = stored(_with_prints(docs, k, window, short_sizes, False, filter_of(tests, "hash")), "document-fingerprints")

    reach = window - k
    d = found.select("row", F.explode("prints").alias("p")).select("row", "p.*").alias("d")
    t = tests.alias("t")
    agree = F.zip_with("d.context", "t.context", lambda x, y: x == y)
    pairs = (d.join(t, (F.col("d.hash") == F.col("t.hash")) & (F.col("d.size") == F.col("t.size")))
             .select("row", F.col("t.id").alias("item"), "d.pos", "d.size",
                     F.array_position(F.reverse(F.slice(agree, 1, reach)), False).alias("before"),
                     F.array_position(F.slice(agree, k + reach + 1, reach), False).alias("after")))
    length = lambda c: F.when(F.col(c) == 0, reach).otherwise(F.col(c) - 1)
    short = F.col("size") < 0
    spans = (pairs.select("row", "item",
                          F.when(short, F.col("pos")).otherwise(F.col("pos") - length("before")).cast("long").alias("start"),
                          F.when(short, F.col("pos") - F.col("size")).otherwise(F.col("pos") + k + length("after")).cast("long").alias("end"),
                          short.alias("short"))
             .where(F.col("short") | (F.col("end") - F.col("start") >= window)))
    union = F.aggregate(F.array_sort(F.collect_set(F.struct("start", "end"))),
                        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
                        lambda a, s: F.struct((a.n + F.greatest(F.lit(0), s.end - F.greatest(a.upto, s.start))).alias("n"),
                                              F.greatest(a.upto, s.end).alias("upto")), lambda a: a.n)
    hits = spans.groupBy("row").agg(union.alias("n_hit"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    return (found.select("id", "row", "n_words").join(hits, "row", "left")
            .select("id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text_col: str = "text",
                      window: int = 10) -> DataFrame:
    """The rows of ``docs``, columns unchanged, that share no passage with a test item."""
    rows, row = numbered(docs)
    hits = benchmark_hits(rows, items, row, item_id, text_col, window)
    return rows.join(hits.where("n_hit > 0").select(F.col("id").alias(row)), row, "left_anti").drop(row)
