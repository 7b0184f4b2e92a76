"""Near-duplicate documents by 64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aisle.llm.arrays import BLOCK, SPACED_WORDS, Words, split_words, text_chunks, xxh64
from aisle.llm.components import connected_components
from aisle.llm.storage import numbered, stored


def _fingerprints(words: Words, shingle: int) -> np.ndarray:
    """One 64-bit fingerprint for each text."""
    counts = np.diff(words.first)
    size = np.minimum(counts, shingle)
    n = np.where(counts > 0, counts - size + 1, 0)
    owner = np.repeat(np.arange(len(n)), n)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + words.first[owner]
    ones = np.zeros((len(n), 64), np.int64)
    for lo in range(0, len(owner), BLOCK):
        own, at = owner[lo:lo + BLOCK], first[lo:lo + BLOCK]
        hashes = xxh64(words.data, words.starts[at], words.ends[at + size[own] - 1])
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        begins = np.flatnonzero(np.diff(own, prepend=-1))
        ones[own[begins]] += np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > n[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (long) for each row of ``docs``.

    Words are what ASCII white space separates, with A-Z in lower case. A bit is 1
    if it is set in more than half of the XXH64 hashes (seed 42) of the shingles,
    repeats included. A text of fewer words is one shingle; without words, or
    null, it has fingerprint 0.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = [_fingerprints(split_words(texts[lo:hi], SPACED_WORDS), shingle) for lo, hi in text_chunks(texts)]
            marks = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks)], ["id", "fingerprint"])

    return source.mapInArrow(run, schema)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the fewest segments of which one differs by at most one bit."""
    n = max_bits // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _variants(max_bits: int) -> tuple[Column, Column]:
    """For each fingerprint, the keys under which it meets others, as two arrays.

    A key is a segment's number and value with one bit taken out, or with none. A
    fingerprint lies on the left under keys whose bit it lacks and on the right
    under those whose bit it has, so two fingerprints that differ in just that bit
    of a segment meet once; equal segments meet under the whole value.
    """
    f = F.col("fingerprint")
    left, right = [], []
    for first, width in _segments(max_bits):
        value = F.shiftrightunsigned(f, first).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        whole = F.struct(F.lit(64 + first).alias("bit"), value.alias("rest"))
        left.append(whole)
        right.append(whole)
        for bit in range(width):
            key = F.struct(F.lit(first + bit).alias("bit"), value.bitwiseAND(F.lit(~(1 << bit))).alias("rest"))
            has = F.shiftrightunsigned(f, first + bit).bitwiseAND(F.lit(1)) == 1
            left.append(F.when(~has, key))
            right.append(F.when(has, key))
    return F.array_compact(F.array(*left)), F.array_compact(F.array(*right))


def fingerprint_links(marks: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct values of ``fingerprint`` that differ in 1 to ``max_bits`` bits.

    Of ``max_bits // 2 + 1`` segments at least one differs by one bit or none, so an
    equality join on segments with one bit taken out finds every pair.
    """
    left, right = _variants(max_bits)
    keyed = lambda keys, name: (marks.select(F.explode(keys).alias("k"), F.col("fingerprint").alias(name))
                                .select("k.bit", "k.rest", name))
    near = ((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            & ((F.col("l.bit") < 64) | (F.col("a") < F.col("b"))))
    return (keyed(left, "a").alias("l").join(keyed(right, "b").alias("r").hint("merge"),
            (F.col("l.bit") == F.col("r.bit")) & (F.col("l.rest") == F.col("r.rest")) & near)
            .select("a", "b"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row for each row of ``docs``: ``id``, ``fingerprint`` (long) and
    ``component``, the smallest id in its group (null if the group has no id).
    Equal texts share one fingerprint and are joined only once for all of them.
    Texts without words are linked by their fingerprint 0 like any others. An empty
    table gives no rows; repeated rows are returned as often as they come.
    """
    marks = stored(fingerprint_texts(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(marks.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = rooted.join(least, "root").select("fingerprint", "component")
    return marks.join(stored(named, "components"), "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of each group of near-duplicate texts, with the columns of ``docs``.

    Rows are told apart by their place in the table, not by an id, so repeated ids
    and null ids are safe. The first row of a group stays.
    """
    rows, row = numbered(docs)
    groups = simhash_groups(rows, row, text_col, shingle, max_bits)
    kept = groups.where("id = component").select(F.col("id").alias(row))
    return rows.join(kept, row, "left_semi").drop(row)
