"""Near-duplicate passages across documents, found by the smallest hashes in runs of shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aisle.llm.arrays import ALNUM_WORDS, gram_hashes, mixed, split_words, text_chunks, xxh64
from aisle.llm.components import connected_components
from aisle.llm.hash_filter import filter_of, may_hold
from aisle.llm.storage import stored

SHINGLE = 5
GAPS = (20, 12, 5, 0)  # shingles that two passages may lack between ones they share, widest first
SHIFT = 20             # places by which edits may have moved a shingle against its neighbours
ROUNDS = 3             # times that documents with a common run of words are compared with one of them, before each with each
GROUP = 512            # places with a common run of words that one task compares with others
_LAST = np.uint64(1 << 63)             # marks hashes that are taken only if there is no other
_SHORT = (1 << 15) - 1  # short hashes run from 1 to this
_PLACE = np.uint64((1 << 26) - 1)  # low bits of a hash that give way to the shingle's place


def _shared_between_edits(similarity: float) -> float:
    """Shingles that similar passages share for each edit, which leaves ``2 * SHINGLE - 1`` or more that only one has."""
    return similarity * (2 * SHINGLE - 1) / (1 - similarity) if similarity < 1 else math.inf


def _least_share(similarity: float) -> float:
    """Share of the shingles of one of two similar passages, that with fewer, which the other surely has."""
    return 2 * similarity / (1 + similarity)


def least_shared_run(width: int, similarity: float) -> int:
    """Shingles in a row that two passages of ``width`` shingles or more surely share if they are so similar."""
    shared, for_edit = math.ceil(_least_share(similarity) * width - 1e-9), _shared_between_edits(similarity)
    edits = int(shared / for_edit + 1e-9)
    return max(1, math.ceil(min(shared / (edits + 1), for_edit * (edits + 1) / (edits + 2)) - 1e-9))


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of all texts, and where each text's shingles start.

    Shingles that reach into the next text are left out.
    """
    words = split_words(texts, ALNUM_WORDS)
    grams = gram_hashes(xxh64(words.data, words.starts, words.ends), SHINGLE)
    counts = np.maximum(np.diff(words.first) - SHINGLE + 1, 0)
    first = np.concatenate(([0], np.cumsum(counts)))
    return grams[np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)], first


def _window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Smallest hash of each run of ``width`` neighbours, with its place as the low bits."""
    least, span = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    n = len(hashes) - width + 1
    return np.minimum(least[:n], least[width - span:width - span + n])


def _periodic(grams: np.ndarray, size: int) -> np.ndarray:
    """Whether each ``size`` shingles in a row are one short piece repeated at least twice."""
    found = np.zeros(len(grams) - size + 1, bool)
    for period in range(1, size // 2 + 1):
        same, n = np.flatnonzero(grams[period:] == grams[:-period]), size - period
        found[same[:max(0, len(same) - n + 1)][same[n - 1:] - same[:max(0, len(same) - n + 1)] == n - 1]] = True
    return found


def _anchors(texts: pa.Array, width: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, key and place of shingles so chosen that texts with ``run`` equal shingles in a row share a key there.

    A key is the hash of half a run; the smallest of those in each run is taken. A piece that
    repeats a few words is taken only where these go on for ``width`` shingles, which makes
    a passage by itself: a passage with other words in it has a key there. Of places in a text
    with the same key and the same surroundings, as periodic texts have, one is kept.
    """
    grams, first = _shingles(texts)
    half = (run + 1) // 2
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.flatnonzero(text[:max(0, len(text) - run + 1)] == text[run - 1:])
    if not len(starts):
        return starts, np.empty(0, np.uint64), starts
    keys = gram_hashes(grams, half)
    periodic = _periodic(grams, half)
    least = _window_minima(np.where(periodic, keys | _LAST, keys & ~_LAST), run - half + 1)[starts]
    places = np.unique(starts + ((least - starts.astype(np.uint64)) & _PLACE).astype(np.int64))
    edges = np.flatnonzero(np.diff(periodic, prepend=False, append=False))
    if len(edges):
        owner, after = text[places], np.minimum(edges.searchsorted(places, "right"), len(edges) - 1)
        length = np.minimum(edges[after], first[owner + 1] - half + 1) - np.maximum(edges[after - 1], first[owner]) + half - 1
        places = places[~periodic[places] | (length >= width)]
    owner, keys = text[places], keys[places]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(grams)))
    around = total[np.minimum(places + half + width, first[owner + 1])] - total[np.maximum(places - width, first[owner])]
    order = np.lexsort((places, keys, owner))
    steps = np.diff(places[order])
    steps[(np.diff(keys[order]) != 0) | (np.diff(owner[order]) != 0)] = 0
    inner = np.zeros(len(places), bool)  # of a periodic stretch, the first and the last place are enough
    inner[order[1:-1]] = (steps[1:] == steps[:-1]) & (steps[1:] > 0) & (steps[1:] <= half)
    kept = np.flatnonzero(~inner)
    kept = kept[np.sort(np.unique((mixed(keys ^ mixed(around)) ^ mixed(owner.astype(np.uint64)))[kept], return_index=True)[1])]
    return owner[kept], keys[kept], (places - first[owner])[kept]


def _shared_anchors(docs: DataFrame, width: int, run: int) -> DataFrame:
    """``key``, ``id`` and ``place`` of the anchors that different texts share.

    Copies of a text count once, under their smallest id.
    """
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("same", T.LongType()), docs.schema["id"],
                           T.StructField("place", T.IntegerType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_chunks(batch.column("text")):
                owner, keys, places = _anchors(batch.column("text")[lo:hi], width, run)
                at = pa.array(owner + lo)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("same").take(at), batch.column("id").take(at),
                                                  pa.array(places.astype(np.int32))], schema.names)

    found = docs.select("id", "text", F.xxhash64("text").alias("same")).mapInArrow(find, schema).repartition("key")
    by_key = Window.partitionBy("key")
    return (found.groupBy("key", "same", "place").agg(F.min("id").alias("id"))
            .select("key", "id", "place", F.min("id").over(by_key).alias("_first"), F.max("id").over(by_key).alias("_last"))
            .where("_first < _last").drop("_first", "_last"))


def _jaccard(a: np.ndarray, b: np.ndarray, n: int) -> float:
    """Similarity of two sets of numbers below ``n``."""
    one, two = np.zeros(n, bool), np.zeros(n, bool)
    one[a], two[b] = True, True
    return np.count_nonzero(one & two) / np.count_nonzero(one | two)


def _partners(a: np.ndarray, b: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of numbers in ``a`` that stand about ``shift`` places further on in ``b``, and the nearest such places there."""
    size = len(b)
    sorted_b = np.sort(b * (size + 1) + np.arange(size))
    wanted = np.arange(shift, shift + len(a))
    base = a * (size + 1)
    at = sorted_b.searchsorted(base + np.clip(wanted, 0, size))
    before, after = sorted_b[np.maximum(at - 1, 0)] - base, sorted_b[np.minimum(at, size - 1)] - base
    far_before, far_after = (np.where((x >= 0) & (x < size), np.abs(x - wanted), SHIFT + 1) for x in (before, after))
    places = np.flatnonzero(np.minimum(far_before, far_after) <= SHIFT)
    return places, np.where(far_before < far_after, before, after)[places]


def _run_around(steps: np.ndarray, at: int, gap: int) -> tuple[int, int]:
    """First and last of the shared places around number ``at`` with at most ``gap`` others between; ``steps`` are their distances."""
    breaks = np.flatnonzero(steps > gap + 1)
    k = int(breaks.searchsorted(at))
    return int(breaks[k - 1]) + 1 if k else 0, int(breaks[k]) if k < len(breaks) else len(steps)


def _widest(a: np.ndarray, b: np.ndarray, at: int, similarity: float) -> tuple[int, int]:
    """First and last of the widest range of shared places around number ``at`` that is similar enough.

    ``a`` and ``b`` are the places in the two texts. A range is similar enough if its shared
    shingles outweigh the others, and these weights add up over its parts.
    """
    weight = (1 + similarity) * np.arange(len(a)) - similarity * (a + b)
    left = weight[at] - weight[:at + 1]
    right = weight[at:] - weight[at] + 1 - similarity
    best = np.maximum.accumulate(right[::-1])  # the most that any place from here on reaches, from the end
    last = len(a) - 1 - np.minimum(best.searchsorted(-left - 1e-9), len(best) - 1)
    k = int(np.argmax(a[last] - a[:at + 1]))
    return k, int(last[k])


def _passage_at(a: np.ndarray, b: np.ndarray, i: int, j: int, width: int, similarity: float) -> tuple[int, int, int, int, float]:
    """The widest similar enough passage around ``a[i]`` and ``b[j]``, or the run of shared shingles there with similarity 0."""
    reach = 2 * width
    while True:  # most passages end nearby, however long the texts are
        from_a, from_b = max(0, i - reach), max(0, j - reach)
        near_a, near_b = a[from_a:i + reach], b[from_b:j + reach]
        known, number = np.unique(np.concatenate((near_a, near_b)), return_inverse=True)
        x, y = number[:len(near_a)], number[len(near_a):]
        in_a, in_b = _partners(x, y, j - from_b - i + from_a)
        at, steps = int(in_a.searchsorted(i - from_a)), np.maximum(np.diff(in_a), np.abs(np.diff(in_b)))
        lo, hi = _run_around(steps, at, GAPS[0])
        edge = GAPS[0] + SHIFT + 1
        cut_before = (from_a and in_a[lo] < edge) or (from_b and in_b[lo] < edge)
        cut_after = (i + reach < len(a) and in_a[hi] >= len(x) - edge) or (j + reach < len(b) and in_b[hi] >= len(y) - edge)
        if not (cut_before or cut_after):
            break
        reach *= 4
    whole = in_a[lo] + from_a, in_a[hi] + from_a, in_b[lo:hi + 1].min() + from_b, in_b[lo:hi + 1].max() + from_b, 0.0
    for gap in GAPS:
        lo, hi = _run_around(steps, at, gap)
        first, last = _widest(in_a[lo:hi + 1], in_b[lo:hi + 1], at - lo, similarity)
        there = in_b[lo + first:lo + last + 1]
        s, e, t, u = in_a[lo + first], in_a[lo + last], there.min(), there.max()
        if min(e - s, u - t) + 1 >= width:
            share = _jaccard(x[s:e + 1], y[t:u + 1], len(known))
            if share >= similarity:
                return s + from_a, e + from_a, t + from_b, u + from_b, share
    return whole


def matching_passages(a: np.ndarray, b: np.ndarray, anchors: np.ndarray, width: int,
                      similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Verified passages around places where two texts have the same shingle.

    Each is the widest pair of runs of shared shingles, in the same order in both texts,
    whose sets have a Jaccard similarity of at least ``similarity``; ends are in shingles, inclusive.
    """
    if len(a) >= width and np.array_equal(a, b):
        return [(0, len(a) - 1, 0, len(a) - 1, 1.0)]
    anchors = anchors[(anchors < (len(a), len(b))).all(1)]
    anchors = anchors[a[anchors[:, 0]] == b[anchors[:, 1]]]
    found: list[tuple[int, int, int, int, float]] = []
    while len(anchors):
        i, j = (int(x) for x in anchors[0])
        s, e, t, u, share = _passage_at(a, b, i, j, width, similarity)
        done = (anchors == (i, j)).all(1)
        inside = ((anchors >= (s, t)) & (anchors <= (e, u))).all(1)
        if share:
            found.append((s, e, t, u, share))
            done |= inside
        elif min(e - s, u - t) + 1 < width:  # too short from anchors beside, too
            done |= inside & (anchors[:, 1] - anchors[:, 0] == j - i)
        anchors = anchors[~done]
    return found


def _only(texts: DataFrame, hashes: DataFrame) -> DataFrame:
    """Leave out most texts whose id has none of the hashes, before they are shuffled."""
    seen = texts.sparkSession.sparkContext.broadcast(filter_of(hashes, "hash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(seen.value, batch.column("hash").to_numpy()))).select(["id", "text"])

    return stored(texts.select("id", "text", F.xxhash64("id").alias("hash")).mapInArrow(run, texts.schema), "involved-texts")


def _verified(texts: DataFrame, pairs: DataFrame, width: int, similarity: float) -> DataFrame:
    """The passages that pairs of documents share around their ``anchors``."""
    texts = _only(texts, pairs.select(F.xxhash64("id").alias("hash")).union(pairs.select(F.xxhash64("other_id"))))
    other = texts.select(F.col("id").alias("other_id"), F.col("text").alias("other_text"))
    both = pairs.join(texts, "id").join(other, "other_id").select("id", "text", "other_id", "other_text", "anchors")
    ids = [both.schema["id"], both.schema["other_id"]]
    schema = T.StructType([ids[0], *(T.StructField(c, T.IntegerType()) for c in ("start", "end")), ids[1],
                           *(T.StructField(c, T.IntegerType()) for c in ("other_start", "other_end")), T.StructField("similarity", T.DoubleType())])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_chunks(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                texts, others = (part.column(c).dictionary_encode() for c in ("text", "other_text"))  # copies come often
                (a, first_a), (b, first_b) = _shingles(texts.dictionary), _shingles(others.dictionary)
                rows, found = [], []
                ends = np.cumsum(pc.list_value_length(part.column("anchors")).to_numpy())
                places = np.stack([x.to_numpy() for x in part.column("anchors").flatten().flatten()], 1)
                for i, (anchors, j, k) in enumerate(zip(np.split(places, ends[:-1]), texts.indices.to_pylist(), others.indices.to_pylist())):
                    passages = matching_passages(a[first_a[j]:first_a[j + 1]], b[first_b[k]:first_b[k + 1]], anchors, width, similarity)
                    found += passages
                    rows += [i] * len(passages)
                at = pa.array(rows, pa.int64())
                s, e, t, u, share = zip(*found) if found else [()] * 5
                whole = lambda x, more=0: pa.array(np.array(x, np.int32) + np.int32(more))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(at), whole(s), whole(e, SHINGLE), part.column("other_id").take(at),
                     whole(t), whole(u, SHINGLE), pa.array(share, pa.float64())], schema.names)

    return stored(both.mapInArrow(verify, schema), "passages")


def _pairs(anchors: DataFrame) -> DataFrame:
    """One row for each two documents, with all the places at which to compare them."""
    return stored(anchors.groupBy("id", "other_id").agg(F.collect_set(F.struct("place", "other_place")).alias("anchors")), "passage-pairs")


def _short_hashes(rows: np.ndarray) -> np.ndarray:
    """Hashes of 15 bits but never zero for the numbers in each row, with a high bit where a number has stood before in the row."""
    order = rows.argsort(1, kind="stable")
    again = np.zeros(rows.shape, np.uint16)
    np.put_along_axis(again, order[:, 1:], (np.diff(np.take_along_axis(rows, order, 1), axis=1) == 0).astype(np.uint16), 1)
    return (mixed(rows) % np.uint64(_SHORT) + np.uint64(1)).astype(np.uint16) | (again << np.uint16(15))


def _surroundings(texts: DataFrame, anchors: DataFrame, reach: int) -> DataFrame:
    """``anchors`` with the ``reach`` shingles before and after each, as short hashes; zero beyond the text."""
    by_id = anchors.groupBy("id").agg(F.collect_set(F.struct("key", "place")).alias("anchors"))
    both = _only(texts, by_id.select(F.xxhash64("id").alias("hash"))).join(by_id, "id").select("id", "text", "anchors")
    schema = T.StructType([T.StructField("key", T.LongType()), both.schema["id"], T.StructField("place", T.IntegerType()), T.StructField("around", T.BinaryType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_chunks(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                grams, first = _shingles(part.column("text"))
                owner = np.repeat(np.arange(hi - lo), pc.list_value_length(part.column("anchors")).to_numpy())
                keys, places = part.column("anchors").flatten().flatten()
                for k in range(0, len(owner), 4096):
                    text, place = owner[k:k + 4096], places[k:k + 4096].to_numpy()
                    at = (first[text] + place)[:, None] + np.arange(-reach, reach)
                    inside = (at >= first[text][:, None]) & (at < first[text + 1][:, None])
                    around = np.where(inside, _short_hashes(grams[np.clip(at, 0, len(grams) - 1)]), np.uint16(0))
                    yield pa.RecordBatch.from_arrays([keys[k:k + 4096], part.column("id").take(pa.array(text)), places[k:k + 4096],
                                                      pa.array([x.tobytes() for x in around], pa.binary())], schema.names)

    return stored(both.mapInArrow(find, schema), "surroundings")


def _shared_nearby(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which of the short hashes in each row of ``one`` stand in the same row of ``two``; zeros don't count."""
    row = np.arange(len(one))[:, None] * (_SHORT + 1)
    seen = np.zeros(len(one) * (_SHORT + 1), bool)
    seen[row + (two & _SHORT)] = True
    seen[row] = False
    return seen[row + (one & _SHORT)]


def _may_match(around: np.ndarray, shared: np.ndarray, width: int, least: float) -> np.ndarray:
    """For each row, whether of ``width`` shingles or more across its middle, the first and last included, a share of ``least`` is shared."""
    gain = np.where(shared, 1 - least, np.where(around > _SHORT, 0, -least))  # a repeat adds nothing to what differs
    total = np.cumsum(gain, 1)
    best = np.maximum.accumulate(np.where(shared, total, -np.inf)[:, ::-1], 1)[:, ::-1]
    middle = around.shape[1] // 2
    starts = np.arange(min(middle, around.shape[1] - width) + 1)
    before = np.where(shared, total - gain, np.inf)[:, starts]
    return (best[:, np.maximum(starts + width - 1, middle)] - before > -1e-6).any(1)


def _likely(pairs: DataFrame, width: int, similarity: float) -> DataFrame:
    """The pairs of anchors around which both texts have enough of each other's shingles for similar passages."""
    schema = T.StructType([pairs.schema[c] for c in ("id", "place", "other_id", "other_place")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 128):
                part = batch.slice(k, 128)
                one, two = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint16).reshape(len(part), -1) for c in ("around", "other_around"))
                likely, in_one = np.arange(len(part)), _shared_nearby(one, two)
                likely = likely[_may_match(one, in_one, width, similarity)]
                one, two, in_one = one[likely], two[likely], in_one[likely]
                in_two = _shared_nearby(two, one)
                either = _may_match(one, in_one, width, _least_share(similarity)) | _may_match(two, in_two, width, _least_share(similarity))
                likely = likely[either & _may_match(two, in_two, width, similarity)]
                if len(likely):
                    yield part.take(pa.array(likely)).select(schema.names)

    return pairs.mapInArrow(run, schema)


def _between_classes(anchors: DataFrame) -> DataFrame:
    """Each two anchors with the same key whose texts are in different classes, once.

    One of the two is outside the largest class of the key, so only those are compared with all.
    """
    by_key = Window.partitionBy("key")
    sized = (anchors.withColumn("_size", F.count("*").over(Window.partitionBy("key", "class")))
             .withColumn("_main", F.max(F.struct("_size", "class")).over(by_key)["class"])
             .withColumn("_parts", F.ceil(F.count("*").over(by_key) / GROUP).cast("int"))
             .withColumn("outside", F.col("class") != F.col("_main")).drop("_size", "_main"))
    one = sized.where("outside").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("outside", "_parts")
    two = sized.select("key", F.expr("cast(pmod(xxhash64(id), _parts) as int)").alias("part"), F.col("outside").alias("other_outside"),
                       *(F.col(c).alias(f"other_{c}") for c in ("id", "place", "around", "class")))
    return one.join(two.hint("merge"), ["key", "part"]).where("class != other_class and (id > other_id or not other_outside)")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                      similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that other documents repeat, exactly or nearly.

    Two passages as similar as asked share a run of words without an edit, whose least
    length follows from ``min_words`` and ``similarity``. The smallest hash in each such run
    is a key, so documents with a common passage have a common key. All documents with a
    key are compared with one that has it, a few times. Any two with a common key that these
    rows don't join, directly or through others, are then compared with each other. So a
    passage in n documents gives about n rows, not all pairs, and the connected components
    of the rows are those of all pairs with a common passage. Copies of a text are
    compared with the first copy only. Pairs are verified on the whole texts by the
    Jaccard similarity of their five-word shingles.

    Returns ``id``, ``start``, ``end`` (in words, end exclusive), the same for the
    other document (``other_id``, ``other_start``, ``other_end``) and ``similarity``.
    Documents without repeated passages, without an id, or with fewer words don't
    appear. Rows with the same id count as one document.
    """
    width = min_words - SHINGLE + 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    by_key, found = Window.partitionBy("key"), []
    copies = (texts.where(F.length("text") >= 2 * min_words - 1)
              .select("id", F.min("id").over(Window.partitionBy(F.xxhash64("text"))).alias("other_id"), F.lit(0).alias("place"), F.lit(0).alias("other_place")))
    apart = stored(_shared_anchors(texts, width, least_shared_run(width, similarity)).withColumn("class", F.col("id")), "shared-anchors")
    for k in range(ROUNDS):
        order = F.xxhash64("id", F.lit(k)) if k else F.lit(0)  # another first document each time
        with_first = apart.withColumn("first", F.min(F.struct(order.alias("order"), "id", "place", "class")).over(by_key)).where("class != first.class")
        later, earlier = (f(F.struct("id", "place"), F.struct("first.id", "first.place")) for f in (F.greatest, F.least))
        pairs = with_first.select(later.alias("a"), earlier.alias("b")).selectExpr("a.id", "b.id as other_id", "a.place", "b.place as other_place")
        found.append(_verified(texts, _pairs(pairs if k else pairs.unionByName(copies.where("id > other_id"))), width, similarity))
        classes = connected_components(reduce(DataFrame.unionByName, found).select(F.col("id").alias("a"), F.col("other_id").alias("b")))
        labelled = apart.drop("class").join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("class", F.coalesce("root", "id")).drop("root")
        apart = stored(labelled.withColumn("_least", F.min("class").over(by_key)).withColumn("_most", F.max("class").over(by_key))
                       .where("_least < _most").drop("_least", "_most"), "anchors-apart")
    reach = math.ceil(2 * width / similarity)  # holds a similar part of any longer passage, in both texts
    near = _surroundings(texts, apart, reach).join(apart, ["key", "id", "place"])
    likely = _likely(_between_classes(near), width, similarity)
    later, earlier = (f(F.struct("id", "place"), F.struct(F.col("other_id").alias("id"), F.col("other_place").alias("place"))) for f in (F.greatest, F.least))
    pairs = likely.select(later.alias("a"), earlier.alias("b")).selectExpr("a.id", "b.id as other_id", "a.place", "b.place as other_place")
    found.append(_verified(texts, _pairs(pairs), width, similarity))
    return reduce(DataFrame.unionByName, found).distinct()
