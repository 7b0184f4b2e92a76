"""Periodic runs of words, found once for each rule of a Re-Pair grammar."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.arrays import SPACED_WORDS, alike, gram_hashes, split_words, text_chunks, xxh64

BLOCK = 1 << 20    # places compared at once
LEAST_GAIN = 0.02  # share of symbols that a round must save for another one to follow
RUN_TYPE = "array<struct<start:long,length:long,period:long>>"


class Rules:
    """Grammar rules of one round: what they stand for, and where.

    ``low``, ``cut`` and ``high`` are the ends and the inner boundary of one place of each
    rule. Place i of the round starts at word ``starts[i]`` and holds rule ``rule[i]``.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, cuts: np.ndarray, ends: np.ndarray):
        _, at, self.rule = np.unique(symbols, return_index=True, return_inverse=True)
        self.low, self.cut, self.high, self.starts = starts[at], cuts[at], ends[at], starts


def re_pair(words: np.ndarray, first: np.ndarray, least: int) -> Iterator[Rules]:
    """Rules of a grammar for texts of word hashes, those of ``least`` words or more, by rounds.

    ``first`` holds the place of each text's first word, and the end. Each round replaces
    pairs of neighbouring symbols that occur twice or more, wherever a pair is more
    frequent than those that overlap it. Once that saves little, the symbols left of each
    text are joined two by two until one symbol stands for the text.
    """
    symbols, starts = words, np.arange(len(words))
    turn, repeated = 0, True
    while len(symbols) > 1:
        text = np.searchsorted(first, starts, "right")
        inside = text[1:] == text[:-1]
        if not inside.any():
            return
        pairs = gram_hashes(symbols, 2)
        if repeated:
            same = alike(pairs, turn)
            count = np.bincount(same[inside], minlength=len(pairs))[same]
            rank = np.where(inside & (count > 1), (count.astype(np.uint64) << np.uint64(32)) | (pairs >> np.uint64(32)), np.uint64(0))
            edges = np.flatnonzero(np.diff(rank, prepend=rank[0] ^ np.uint64(1)))  # equal pairs overlap in "a a a a"
            value = np.concatenate((np.zeros(1, np.uint64), rank[edges], np.zeros(1, np.uint64)))
            top = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
            length = np.diff(np.append(edges, len(rank)))
            chosen = np.repeat(top, length) & ((np.arange(len(rank)) - np.repeat(edges, length)) % 2 == 0)
            repeated = chosen.sum() > LEAST_GAIN * len(symbols)
        else:
            chosen = inside & ((np.arange(len(pairs)) - np.searchsorted(text, text[:-1])) % 2 == 0)
        at = np.flatnonzero(chosen)
        ends = np.append(starts, len(words))[at + 2]
        long = ends - starts[at] >= least
        if long.any():
            yield Rules(pairs[at[long]], starts[at[long]], starts[at[long] + 1], ends[long])
        symbols = symbols.copy()
        symbols[at] = pairs[at]
        symbols, starts = np.delete(symbols, at + 1), np.delete(starts, at + 1)
        turn += 1


class Extensions:
    """How far two places of a word sequence agree, by prefix sums of two polynomials."""

    def __init__(self, words: np.ndarray):
        self.sums = []
        for prime, base in ((2**31 - 1, 1_000_003), (2**31 - 19, 7_368_787)):
            powers, step = np.ones(1, np.int64), base
            while len(powers) <= len(words):
                powers, step = np.concatenate((powers, powers * step % prime)), step * step % prime
            terms = (words % np.uint64(prime)).astype(np.int64) * powers[:len(words)] % prime
            self.sums.append((prime, powers, np.concatenate(([0], np.cumsum(terms))) % prime))

    def _equal(self, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
        ok = np.ones(len(a), bool)
        for prime, powers, sums in self.sums:
            ok &= (sums[a + n] - sums[a]) % prime * powers[b - a] % prime == (sums[b + n] - sums[b]) % prime
        return ok

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """Words that agree from ``a`` and from ``b > a`` on, or before them; ``most`` at the most."""
        found = np.zeros(len(a), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            step = 1 << bit
            on = np.flatnonzero(found + step <= most)
            shift = -found[on] - step if back else found[on]
            found[on] += step * self._equal(a[on] + shift, b[on] + shift, step)
        return found


def crossing_runs(rules: Rules, grams: np.ndarray, half: int, extensions: Extensions, min_words: int,
                  min_repeats: int) -> tuple[np.ndarray, ...]:
    """Runs that cross the inner boundary of each rule, inside what the rule stands for.

    Returns rule, start and end (from the rule's first word) and period. A run that
    crosses a boundary holds it and the place one period after or before it, and from
    these two places its words agree for ``half`` words in one direction at least, so
    only pairs of places with equal ``grams`` of that length are looked at further.
    """
    periods = (rules.high - rules.low) // min_repeats
    found = [[np.empty(0, np.int64)] * 4]
    upto = np.cumsum(periods)
    for lo in range(0, int(upto[-1]), BLOCK):
        flat = np.arange(lo, min(lo + BLOCK, int(upto[-1])))
        rule = np.searchsorted(upto, flat, "right")
        period = flat - (upto - periods)[rule] + 1
        low, cut, high = rules.low[rule], rules.cut[rule], rules.high[rule]
        for a in (cut, cut - period):
            b, last = a + period, len(grams) - 1
            near = (grams[np.clip(a, 0, last)] == grams[np.clip(b, 0, last)]) | (
                grams[np.clip(a - half, 0, last)] == grams[np.clip(b - half, 0, last)])
            on = np.flatnonzero(near & (a >= low) & (b <= high))
            if not len(on):
                continue
            p, x, y = period[on], a[on], b[on]
            start = x - extensions.common(x, y, x - low[on], back=True)
            end = y + extensions.common(x, y, high[on] - y)
            ok = end - start >= np.maximum(min_words, min_repeats * p)
            found.append([rule[on][ok], (start - low[on])[ok], (end - low[on])[ok], p[ok]])
    rule, start, end, period = (np.concatenate(c) for c in zip(*found))
    return _smallest_periods(rule, start, end, period)


def _smallest_periods(group: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each stretch once, with its smallest period."""
    order = np.lexsort((period, end, start, group))
    group, start, end, period = group[order], start[order], end[order], period[order]
    new = np.ones(len(group), bool)
    new[1:] = (group[1:] != group[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return group[new], start[new], end[new], period[new]


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = 24, min_repeats: int = 3) -> np.ndarray:
    """Start, end and smallest period of each maximal run in texts of word hashes, by start, then period.

    Runs are found once for each grammar rule and moved to all places of the rule. A run
    lies whole in the smallest rule that holds it; the parts of it that smaller rules hold
    are dropped.
    """
    if len(words) < min_words:
        return np.empty((0, 3), np.int64)
    agreed = min(max((min_repeats - 1) * p, min_words - p) for p in range(1, min_words + 1))
    half = (agreed + 1) // 2
    grams, extensions = gram_hashes(words, half), Extensions(words)
    found = [[np.empty(0, np.int64)] * 3]
    for rules in re_pair(words, first, min_words):
        rule, start, end, period = crossing_runs(rules, grams, half, extensions, min_words, min_repeats)
        if len(rule):
            order = np.argsort(rules.rule, kind="stable")
            places = np.bincount(rules.rule, minlength=len(rules.low))
            begin = np.cumsum(places) - places
            each = places[rule]
            run = np.repeat(np.arange(len(rule)), each)
            nth = np.arange(len(run)) - np.repeat(np.cumsum(each) - each, each)
            at = rules.starts[order[begin[rule[run]] + nth]]
            found.append([at + start[run], at + end[run], period[run]])
    start, end, period = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(words) + 1)) if len(end) else end  # the period leads, so each starts anew
    whole = np.ones(len(end), bool)
    whole[1:] = end[1:] + period[1:] * (len(words) + 1) > reach[:-1]
    _, start, end, period = _smallest_periods(np.zeros(whole.sum(), np.int64), start[whole], end[whole], period[whole])
    order = np.lexsort((period, start))
    return np.stack((start, end, period), 1)[order]


def word_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Stretches of each text that repeat themselves, and the text with one period of each kept.

    A run is a stretch of consecutive words whose words are the same ``period`` words apart,
    for its smallest such period; it has ``min_words`` words and ``min_repeats`` periods or
    more, and no neighbour extends it. Words are parted by ASCII white space and count with
    their case.

    Returns a row for each row of ``docs``, repeated ones too: ``id``, ``n_words``, ``runs``
    (start, length and period in words, by start, then period) and ``collapsed``, the words
    without those that follow the first period of a run, joined by one space. Null and empty
    texts have no runs and an empty ``collapsed``. Whole texts count, however long.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = source.select("id", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(RUN_TYPE).alias("runs"),
                           F.lit("").alias("collapsed")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_chunks(batch.column("text")):
                yield _collapse(batch.slice(lo, hi - lo), min_words, min_repeats)

    return source.mapInArrow(run, schema)


def _collapse(batch: pa.RecordBatch, min_words: int, min_repeats: int) -> pa.RecordBatch:
    words = split_words(batch.column("text"), SPACED_WORDS, lower=False)
    first = words.first
    runs = find_runs(xxh64(words.data, words.starts, words.ends), first, min_words, min_repeats)
    start, end, period = runs.T
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1]) == 0
    size = np.where(kept, words.ends - words.starts + 1, 0)
    data = words.data[np.repeat(kept, words.ends - words.starts + 1)]
    upto = np.concatenate(([0], np.cumsum(size)))[first]
    last = upto[1:][upto[1:] > upto[:-1]] - 1  # the space after each text's last word
    offsets = upto - np.concatenate(([0], np.cumsum(upto[1:] > upto[:-1])))
    text = np.searchsorted(first, start, "right") - 1
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(start, first).astype(np.int32)),
        pa.StructArray.from_arrays([pa.array(x) for x in (start - first[text], end - start, period)], ["start", "length", "period"]))
    collapsed = pa.StringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.delete(data, last)))
    return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(first)), lists, collapsed],
                                      ["id", "n_words", "runs", "collapsed"])
