"""Words of many texts as numpy arrays, for operators that run on Arrow batches.

The texts of a batch are laid end to end in one byte array, so splitting,
lower-casing and hashing work on all of them at once instead of word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20  # text handled at once; one longer text is handled alone
BLOCK = 1 << 16        # hashes computed at once

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes of UTF-8 text that belong to words.
ALNUM_WORDS = np.zeros(256, bool)  # ASCII letters and digits, and every character beyond ASCII
ALNUM_WORDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
SPACED_WORDS = np.ones(256, bool)  # everything but ASCII white space
SPACED_WORDS[[32, *range(9, 14)]] = False

_P1, _P2, _P3, _P4, _P5 = (np.uint64(x) for x in (  # the primes of XXH64
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
_LONG = 256  # bytes from which a single call of the xxhash library is cheaper


class Words(NamedTuple):
    """Words of n texts: word i is ``data[starts[i]:ends[i]]``, text t has the words
    ``first[t]`` to ``first[t + 1]``. One space follows each word in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``limit`` bytes each."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 64)
    lo = 0
    while lo < len(size):
        hi = max(lo + 1, int(np.searchsorted(size, (size[lo - 1] if lo else 0) + limit, "right")))
        yield lo, hi
        lo = hi


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Split texts into words, with A-Z in lower case unless ``lower`` is off; a null text has no words."""
    parts = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
    raw = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    text_ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    inside = word_bytes[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    kept = inside.copy()
    kept[edges[1::2]] = True
    data = np.where(inside, _LOWER[raw] if lower else raw, np.uint8(32))[kept]
    ends = np.cumsum(lengths + 1) - 1
    return Words(data, ends - lengths, ends, np.searchsorted(starts, np.concatenate(([0], text_ends))))


def _turn(x: np.ndarray, n: int) -> np.ndarray:
    return (x << np.uint64(n)) | (x >> np.uint64(64 - n))


def _round(acc: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _turn(acc + lane * _P2, 31) * _P1


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of each ``data[starts[i]:ends[i]]``; ``starts`` must not decrease."""
    out = np.empty(len(starts), np.uint64)
    with np.errstate(over="ignore"):
        for lo in range(0, len(starts), BLOCK):
            s, e = starts[lo:lo + BLOCK], ends[lo:lo + BLOCK]
            out[lo:lo + BLOCK] = _xxh64_block(data[s[0]:e.max()], s - s[0], e - s, seed)
    return out


def _xxh64_block(data: np.ndarray, at: np.ndarray, length: np.ndarray, seed: int) -> np.ndarray:
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    lanes = np.ascontiguousarray(np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)))  # 8 bytes from each position
    seed64 = np.uint64(seed)
    h = np.full(len(at), seed64 + _P5)
    at = at.copy()
    long = length >= _LONG
    many = np.flatnonzero((length >= 32) & ~long)
    if len(many):
        acc = [np.full(len(many), x) for x in (seed64 + _P1 + _P2, seed64 + _P2, seed64, seed64 - _P1)]
        stripes = length[many] // 32
        for k in range(int(stripes.max())):
            on = np.flatnonzero(stripes > k)
            for j in range(4):
                acc[j][on] = _round(acc[j][on], lanes[at[many[on]] + 32 * k + 8 * j])
        mixed = _turn(acc[0], 1) + _turn(acc[1], 7) + _turn(acc[2], 12) + _turn(acc[3], 18)
        for a in acc:
            mixed = (mixed ^ _round(np.uint64(0), a)) * _P1 + _P4
        h[many] = mixed
        at[many] += 32 * stripes
    h += length.astype(np.uint64)
    rest = np.where(long, 0, length & 31)
    for k in range(3):
        on = np.flatnonzero(rest >= 8 * (k + 1))
        h[on] = _turn(h[on] ^ _round(np.uint64(0), lanes[at[on] + 8 * k]), 27) * _P1 + _P4
    at += rest & ~7
    on = np.flatnonzero(rest & 4)
    h[on] = _turn(h[on] ^ (lanes[at[on]] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
    at += rest & 4
    for k in range(3):
        on = np.flatnonzero((rest & 3) > k)
        h[on] = _turn(h[on] ^ (lanes[at[on] + k] & np.uint64(255)) * _P5, 11) * _P1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    h ^= h >> np.uint64(32)
    for i in np.flatnonzero(long):
        h[i] = xxhash.xxh64_intdigest(data[at[i]:at[i] + length[i]].tobytes(), seed)
    return h


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, each to another value."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(33))) * _P2
        x = (x ^ (x >> np.uint64(29))) * _P3
        return x ^ (x >> np.uint64(32))


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` word hashes, by its first word; shorter by k - 1 than ``words``."""
    n = max(0, len(words) - k + 1)
    with np.errstate(over="ignore"):
        h = np.full(n, np.uint64(k))
        for j in range(k):
            h = _turn(h * _P1, 29) + words[j:j + n]
    return mixed(h)


def alike(hashes: np.ndarray, turn: int = 0) -> np.ndarray:
    """For each 64-bit hash the place of an equal one, which is the same for nearly all that are equal.

    Two passes through a table of slots take the place of a sort. Hashes that lose their
    slot to another one both times stay alone; with another ``turn`` others do.
    """
    own = np.arange(len(hashes), dtype=np.int64)
    found, rest = own.copy(), own
    for k in (2 * turn, 2 * turn + 1):
        bits = min(20, max(10, (4 * len(rest)).bit_length()))
        with np.errstate(over="ignore"):
            slot = ((hashes[rest] * (_P1 + np.uint64(2 * k))) >> np.uint64(64 - bits)).astype(np.int64)
        last = np.zeros(1 << bits, np.int64)
        last[slot] = rest
        other = last[slot]
        equal = hashes[other] == hashes[rest]
        found[rest[equal]] = other[equal]
        rest = rest[~equal]
    return found
