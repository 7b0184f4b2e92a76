"""SentencePiece BPE vocabularies: pre-tokens, encoding by an agenda of symbol pairs, decoding."""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

SPACE = "▁"  # stands for a space inside pieces
UNKNOWN = " ⁇ "  # what the library decodes an unknown piece to
CACHED = 500_000  # pre-tokens whose ids a Python worker remembers
CACHED_LENGTH = 64


def _patterns(pieces: Iterable[str]) -> list[str]:
    """Ways to cut a text into pre-tokens, finer first: letters apart from the rest, then whole words.

    Python's ``\\w`` also holds numerals such as a raised 2, which pieces join to signs.
    """
    numerals = "".join(sorted({c for c in chain.from_iterable(pieces) if c.isalnum() and not c.isalpha() and not c.isdecimal()}))
    return [rf"{SPACE}*[^\W\d_{numerals}]+|\n|{SPACE}*(?:[^\w{SPACE}\n]|[\d_{numerals}])+|{SPACE}+",
            rf"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+"]


@lru_cache(maxsize=4)
def load_pieces(model: bytes) -> Pieces:
    """The vocabulary of a serialised model, loaded once in each Python worker."""
    return Pieces(model)


class Pieces:
    """A BPE vocabulary with byte fallback, none of whose pieces holds a line break.

    A text is cut into pre-tokens where no piece can reach across, so each
    pre-token can be encoded by itself, and once for all places where it stands.
    """

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.bytes = {int(sp.id_to_piece(i)[3:-1], 16): i for i in ids if sp.is_byte(i)}
        plain = {sp.id_to_piece(i): i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
        self.ids = plain
        self.costs = {piece: -sp.get_score(i) for piece, i in plain.items()}
        whole = (re.compile(p) for p in _patterns(plain))
        self.pattern = next((p for p in whole if all(p.fullmatch(x) for x in plain)), None)
        if self.pattern is None or len(self.bytes) < 256:
            raise ValueError("the vocabulary needs byte fallback and pieces without line breaks or inner spaces")
        texts = [sp.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in self.bytes.items():
            texts[i] = bytes([byte])
        for i in ids:
            if sp.is_control(i) or sp.is_unknown(i):
                texts[i] = UNKNOWN.encode() if sp.is_unknown(i) else b""
        self.texts = pa.array(texts, pa.binary())
        self.known: dict[str, bytes] = {}

    def split(self, text: str | None) -> list[str]:
        """The pre-tokens of a text; null and empty texts have none."""
        return self.pattern.findall(self.library.normalize(text)) if text else []

    def merge(self, token: str) -> list[int]:
        """Encode one pre-token.

        An agenda holds the adjacent pairs of symbols that form a piece. The pair
        with the best score, the leftmost if equal, is merged first and brings in the
        pairs with its new neighbours. Characters without a piece become bytes.
        """
        costs, ids, size = self.costs, self.ids, len(token)
        if size == 1 and token in ids:
            return [ids[token]]
        agenda = [(costs[pair], i, i + 1, i + 2) for i in range(size - 1) if (pair := token[i:i + 2]) in costs]
        heapq.heapify(agenda)
        before, after = list(range(-1, size)), list(range(1, size + 2))  # neighbours of the symbol that starts at a place
        pop, push = heapq.heappop, heapq.heappush
        while agenda:
            _, left, right, end = pop(agenda)
            if after[left] != right or after[right] != end:
                continue  # one of the two has been merged since
            after[left], after[right], before[end] = end, 0, left
            if left and (pair := token[before[left]:end]) in costs:
                push(agenda, (costs[pair], before[left], left, end))
            if end < size and (pair := token[left:after[end]]) in costs:
                push(agenda, (costs[pair], left, end, after[end]))
        found, at = [], 0
        while at < size:
            symbol, at = token[at:after[at]], after[at]
            if symbol in ids:
                found.append(ids[symbol])
            else:
                found += [self.bytes[b] for b in symbol.encode()]
        return found

    def library_ids(self, tokens: list[str]) -> list[np.ndarray]:
        """The library's ids of many pre-tokens, none of them a line break, from one call."""
        if not tokens:
            return []
        ids = np.array(self.library.encode("\n" + "\n".join(tokens), num_threads=1), np.int32)
        cuts = np.flatnonzero(ids == self.bytes[10])
        return [ids[a + 1:b] for a, b in zip(cuts, np.append(cuts[1:], len(ids)))]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[int]]:
        """Ids of each text, and how many of its new pre-tokens the library encodes otherwise.

        Pre-tokens met for the first time are merged here and checked against the
        library; where the two differ, the library's ids are used.
        """
        if len(self.known) > CACHED:
            self.known.clear()
        tokens = [self.split(t) for t in texts]
        new = [t for t in dict.fromkeys(chain.from_iterable(tokens)) if t not in self.known]
        own = {t: array("i", self.merge(t)).tobytes() for t in new}
        checked = [t for t in new if t != "\n"]
        wrong = {t: ids.tobytes() for t, ids in zip(checked, self.library_ids(checked)) if ids.tobytes() != own[t]}
        self.known.update(own | wrong)
        look = self.known.__getitem__
        found = [np.frombuffer(b"".join(map(look, t)), np.int32) for t in tokens]
        for t in new:
            if len(t) > CACHED_LENGTH:
                del self.known[t]
        return found, [len(wrong.keys() & t) if wrong else 0 for t in tokens]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the space that encoding puts first is taken away."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(ids)], self.texts.take(pa.array(ids))), b"")[0].as_py()
        return text.removeprefix(b" ").decode("utf-8", "replace")
