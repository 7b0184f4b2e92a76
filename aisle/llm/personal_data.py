"""Personal data in documents: fixed formats, and look-alikes found by a skip-chain CRF.

The fixed formats are certain. Other strings that look like numbers or addresses
are the unknown nodes of a conditional random field. It links neighbours, and also
distant strings with the same digits or name, so a phone number written once in
full marks its shorter copies elsewhere in the same document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.arrays import text_chunks

KINDS = ("email", "ip", "card", "phone")  # in the order in which spans with one start are listed
OTHER = len(KINDS)                        # label of strings that are no personal data

# A match can only start where a run of digits does; saying so keeps long runs from being tried digit by digit.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ ().-]{0,2}[0-9]){6,}")
_PART = re.compile(r"[0-9][^ ]*[0-9]")
_ADDRESS = re.compile(r"(?<!\S)\S*@\S*")
_DIGITS = re.compile(r"[0-9]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


class Node(NamedTuple):
    """A string of a text with its label by the fixed formats, its shape, and what copies of it share."""

    start: int
    end: int
    label: int
    shape: str
    link: str


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, @ and a domain with a dot, found from the @ outwards."""
    after = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > after and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < m.start():
            after = m.end()
            yield start, after


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each e-mail address, IP address, card and phone number, sorted."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _node(text: str, start: int, end: int, label: int) -> Node:
    value = text[start:end]
    name, at, domain = value.partition("@")
    if at:
        return Node(start, end, label, f"@{'.' in domain}{bool(name)}", name.lower() or value)
    digits = _NOT_DIGITS.sub("", value)
    signs = "".join(_DIGITS.split(value))[:8]
    valid = _luhn(digits) if 14 <= len(digits) <= 19 else ""
    return Node(start, end, label, f"{min(len(digits), 20)}{signs}{valid}", digits[-7:])


def _numbers(text: str) -> Iterator[tuple[int, int]]:
    """Strings of seven digits or more; those too long for one number are cut at spaces."""
    for m in _NUMBER.finditer(text):
        if len(_NOT_DIGITS.sub("", m[0])) <= 19:
            yield m.span()
        else:
            yield from (p.span() for p in _PART.finditer(text, *m.span()) if len(_NOT_DIGITS.sub("", p[0])) >= 7)


def text_nodes(text: str) -> list[Node]:
    """The strings of a text that the model labels, in order: fixed formats and what looks like them."""
    fixed = fixed_spans(text)
    nodes = [_node(text, a, b, kind) for a, kind, b in fixed]
    k = upto = 0
    loose = [*_numbers(text)] + ([m.span() for m in _ADDRESS.finditer(text)] if "@" in text else [])
    for a, b in sorted(loose):
        while k < len(fixed) and fixed[k][0] < b:
            upto = max(upto, fixed[k][2])
            k += 1
        if a >= upto:
            nodes.append(_node(text, a, b, OTHER))
            upto = b
    return sorted(nodes)


def _links(texts: list[list[Node]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of neighbouring nodes, pairs of nodes with the same link, and which nodes are copies.

    A copy has no fixed format but the link of a string that has one. It is paired with
    the first such string of each label, so all copies get the same evidence however
    many there are. Nodes of a link without any fixed format are paired with the first of them.
    """
    chain, skip, base = [], [], 0
    copies = np.zeros(sum(map(len, texts)), bool)
    for nodes in texts:
        chain += [(i - 1, i) for i in range(base + 1, base + len(nodes))]
        fixed: dict[str, dict[int, int]] = {}
        for i, node in enumerate(nodes, base):
            if node.label != OTHER:
                fixed.setdefault(node.link, {}).setdefault(node.label, i)
        first: dict[str, int] = {}
        for i, node in enumerate(nodes, base):
            if node.label != OTHER:
                continue
            if node.link in fixed:
                copies[i] = True
                skip += [(j, i) for j in fixed[node.link].values()]
            elif first.setdefault(node.link, i) != i:
                skip.append((first[node.link], i))
        base += len(nodes)
    return np.array(chain, np.int64).reshape(-1, 2), np.array(skip, np.int64).reshape(-1, 2), copies


class Potentials(NamedTuple):
    """Log potentials of the labels by shape, of neighbouring labels, and of linked labels."""

    shapes: dict[str, np.ndarray]
    unseen: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def label_probabilities(texts: list[list[Node]], model: Potentials, rounds: int = 12) -> np.ndarray:
    """Label probabilities of all nodes of many texts by loopy belief propagation.

    All texts form one graph without links between them, and each round sends all
    messages at once. Nodes of fixed formats keep their label. What shapes tell comes from
    strings that are no copies, so it says nothing about copies: they start from the prior.
    """
    nodes = [n for t in texts for n in t]
    if not nodes:
        return np.empty((0, OTHER + 1))
    chain, skip, copies = _links(texts)
    own = np.array([model.unseen if copy else model.shapes.get(n.shape, model.unseen) for n, copy in zip(nodes, copies)])
    known = np.array([n.label for n in nodes])
    own[known < OTHER] = -1e9  # so that no number of copies outvotes it
    own[known < OTHER, known[known < OTHER]] = 0.0
    source = np.concatenate((chain[:, 0], skip[:, 0], chain[:, 1], skip[:, 1]))
    target = np.concatenate((chain[:, 1], skip[:, 1], chain[:, 0], skip[:, 0]))
    kind = np.tile(np.repeat((0, 1), (len(chain), len(skip))), 2) + np.repeat((0, 2), len(source) // 2)
    table = np.stack((model.chain, model.skip, model.chain.T, model.skip.T))[kind]
    back = np.roll(np.arange(len(source)), len(source) // 2)
    sent = np.zeros((len(source), OTHER + 1))
    for _ in range(rounds if len(source) else 0):
        belief = own.copy()
        np.add.at(belief, target, sent)
        new = _logsumexp(table + (belief[source] - sent[back])[:, :, None], 1)
        sent = 0.5 * sent + 0.5 * (new - _logsumexp(new, 1)[:, None])
    np.add.at(own, target, sent)
    return np.exp(own - _logsumexp(own, 1)[:, None])


def _per_batch(docs: DataFrame, schema, run: Callable[[pa.RecordBatch, list[list[Node]]], pa.RecordBatch]) -> DataFrame:
    """Apply ``run`` to chunks of (id, text) rows and the nodes of their texts."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_chunks(batch.column("text"), 1 << 22):
                part = batch.slice(lo, hi - lo)
                yield run(part, [text_nodes(t or "") for t in part.column("text").to_pylist()])

    return docs.mapInArrow(each, schema)


def fit_potentials(docs: DataFrame, text_col: str = "text", consistency: float = 4.0, smoothing: float = 5.0) -> Potentials:
    """Estimate the potentials piece by piece from the labels that the fixed formats give in all documents.

    A string without such a label counts as other, unless it is linked to one that
    has a label: then it may be a copy and doesn't count. ``consistency`` is the log
    odds that linked strings have the same label. Both neighbours together move the log
    odds by at most half of that, so they can't outvote a link.
    """

    def count(batch: pa.RecordBatch, texts: list[list[Node]]) -> pa.RecordBatch:
        nodes, (chain, _, copies) = [n for t in texts for n in t], _links(texts)
        labels = np.array([n.label for n in nodes], np.int64)
        found = Counter((n.shape, OTHER, n.label) for n, copy in zip(nodes, copies) if not copy)
        found.update(("", int(a), int(b)) for a, b in labels[chain[~copies[chain].any(1)]])
        columns = list(zip(*((*key, n) for key, n in found.items()))) or [()] * 4
        types = (pa.string(), pa.int32(), pa.int32(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shape", "before", "label", "n"])

    counts = (_per_batch(docs.select(F.col(text_col).alias("text")), "shape string, before int, label int, n long", count)
              .groupBy("shape", "before", "label").agg(F.sum("n").alias("n")).collect())  # bounded by the number of shapes
    prior = np.full(OTHER + 1, 0.15)
    prior[OTHER] = 1 - prior[:OTHER].sum()
    shapes: dict[str, np.ndarray] = {}
    pairs = np.full((OTHER + 1, OTHER + 1), smoothing)
    for shape, before, label, n in counts:
        if shape:
            shapes.setdefault(shape, smoothing * prior)
            shapes[shape] = shapes[shape] + n * np.eye(OTHER + 1)[label]
        else:
            pairs[before, label] += n
    joint = pairs / pairs.sum()
    chain = np.log(joint / np.outer(joint.sum(1), joint.sum(0)))
    return Potentials({s: np.log(n / n.sum()) for s, n in shapes.items()}, np.log(prior), np.clip(chain, -consistency / 8, consistency / 8),
                      consistency * np.eye(OTHER + 1))


def personal_spans(docs: DataFrame, model: Potentials, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.6) -> DataFrame:
    """Find the personal data in each whole text.

    Returns ``id`` and ``spans`` for each row of ``docs``. A span has ``start``, ``end``
    (in characters, end exclusive), ``kind``, and ``fixed``: true if the string has one
    of the fixed formats, false if the model gives it its kind with a probability of
    ``threshold`` or more. Spans are sorted by start, then kind. Null and empty texts
    have none.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("fixed", pa.bool_())])
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,fixed:boolean>>")

    def label(batch: pa.RecordBatch, texts: list[list[Node]]) -> pa.RecordBatch:
        chances = iter(label_probabilities(texts, model))
        rows = []
        for nodes in texts:
            spans = []
            for node, chance in zip(nodes, chances):
                kind = int(chance.argmax()) if node.label == OTHER else node.label
                if kind != OTHER and (node.label != OTHER or chance[kind] >= threshold):
                    spans.append((node.start, kind, node.end, node.label != OTHER))
            rows.append([{"start": a, "end": b, "kind": KINDS[k], "fixed": f} for a, k, b, f in sorted(spans)])
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(span))], ["id", "spans"])

    return _per_batch(source, source.select("id", empty.alias("spans")).schema, label)
