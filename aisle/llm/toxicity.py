"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.arrays import ALNUM_WORDS, gram_hashes, mixed, split_words, text_chunks, xxh64
from aisle.llm.storage import stored

HASH_BITS = 20


class Model(NamedTuple):
    """Weights by feature number; those that are 0 are left out."""

    features: np.ndarray  # ascending
    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once: words, word pairs, and pairs that skip one word.

    With ``wanted``, a bitmap over feature numbers, only those features are returned.
    """
    words = split_words(texts, ALNUM_WORDS)
    hashes = xxh64(words.data, words.starts, words.ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    skipped = gram_hashes(np.stack((hashes[:-2], hashes[2:]), 1).ravel(), 2)[::2] if len(hashes) > 2 else hashes[:0]
    pairs = []
    for kind, span in ((mixed(hashes), 0), (gram_hashes(hashes, 2), 1), (~skipped, 2)):
        feature = (kind >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        keep = owner[span:] == owner[:len(owner) - span] if span else np.ones(len(owner), bool)
        if wanted is not None:
            keep &= wanted[feature]
        pairs.append((owner[:len(feature)][keep] << HASH_BITS) | feature[keep])
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def fit_ftrl(rows: Iterable[tuple[np.ndarray, float]], alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 1.0) -> Model:
    """Fit on the feature numbers and label of each text, one text at a time; none is kept.

    Each coordinate has its own learning rate, which falls with its squared
    gradients; L1 keeps features that explain little at exactly 0.
    """
    bias = 1 << HASH_BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(at):
        part = z[at]
        return np.where(np.abs(part) <= l1, 0.0, (np.sign(part) * l1 - part) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for features, label in rows:
        at = np.append(features, bias)
        w = weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
        n[at] += g * g
    w = weights(np.arange(bias + 1))
    used = np.flatnonzero(w[:-1])
    return Model(used, w[used], float(w[-1]))


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, float]]:
    """Feature numbers and label of each row."""
    features = batch.column("features")
    ends, numbers = features.offsets.to_numpy(), features.values.to_numpy()
    for start, end, label in zip(ends[:-1], ends[1:], batch.column("label").to_numpy()):
        yield numbers[start:end], label


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_rows: int = 20_000, epochs: int = 3) -> Model:
    """Fit a model on the labelled documents, which it sees ``epochs`` times.

    With more than ``max_rows`` labels, those whose ids hash lowest are used, which
    bounds the one task that fits the model. Null labels and labels without a
    document are left out. Without any label every text scores 0.5.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "label").limit(max_rows))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), "id").select(F.xxhash64("id", "text").alias("at"), "text", "label"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in text_chunks(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                owner, feature = text_features(part.column("text"))
                starts = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("at"), part.column("label"),
                     pa.ListArray.from_arrays(pa.array(starts), pa.array(feature.astype(np.int32)))], ["at", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fit_ftrl(row for batch in batches for row in _rows(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(model.features, -1)), pa.array(np.append(model.weights, model.bias))],
                                         ["feature", "weight"])

    features = stored(texts.mapInArrow(extract, "at long, label double, features array<int>"), "training-features")
    seen = features.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))  # so that the fit need not keep them
    found = (seen.repartition(1).sortWithinPartitions("epoch", "at", "label").select("label", "features")
             .mapInArrow(fit, "feature long, weight double").orderBy("feature").collect())
    weights = np.array([r.weight for r in found] or [0.0])
    return Model(np.array([r.feature for r in found[1:]], np.int64), weights[1:], float(weights[0]))


class _Scorer:
    """The model's weights laid out for lookup, once in each Python worker."""

    def __init__(self, model: Model):
        self.model, self.weights = model, None

    def __call__(self, texts: pa.Array) -> np.ndarray:
        if self.weights is None:
            self.weights = np.zeros(1 << HASH_BITS)
            self.weights[self.model.features] = self.model.weights
            self.wanted = self.weights != 0
        scores = [np.empty(0)]
        for lo, hi in text_chunks(texts):
            owner, feature = text_features(texts[lo:hi], self.wanted)
            scores.append(np.bincount(owner, self.weights[feature], minlength=hi - lo))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(scores) + self.model.bias, -35, 35)))


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id`` and ``score`` (0 to 1, higher if toxic is likelier) for each row of ``docs``.

    The whole text counts. Null and empty texts get the score of a text without features.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = source.select("id", F.lit(0.0).alias("score")).schema
    scorer = _Scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scorer(batch.column("text")))], ["id", "score"])

    return source.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose text scores below ``threshold``."""
    text_at = docs.columns.index(text_col)
    scorer = _Scorer(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scorer(batch.column(text_at)) < threshold))

    return docs.mapInArrow(run, docs.schema)
