"""Encoding, decoding and counting the tokens of documents with a SentencePiece model."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.arrays import text_chunks
from aisle.llm.pieces import load_pieces
from aisle.llm.storage import stored

COMMON = 200_000  # most pre-tokens whose piece counts every Python worker holds


def _model(path: str) -> bytes:
    """The model file, read once here so that executors need no copy of it."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode each whole text.

    Returns one row for each row of ``docs``: ``id``, ``ids`` (piece ids without begin
    or end ids), ``decoded`` (the text those ids give) and ``corrected`` (distinct
    pre-tokens for which the library's ids replaced this encoder's; 0 if both
    agree). A null text counts as empty, which has no ids and decodes to "".
    """
    model = docs.sparkSession.sparkContext.broadcast(_model(model_path))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = source.select("id", F.array(F.lit(0)).alias("ids"), F.lit("").alias("decoded"), F.lit(0).alias("corrected")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model.value)
        for batch in batches:
            for lo, hi in text_chunks(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                ids, corrected = pieces.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array([pieces.decode(x) for x in ids], pa.string()), pa.array(corrected, pa.int32())],
                    ["id", "ids", "decoded", "corrected"])

    return source.mapInArrow(run, schema)


def _piece_counts(docs: DataFrame, model) -> DataFrame:
    """Every distinct pre-token of the corpus with its frequency and number of pieces."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model.value)
        for batch in batches:
            found = Counter()
            for text in batch.column("text"):
                found.update(pieces.split(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["token", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model.value)
        for batch in batches:
            tokens = batch.column("token").to_pylist()
            sizes = dict(zip(lines := [t for t in tokens if t != "\n"], map(len, pieces.library_ids(lines))))
            yield batch.append_column("pieces", pa.array([sizes.get(t, 1) for t in tokens], pa.int64()))

    found = docs.select("text").mapInArrow(split, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return stored(found.mapInArrow(count, "token string, n long, pieces long"), "piece-counts")


def _common(counts: DataFrame, limit: int) -> DataFrame:
    """The pre-tokens above the lowest frequency that at most ``limit`` of them reach.

    Frequencies are counted in steps of a twentieth, so the table behind the choice has
    some hundred rows and no task sorts pre-tokens.
    """
    step = F.floor(F.log(F.col("n").cast("double")) * 20)
    kept, least = 0, None
    for r in sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("tokens")).collect(), reverse=True):
        kept += r.tokens
        if kept > limit:
            break
        least = r.step
    return counts.filter(step >= least if least is not None else F.lit(False))


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of each whole text without encoding it.

    Each distinct pre-token of the corpus is encoded once. The piece counts of the
    most frequent ones, at most ``COMMON``, are summed where the text is read; the others are
    joined to the table of all pre-tokens by their frequency in each document.

    Returns ``id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``. A
    null text counts as empty and has 0 of both.
    """
    model = docs.sparkSession.sparkContext.broadcast(_model(model_path))
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = _piece_counts(source, model)
    top = _common(counts, COMMON).select("token", "pieces").toArrow()
    common = docs.sparkSession.sparkContext.broadcast(dict(zip(top["token"].to_pylist(), top["pieces"].to_pylist())))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, look = load_pieces(model.value), common.value.get
        for batch in batches:
            sums, ends = [], [0]
            tokens, times = [], []
            for text in batch.column("text"):
                found = pieces.split(text.as_py())
                sizes = list(map(look, found))
                sums.append(sum(filter(None, sizes)))
                rare = Counter(t for t, n in zip(found, sizes) if n is None)
                tokens += rare.keys()
                times += rare.values()
                ends.append(len(tokens))
            rest = pa.StructArray.from_arrays([pa.array(tokens, pa.string()), pa.array(times, pa.int64())], ["token", "times"])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), batch.column("n_bytes"), pa.array(sums, pa.int64()),
                                              pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)],
                                             ["id", "row", "n_bytes", "summed", "rest"])

    numbered = source.select("id", F.monotonically_increasing_id().alias("row"), F.octet_length("text").cast("long").alias("n_bytes"), "text")
    schema = numbered.select("id", "row", "n_bytes", F.lit(0).cast("long").alias("summed"),
                             F.array(F.struct(F.lit("").alias("token"), F.lit(0).cast("long").alias("times"))).alias("rest")).schema
    known = stored(numbered.mapInArrow(add, schema), "known-counts")
    rare = (known.select("row", F.explode("rest").alias("r")).select("row", "r.*").join(counts, "token")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more")))
    return (known.join(rare, "row", "left")
            .select("id", "n_bytes", (F.col("summed") + F.coalesce("more", F.lit(0))).alias("n_tokens")))
