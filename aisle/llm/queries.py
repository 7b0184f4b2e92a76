"""Corpus queries: each applies one operator to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm import (decontaminate, hard_negatives, licenses, passages, personal_data, secrets, simhash, tokens, toxicity,
                       vector_search, word_runs)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the Parquet tables of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest doc_id of its group of near duplicates."""
    groups = simhash.simhash_groups(table(spark, folder, "documents"), shingle=4, max_bits=4)
    return groups.select(F.col("id").alias("doc_id"),
                         F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten words or more of a benchmark item, and those items."""
    hits = decontaminate.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return hits.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def _held_out() -> Column:
    """True for the third of all documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """The toxicity model of a folder's labels, without the held-out ones."""
    return toxicity.train(table(spark, folder, "documents"), table(spark, folder, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, and whether it reaches 0.7."""
    scores = toxicity.score_texts(table(spark, folder, "documents"), toxicity_model(spark, folder)).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def piece_model(model_path: str | None = None) -> str:
    """The path given, or the BPE model in the folder that TOKENIZER_DIR names."""
    return model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_counts(spark: SparkSession, folder: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens."""
    counts = tokens.count_tokens(table(spark, folder, "documents"), piece_model(model_path))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def encoded_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token count of each document with digests of its piece ids and of the text they decode to."""
    return encoding_digests(tokens.encode_texts(table(spark, folder, "documents"), piece_model(model_path)))


def encoding_digests(encoded: DataFrame, *kept: str) -> DataFrame:
    """Digests of piece ids and decoded texts, beside the columns ``kept``."""
    return encoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "corrected", *kept)


def _span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def _span_columns(kinds: tuple[str, ...], is_base: Callable[[Column], Column]) -> list[Column]:
    """Counts by kind and a digest of the base spans, and the list of all spans."""
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: is_base(s) & (s.kind == kind))).cast("long").alias(f"n_{kind}")

    return [*map(count, kinds),
            F.sha2(_span_list(F.filter(spans, is_base)), 256).alias("base_sha256"),
            _span_list(spans).alias("spans")]


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the secrets in each document."""
    found = secrets.secret_spans(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *_span_columns(("assign", "access", "hex"), lambda s: s.kind != "entropy"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors most similar to every fiftieth vector."""
    return vector_search.nearest(table(spark, folder, "embeddings"), F.col("id") % 50 == 0, k=5)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, and the licence sentences found in it."""
    found = licenses.license_scan(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.size("licenses").cast("long").alias("n_licenses"),
                        F.array_join("licenses", ",").alias("licenses"), F.array_join("sentences", ",").alias("sentences"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the personal data in each document."""
    docs = table(spark, folder, "documents")
    found = personal_data.personal_spans(docs, personal_data.fit_potentials(docs))
    return found.select(F.col("id").alias("doc_id"), *_span_columns(personal_data.KINDS, lambda s: s.fixed))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share, exactly or with a similarity of 0.8."""
    found = passages.repeated_passages(table(spark, folder, "documents"), min_words=50, similarity=0.8)
    return found.withColumnsRenamed({"id": "doc_id", "other_id": "other_doc_id"})


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic word runs in each text, the most repeated one, and digests of all runs and of the collapsed text.

    The most repeated run has the most periods, counted exactly; ties go to the first, then to the shortest period.
    """
    found = word_runs.word_runs(docs, min_words=24, min_repeats=3)
    by_repeats = F.array_sort("runs", lambda a, b: F.signum(b.length * a.period - a.length * b.period).cast("int"))
    top = F.get(by_repeats, F.lit(0))  # runs come by start, then period, and the sort keeps that order in ties
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return (found.select(F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
                         F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                    F.floor(F.col("top.length") * 1000 / F.col("top.period")).cast("long").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth vector."""
    return hard_negatives.hard_negatives(vectors, F.col("id") % 50 == 0, positives=5, negatives=3, low_pct=50, high_pct=95)
