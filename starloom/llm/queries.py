"""Corpus jobs: each applies one operator, with production settings, to a whole table.

Every function takes the session and the folder of the tables and returns the operator's result in
a compact form: counts, scores, places and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (alignment, bpe_automaton, class_ngrams, curve_search, disclosure, importance,
                          mixing, near_duplicates, quality_rules, sharding, token_files, toxicity)
from starloom.llm.rows import with_row
from starloom.session import new_workspace

SHARDS = 24
TOXIC_FROM = 0.3
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIXTURE_SHARE = 1.5
VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int) -> Column:
    """Documents kept for testing: those in fold 2 by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[F.col(f"measures.{c}") for c in counts], "base_failed", "kept", "broken")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    return curve_search.nearest_neighbours(
        _table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of three folds in four."""
    scored = toxicity.score_toxicity(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), ~_held_out(4))
    return scored.select("doc_id", _held_out(4).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to.
    ``vocabulary`` defaults to the byte-level one in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return bpe_automaton.encode_documents(
        _table(spark, folder, "documents").select("doc_id", "text"), path, bpe_automaton.digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and the one that represents it."""
    found = near_duplicates.find_near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", F.col("first").alias("kept"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a class n-gram model of six folds in seven."""
    docs = _table(spark, folder, "documents")
    scored = class_ngrams.score_documents(docs, ~_held_out(7))
    return with_row(docs.select("doc_id")).join(scored, "row").select(
        "doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def _spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document and the terms near it that give it away."""
    found = disclosure.find_disclosures(_table(spark, folder, "documents"))
    counts = [_count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in disclosure.KINDS]
    return found.select("doc_id", *counts, F.sha2(_spans(F.col("base")), 256).alias("base_sha256"),
                        _spans(F.concat("base", "terms")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document among 24 equal shards, and its shard among 25."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), [1.0] * SHARDS)
    return placed.withColumn("law", F.lit("key")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def source_weights(names: list[str | None]) -> list[float]:
    """Weights 5, 2 and 1 in turn over the sources in order."""
    return [SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i in range(len(names))]


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture of weighted sources takes from every document."""
    sizes, pieces = mixing.plan_mixture(
        _table(spark, folder, "documents"), source_weights, MIXTURE_SHARE)
    taken = pieces.groupBy("row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return sizes.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the quarter that is drawn."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_links(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every document. ``vocabularies`` is the folder of
    both files, by default the one that TOKENIZER_DIR names."""
    return alignment.link_report(_table(spark, folder, "documents"), _vocabulary(VOCABULARY, vocabularies),
                                 _vocabulary(PIECES, vocabularies))


def token_file_index(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Write all documents as files of token ids and return, as read from them, where each document
    starts, its length and a checksum of its ids."""
    path = f"{new_workspace(spark, 'token_files')}/files"
    token_files.write_token_files(_table(spark, folder, "documents"), path,
                                  _vocabulary(VOCABULARY, vocabularies), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path)
