"""Draw the documents that look most like a target corpus.

Words and pairs of neighbouring words fall into a fixed number of buckets by a checksum. How much
more often a bucket occurs in the target than in the corpus says how much its words speak for a
document; noise from the document's id turns the highest scores into a random draw by weight.

The words of each block of texts form an Aho-Corasick dictionary, bounded by spaces. Each carries its
checksum and length, so that one scan of the text yields the checksum of every word, and that of a
pair follows from its two words without looking at their letters again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_arrays import chunks
from starloom.operators.keys import ordered_serial
from starloom.session import new_workspace

BUCKETS = 10_000
LEAST_WORDS = 20  # shorter documents are scored, not drawn
_CHUNK = 1 << 20  # text bytes that share a dictionary; a longer text has its own

# Digits, small letters and all characters beyond ASCII make words; capitals A-Z are made small.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))


def _zeros_appended() -> np.ndarray:
    """``table[k, i, b]``: what byte ``i`` of value ``b`` in a CRC-32 adds to the CRC-32 of the same
    data with 2**k zero bytes behind it."""
    one = [[zlib.crc32(b"\0", b << 8 * i) ^ zlib.crc32(b"\0") for b in range(256)] for i in range(4)]
    tables = [np.array(one, np.uint32)]
    for _ in range(31):
        tables.append(_shifted(tables[-1], tables[-1]))
    return np.array(tables)


def _shifted(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24])


_ZEROS = _zeros_appended()


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings end to end, from that of each and the second one's length."""
    first = first.copy()
    for k in range(int(size.max(initial=0)).bit_length()):
        at = np.flatnonzero(size >> k & 1)
        first[at] = _shifted(_ZEROS[k], first[at])
    return first ^ second


class Features(NamedTuple):
    """Buckets of all words and pairs of a block of texts; ``bounds[i]:bounds[i + 1]`` are the words
    of text ``i``. The pair at a place begins with the word there; ``paired`` tells if there is one."""

    words: np.ndarray
    pairs: np.ndarray
    paired: np.ndarray
    bounds: np.ndarray


def features(texts: list[str | None], buckets: int = BUCKETS) -> Features:
    """Scan texts with a dictionary of their own words."""
    plain = [(t or "").encode().translate(_FOLD) for t in texts]
    split = [t.split() for t in plain]
    bounds = np.cumsum([0, *map(len, split)])
    words = ahocorasick.Automaton(ahocorasick.STORE_ANY)
    for word in set().union(*split):
        words.add_word(f" {word.decode()} ", len(word) << 32 | zlib.crc32(word))
    del split
    if not len(words):
        return Features(*np.zeros((2, 0), np.int64), np.zeros(0, bool), bounds)
    words.make_automaton()
    found = np.fromiter(map(itemgetter(1), words.iter(f" {b' '.join(plain).decode()} ")), np.int64, bounds[-1])
    crc, size = found.astype(np.uint32), found >> 32
    space = np.full(len(crc), zlib.crc32(b" "), np.uint32)
    spaced = joined_crc(crc, space, np.ones(len(crc), np.int64))
    pairs = joined_crc(spaced[:-1], crc[1:], size[1:])
    paired = np.ones(len(crc), bool)
    paired[bounds[1:][bounds[1:] > 0] - 1] = False
    return Features(crc % buckets, np.append(pairs, np.uint32(0)) % buckets, paired, bounds)


def count_buckets(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words and pairs of all texts fall into each bucket. Each task sums its own first, and
    the driver gets one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in chunks(batch, size=_CHUNK):
                f = features(part.column("text").to_pylist(), buckets)
                total += np.bincount(f.words, minlength=buckets)
                total += np.bincount(f.pairs[f.paired], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": at, "n": total[at]})

    found = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus."""
    n, t = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * n / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each document's words and pairs,
    rounded down; 0 without words."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            for part in chunks(batch, size=_CHUNK):
                f = features(part.column("text").to_pylist(), len(gain))
                each = gain[f.words] + np.where(f.paired, gain[f.pairs], 0)
                total = np.append(0, np.cumsum(each))[f.bounds]
                words = np.diff(f.bounds)
                n = np.maximum(2 * words - 1, 0)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "n_words": words, "n_features": n,
                    "weight": np.diff(total) // np.maximum(n, 1)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Rank ``percent`` of the documents by how much they look like ``target`` and by chance.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` counts from
    1 and is null for documents that are not drawn. Of equal scores the smaller ``doc_id`` comes first,
    no id before all others. Null and empty texts have no words, weight 0 and are never drawn; an
    empty target makes rare words count most. Both tables need ``text``; other columns are not read."""
    spark = docs.sparkSession
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weigh_documents(docs, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    stored = f"{new_workspace(spark, 'resample')}/scores"
    scored.write.parquet(stored)
    scored = spark.read.parquet(stored)
    able = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(able).count() * percent // 100
    ranked = ordered_serial(scored.withColumn("short", ~able),
                            ["short", F.col("score").desc(), F.col("doc_id").asc_nulls_first()], "rank")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(~F.col("short") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def drawn_documents(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``resample`` has drawn. Rows that share an id come together."""
    chosen = ranked.where(F.col("rank").isNotNull()).select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_drawn"]), "left_semi")
