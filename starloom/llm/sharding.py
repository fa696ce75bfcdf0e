"""Stable shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.rows import running_total


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of a record key, one of ``len(weights)``; shard ``i`` receives keys in
    proportion to ``weights[i]``, and one of weight 0 receives none.

    Every shard bids ``-ln(u) / weight`` with a uniform ``u`` hashed from the key and the shard's
    number, and the least bid wins. A further shard therefore only takes keys for itself: no key
    moves between the others. Null keys all go to one shard.
    """
    if not weights or any(w < 0 for w in weights) or not any(weights):
        raise ValueError("weights must be non-negative and one of them positive")
    bids = []
    for shard, weight in enumerate(weights):
        if weight:
            u = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11).cast("double") + 0.5) / 2.0**53
            bids.append(F.struct((-F.log(u) / float(weight)).alias("bid"), F.lit(shard).alias("shard")))
    return (F.least(*bids) if len(bids) > 1 else bids[0])["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float], key: str = "doc_id") -> DataFrame:
    """Place every row in a shard and number the rows of each shard without gaps.

    Returns ``key``, ``size`` (UTF-8 bytes of ``text`` plus 8), ``text_crc32`` (0 for a null or
    empty text), ``shard``, ``slot`` (from 0 within the shard) and ``grown_shard``, the shard
    after one more of average weight is added. Rows with equal keys share a shard; equal rows
    take any of their slots. An empty table gives no rows.
    """
    average = sum(weights) / len(weights)
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        F.col(key), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), [*weights, average]).alias("grown_shard"))
    return running_total(placed, F.col("shard"), F.lit(1).cast("long"),
                         [key, "text_crc32", "size"], "slot").select(
        key, "size", "text_crc32", "shard", "slot", "grown_shard")
