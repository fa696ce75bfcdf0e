"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the least node it is connected to.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the least node it knows. Stars form in a number of rounds that grows with the
    logarithm of a component's size, and no component ever meets in one task. Returns ``node`` and
    ``component``; an empty table gives an empty one.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = both.distinct().checkpoint()  # always from the larger node a to the smaller node b

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())

    seen = summary(now)
    while seen[0]:
        around = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a")
        now = (small.select("a", F.col("m").alias("b"))
               .unionByName(small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
               .distinct().checkpoint())
        after = summary(now)
        if after == seen:
            break
        seen = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
