"""Centrality of songs: where listeners end up who follow the transitions between songs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.sequences import DAY_MS, neighbour_pairs
from starloom.plans.reports import distinct_plays
from starloom.session import checkpoint_root, shuffle_tasks

FOLLOW = 0.85  # share of steps that follow a transition; the others go to any song


def song_steps(activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All songs played (``id`` and the struct ``song`` of lower-case song and artist), and how often
    (``n``) a play of one leads to a play of another within a session, both given by id."""
    def folded(name: str) -> Column:
        return F.lower(F.trim(name)).alias(name)

    checkpoint_root(activity.sparkSession)
    plays = distinct_plays(activity, "song", "artist").where("song IS NOT NULL AND artist IS NOT NULL").select(
        "sessionId", "ts", "itemInSession", F.struct(folded("song"), folded("artist")).alias("song"))
    songs = plays.select("song").distinct().withColumn("id", F.monotonically_increasing_id()).checkpoint()
    numbered = plays.join(songs, "song").select("sessionId", "ts", "itemInSession", "id").checkpoint()
    steps = neighbour_pairs(numbered, ["sessionId"], ["ts", "itemInSession"], "id", F.floor(F.col("ts") / DAY_MS))
    return songs, steps.groupBy("from_value", "to_value").agg(F.count("*").alias("n"))


def centrality(nodes: DataFrame, steps: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Score every row of ``nodes`` (its only column): the stationary share of a walk along ``steps``.

    ``steps`` has ``from_value``, ``to_value`` and the weight ``n``. A node without steps leads to all
    nodes alike. Iterates until no score can be off by more than ``tolerance`` of itself; each
    iteration shrinks the error by ``FOLLOW`` or more, so it always ends. Scores sum to 1.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    out = steps.groupBy("from_value").agg(F.sum("n").alias("all"))
    # Dealt out and sorted by origin once, which a cached table remembers; each iteration then moves only scores.
    weights = steps.join(out, "from_value").select(
        "from_value", "to_value", (F.col("n") / F.col("all")).alias("w")).repartition(
        shuffle_tasks(spark), "from_value").sortWithinPartitions("from_value").persist()
    try:
        return _walk(nodes, out, weights, tolerance)
    finally:
        weights.unpersist()


def _walk(nodes: DataFrame, out: DataFrame, weights: DataFrame, tolerance: float) -> DataFrame:
    name = nodes.columns[0]
    leads = out.select(F.col("from_value").alias("_from"), "all")
    scores = nodes.join(leads, nodes[name] == leads["_from"], "left").select(
        name, F.col("all").isNull().alias("ends")).checkpoint()
    count, ends = scores.agg(F.count("*"), F.count_if("ends")).first()
    if not count:
        return nodes.select(name, F.lit(0.0).alias("score"))
    scores = scores.withColumn("score", F.lit(1.0 / count))
    lost = ends / count  # the share of nodes that lead nowhere
    # Every score is at least (1 - FOLLOW) / count, and what is still to come is at most
    # FOLLOW / (1 - FOLLOW) times the last change.
    enough = tolerance * (1 - FOLLOW) / count * (1 - FOLLOW) / FOLLOW
    change = 1.0
    while change > enough:
        passed = weights.join(scores.hint("merge"), weights["from_value"] == scores[name]).groupBy("to_value").agg(
            F.sum(F.col("w") * F.col("score")).alias("given"))
        after = F.lit((1 - FOLLOW + FOLLOW * lost) / count) + FOLLOW * F.coalesce("given", F.lit(0.0))
        scores = scores.join(passed, scores[name] == passed["to_value"], "left").select(
            name, "ends", F.col("score").alias("before"), after.alias("score")).checkpoint()
        change, lost = scores.agg(F.sum(F.abs(F.col("score") - F.col("before"))),
                                  F.coalesce(F.sum(F.when(F.col("ends"), F.col("score"))), F.lit(0.0))).first()
    return scores.select(name, "score")


def central_songs(activity: DataFrame) -> DataFrame:
    """``song``, ``artist`` and ``score`` of every song played."""
    songs, steps = song_steps(activity)
    return songs.join(centrality(songs.select("id"), steps), "id").select("song.song", "song.artist", "score")
