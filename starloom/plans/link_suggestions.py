"""The most similar catalogue track for plays that match none exactly.

Texts are compared by their three-character sequences. Similar artist names are found first, each name
once; titles are then compared only between songs and tracks of similar artists.

Two sets whose overlap is at least a share T of their union have ``ceil(T * n)`` common elements or more.
In any order that is the same for all sets, the first k common ones therefore stand among the first
``n - ceil(T * n) + k`` of each. Names meet where they share two such sequences, the rarest ones coming
first, as two are far more telling than one. Titles of one artist meet by a single one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.plans.reports import unmatched_plays


def _folded(text: str) -> Column:
    return F.lower(F.trim(F.regexp_replace(text, " +", " ")))


def _sequences(text: str) -> Column:
    """Distinct three-character sequences of a text, in an order that is the same for all texts."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    pieces = F.array_distinct(F.transform(starts, lambda i: F.substring(F.col(text), i, F.lit(3))))
    return F.transform(F.array_sort(F.transform(pieces, lambda p: F.struct(F.xxhash64(p), p.alias("p")))),
                       lambda s: s["p"])


def _first(pieces: str, least: float, common: int = 1) -> Column:
    """The leading elements of a set that hold the first ``common`` ones it shares with any similar set."""
    shared = F.greatest(F.ceil(F.size(pieces) * least - 1e-9).cast("int"), F.lit(common))
    return F.slice(pieces, 1, F.greatest(F.size(pieces) - shared + common, F.lit(0)))


def _meeting_keys(names: DataFrame, least: float) -> DataFrame:
    """``names`` with their sequences ``p``, the rarest first, once for each key ``k`` to meet by: two
    sequences, or one where sets can be similar that share no more."""
    spread = names.select("name", F.explode(_sequences("name")).alias("piece"))
    rarity = spread.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    ordered = spread.join(rarity, "piece").groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct("names", "piece"))).alias("p")).select("name", F.col("p.piece").alias("p"))
    first = _first("p", least, 2)
    two = F.flatten(F.transform(first, lambda x, i: F.transform(
        F.slice(first, i + 2, F.size(first)), lambda y: F.array(x, y))))
    one = F.when(F.size("p") * least - 1e-9 <= 1, F.transform("p", lambda x: F.array(x)))
    return ordered.withColumn("k", F.explode(F.concat(two, F.coalesce(one, F.array().cast("array<array<string>>")))))


def _similar_names(played: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """``a``, ``ta`` and their similarity ``near`` for all similar names of two tables with a column ``a``."""
    names = played.select(F.col("a").alias("name"), F.lit(True).alias("played"), F.lit(False).alias("known")).union(
        known.select("a", F.lit(False), F.lit(True))).groupBy("name").agg(
        F.max("played").alias("played"), F.max("known").alias("known"))
    keys = _meeting_keys(names, least).join(names, "name")
    left = keys.where("played").select("k", F.col("name").alias("a"), F.col("p").alias("sa"))
    right = keys.where("known").select("k", F.col("name").alias("ta"), F.col("p").alias("pa"))
    # Rows that repeat a set for each key look small when compressed, but not in a broadcast.
    return left.join(right.hint("merge"), "k").where(_sizes_allow("sa", "pa", least)) \
        .withColumn("near", _similarity("sa", "pa")).where(F.col("near") >= least) \
        .select("a", "ta", "near").distinct()


def _similarity(x: str, y: str) -> Column:
    both = F.size(F.array_intersect(x, y))
    return both / (F.size(x) + F.size(y) - both)


def _sizes_allow(x: str, y: str, least: float) -> Column:
    """Whether two sets could be similar enough by their sizes alone, which is quick to tell."""
    return F.least(F.size(x), F.size(y)) >= least * F.greatest(F.size(x), F.size(y)) - 1e-9


def suggest_links(activity: DataFrame, tracks: DataFrame, least: float = 0.7) -> DataFrame:
    """Per unmatched (song, artist): its plays, the most similar track and the similarity, which is the
    lesser of title and artist name. Pairs without a track of at least ``least`` are left out."""
    plays = unmatched_plays(activity, tracks).where("song IS NOT NULL AND artist IS NOT NULL").select(
        "song", "artist", "plays", _folded("song").alias("s"), _folded("artist").alias("a"))
    # Spellings that are equal once folded are compared once; the least track stands for its text.
    known = tracks.where("title IS NOT NULL AND artist_name IS NOT NULL").groupBy(
        _folded("title").alias("s"), _folded("artist_name").alias("a")).agg(
        F.min(F.struct("song_id", "title", "artist_name")).alias("track"))
    artists = _similar_names(plays.select("a").distinct(), known.select("a").distinct(), least)
    left = plays.select("s", "a").distinct().join(artists, "a").withColumn("ss", _sequences("s")) \
        .withColumn("k", F.explode(_first("ss", least)))
    right = known.withColumn("ts", _sequences("s")).select(
        F.col("a").alias("ta"), "track", "ts", F.explode(_first("ts", least)).alias("k"))
    near = (left.join(right.hint("merge"), ["ta", "k"]).where(_sizes_allow("ss", "ts", least))
            .select("s", "a", "track", F.least(_similarity("ss", "ts"), "near").alias("similarity"))
            .where(F.col("similarity") >= least)
            .groupBy("s", "a").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "track")).alias("best")))
    return plays.join(near, ["s", "a"]).select("song", "artist", "plays", "best.track.*",
                                               (-F.col("best.far")).alias("similarity"))
