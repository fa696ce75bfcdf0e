"""Songs that users may like, learned from what is played close together.

Two songs are neighbours when they stand at most ``REACH`` places apart in a session. A song's
neighbours, mixed with how many users listen to each song overall, say how likely another song is to
interest those who heard it; a song with few neighbours counts mostly by that popularity. A user's
songs add up. A session adds a few pairs per play, never all pairs of its plays, and is looked at in
parts, so a long one is no burden. Each song a user has heard reaches the user's other songs as one row
that lists its neighbours; scores are then added up where these rows are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.conform import digits_to_bigint
from starloom.operators import match
from starloom.operators.keys import ordered_serial
from starloom.plans.reports import distinct_plays
from starloom.session import new_workspace
from starloom.sinks.files import reload_staging

REACH = 4  # places in a session, other pages counted
KEPT_NEIGHBOURS = 50  # of each song, the most frequent ones
PRIOR = 100.0  # neighbours a song needs for them to count as much as popularity
SPAN = 100  # places of a session that are looked at together
BLOCK = 100  # songs in a row of the popularity list that are looked at together


def learning_plays(activity: DataFrame, tracks: DataFrame, before: _dt.date) -> DataFrame:
    """``session, place, user_id, song_id`` of users' distinct plays before a day, UTC; plays without a
    match in the catalogue are left out."""
    end = int(_dt.datetime(before.year, before.month, before.day, tzinfo=_dt.timezone.utc).timestamp()) * 1000
    plays = distinct_plays(activity.where((F.col("ts") < end) & (F.col("userId") != "")),
                           "song", "artist", "length", "userId")
    found = match.resolve_least_song(plays, tracks, how="inner")
    return found.select(F.col("sessionId").alias("session"), F.col("itemInSession").alias("place"),
                        digits_to_bigint("userId").alias("user_id"), "song_id").where("user_id IS NOT NULL")


def neighbours(plays: DataFrame) -> DataFrame:
    """``song, other, together, total``: how often each song's most frequent neighbours stand near
    it, and how often all of its neighbours do."""
    part = F.floor(F.col("place") / SPAN)
    # The first plays of a part also follow the last ones of the part before.
    parts = F.when(F.pmod("place", F.lit(SPAN)) < REACH, F.array(part, part - 1)).otherwise(F.array(part))
    following = Window.partitionBy("session", "part").orderBy("place").rangeBetween(1, REACH)
    pairs = plays.select("session", "place", "song", F.explode(parts).alias("part")) \
        .withColumn("next", F.collect_list("song").over(following)).where(F.col("part") == part) \
        .select(F.col("song").alias("first"), F.explode("next").alias("second")).where("first != second")
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("first").alias("song"), F.col("second").alias("other")),
        F.struct(F.col("second").alias("song"), F.col("first").alias("other")))).alias("p")).select("p.*")
    near = both.groupBy("song", "other").agg(F.count(F.lit(1)).cast("int").alias("together"))
    order = Window.partitionBy("song").orderBy(F.desc("together"), "other")
    return near.withColumn("total", F.sum("together").over(Window.partitionBy("song"))) \
        .withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= KEPT_NEIGHBOURS).drop("_r")


def most_popular_unheard(heard: DataFrame, ranks: DataFrame, songs: int, wanted: int) -> DataFrame:
    """The first ``wanted`` songs of the popularity list that each user has not heard, or all if fewer.

    The list is cut into blocks. A user needs the blocks up to the first one that alone has enough, so
    one who heard nearly all popular songs is served like everybody else."""
    per_block = heard.join(ranks.select("song", "rank"), "song").groupBy(
        "user_id", F.floor((F.col("rank") - 1) / BLOCK).alias("block")).agg(F.collect_list("rank").alias("known"))
    worn = F.collect_set(F.when(F.size("known") > BLOCK - wanted, F.col("block")))
    needed = per_block.groupBy("user_id").agg(worn.alias("worn")).select("user_id", F.explode(F.sequence(
        F.lit(0).cast("long"), F.array_min(F.array_except(
            F.sequence(F.lit(0).cast("long"), F.size("worn").cast("long")), F.col("worn"))))).alias("block"))
    first, last = F.col("block") * BLOCK + 1, F.least((F.col("block") + 1) * BLOCK, F.lit(songs))
    block = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    fresh = F.array_except(block, F.coalesce("known", F.array().cast("array<bigint>")))
    return needed.join(per_block, ["user_id", "block"], "left").select(
        "user_id", F.explode(F.slice(fresh, 1, wanted)).alias("rank")).join(ranks, "rank").select("user_id", "song", "listeners")


def recommend_songs(activity: DataFrame, tracks: DataFrame, before: _dt.date, wanted: int = 10) -> DataFrame:
    """``user_id, position, song_id``: for each user with plays before the day, the ``wanted`` best songs
    among those the user has not heard yet; fewer only if there are no more."""
    spark = activity.sparkSession
    work = new_workspace(spark, "recommendations")
    named = reload_staging(learning_plays(activity, tracks, before), f"{work}/named_plays")
    # Numbers in the order of the ids stand for songs, as they take less room and give the same order.
    names = reload_staging(ordered_serial(named.select("song_id").distinct(), ["song_id"], "song", dtype="int"),
                           f"{work}/songs")
    plays = reload_staging(named.join(names, "song_id").drop("song_id"), f"{work}/plays")
    heard = reload_staging(plays.select("user_id", "song").distinct(), f"{work}/heard")
    listeners = heard.groupBy("song").agg(F.count(F.lit(1)).cast("int").alias("listeners"))
    ranks = reload_staging(ordered_serial(listeners, [F.desc("listeners"), "song"], "rank"), f"{work}/ranks")
    songs, listens = ranks.agg(F.count(F.lit(1)), F.coalesce(F.sum("listeners"), F.lit(0))).first()

    other = ranks.select(F.col("song").alias("other"), "listeners")
    near = reload_staging(neighbours(plays).join(other, "other").groupBy("song").agg(
        F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("listeners", "other", "together")),
                                                    asc=False).alias("near")).select(
        "song", "total", *[F.col(f"near.{c}").alias(c) for c in ("other", "together", "listeners")]), f"{work}/neighbours")
    known = heard.join(near, "song", "left").withColumn("total", F.coalesce("total", F.lit(0)))
    # What each heard song leaves to popularity, and what it says about its neighbours. It stands in its
    # own list, together 0 times, by which it is told from songs to suggest; popular ones have no number there.
    open_ = heard.join(near.select("song", "total"), "song", "left").groupBy("user_id").agg(
        F.sum(PRIOR / (F.coalesce("total", F.lit(0)) + PRIOR)).alias("open"))
    lists = known.select("user_id", "total", *[
        F.concat(F.array(own), F.coalesce(c, F.array().cast("array<int>"))).alias(c)
        for c, own in (("other", F.col("song")), ("together", F.lit(0)), ("listeners", F.lit(0)))])
    popular = most_popular_unheard(heard, ranks, songs, wanted).select(
        "user_id", F.lit(0).cast("bigint").alias("total"), F.array("song").alias("other"),
        F.array(F.lit(None).cast("int")).alias("together"), F.array("listeners").alias("listeners"))
    candidates = lists.unionByName(popular).repartition("user_id").select(
        "user_id", "total", F.explode(F.arrays_zip("other", "together", "listeners")).alias("s")) \
        .groupBy("user_id", F.col("s.other").alias("song")).agg(
            F.coalesce(F.min("s.together"), F.lit(1)).alias("least"), F.max("s.listeners").alias("listeners"),
            F.coalesce(F.sum(F.col("s.together") / (F.col("total") + PRIOR)), F.lit(0.0)).alias("score")) \
        .where("least > 0")
    scored = candidates.join(open_, "user_id").select("user_id", "song", F.round(
        F.col("score") + F.col("open") * F.col("listeners") / max(1, listens), 12).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "song")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= wanted) \
        .join(names, "song").select("user_id", "position", "song_id")
