"""The music star schema: ``songplays`` fact with ``users``, ``songs``, ``artists`` and ``time``.

Four load profiles build it with different rules; each is a parameter set over the same
DataFrame functions:

============  ==============  ==============  ==================  ============
choice        lake            warehouse       row                 scheduled
============  ==============  ==============  ==================  ============
misses        kept            dropped         kept                kept
fan-out       all matches     all matches     least song_id       all matches
durations     exact           exact           exact               whole seconds
start_time    timestamp       timestamp       epoch ms            timestamp
play id       sparse unique   sparse unique   gap-free serial     MD5 of session+time
users         distinct rows   distinct rows   one per id          distinct rows
songs/artists distinct rows   distinct rows   first per id        distinct rows
time from     all plays       fact rows       all plays           fact rows
weekday       Sunday=1        Sunday=0        Monday=0            Sunday=0
============  ==============  ==============  ==================  ============
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import time as tf
from starloom.functions.conform import type_activity, type_catalogue
from starloom.functions.ids import play_hash_id
from starloom.operators import match
from starloom.operators.keys import ordered_serial
from starloom.operators.merge import insert_ignore, pick_per_key, upsert_first_last

PLAY_PAGE = "NextSong"
PLAY_ORDER = ("ts", "session_id", "item_in_session")
PLAY_KEY = ("session_id", "item_in_session", "ts")
RAW_PLAY_KEY = ("sessionId", "itemInSession", "ts")


# --- inputs -------------------------------------------------------------------------------

def raw_plays(activity: DataFrame) -> DataFrame:
    """Raw activity rows that are plays; the filter reaches the Parquet scan."""
    return activity.filter(F.col("page") == F.lit(PLAY_PAGE))


def staged_events(activity: DataFrame) -> DataFrame:
    """Every activity row, typed (``user_id`` NULL for logged-out rows)."""
    return type_activity(activity)


def staged_plays(activity: DataFrame) -> DataFrame:
    """Typed plays with ``start_time``: UTC ts truncated to whole seconds."""
    return type_activity(raw_plays(activity)).withColumn(
        "start_time", tf.epoch_ms_to_timestamp("ts"))


def staged_songs(tracks: DataFrame) -> DataFrame:
    return type_catalogue(tracks)


# --- dimensions -------------------------------------------------------------------------

def _song_columns(tracks: DataFrame) -> DataFrame:
    return type_catalogue(tracks).select("song_id", "title", "artist_id", "year", "duration")


def _artist_columns(tracks: DataFrame) -> DataFrame:
    return tracks.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def songs_distinct(tracks: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) rows; a song id can repeat."""
    return _song_columns(tracks).distinct()


def songs_first(tracks: DataFrame) -> DataFrame:
    """One row per song id: the least by (title, artist_id, year, duration), NULLs first."""
    return pick_per_key(_song_columns(tracks), ["song_id"],
                        ["title", "artist_id", "year", "duration"], "first")


def artists_distinct(tracks: DataFrame) -> DataFrame:
    """Distinct artist rows; an artist whose files disagree appears once per version."""
    return _artist_columns(tracks).distinct()


def artists_first(tracks: DataFrame) -> DataFrame:
    """One row per artist id: the least by (name, location, latitude, longitude)."""
    return pick_per_key(_artist_columns(tracks), ["artist_id"],
                        ["name", "location", "latitude", "longitude"], "first")


def song_with_artist(tracks: DataFrame) -> DataFrame:
    """One-per-id songs joined to one-per-id artists: the catalogue the row loader resolves
    plays against."""
    return songs_first(tracks).join(artists_first(tracks), "artist_id").select(
        "song_id", "title", "artist_id", "name", "duration", "year")


def users_distinct(plays: DataFrame) -> DataFrame:
    """Distinct user rows among typed plays; a user seen on two levels has two rows."""
    return plays.select("user_id", "first_name", "last_name", "gender", "level").distinct()


def users_current(plays: DataFrame) -> DataFrame:
    """One row per user: names and gender from the first play, level from the last, by
    (ts, session_id, item_in_session). Partial aggregation pre-reduces a heavy user's plays
    on every map task."""
    known = plays.filter(F.col("user_id").isNotNull())
    order = [F.col(c) for c in PLAY_ORDER]
    return known.groupBy("user_id").agg(
        F.min(F.struct(*order, "first_name", "last_name", "gender")).alias("_first"),
        F.max(F.struct(*order, "level")).alias("_last"),
    ).select(
        "user_id",
        F.col("_first.first_name").alias("first_name"),
        F.col("_first.last_name").alias("last_name"),
        F.col("_first.gender").alias("gender"),
        F.col("_last.level").alias("level"),
    )


def time_dim(start_times: DataFrame, convention: str = tf.SUNDAY1) -> DataFrame:
    """One row per distinct ``start_time`` with its calendar parts."""
    return start_times.select("start_time").distinct().select(
        "start_time", *tf.time_parts("start_time", convention))


def time_dim_from_ms(plays: DataFrame, convention: str = tf.MONDAY0) -> DataFrame:
    """Time dimension keyed by the raw millisecond ``ts`` (the row loader's form)."""
    ntz = tf.epoch_ms_to_timestamp("ts")
    return plays.select("ts").distinct().select(
        F.col("ts").alias("start_time"),
        F.hour(ntz).alias("hour"), F.dayofmonth(ntz).alias("day"),
        F.weekofyear(ntz).alias("week"), F.month(ntz).alias("month"),
        F.year(ntz).alias("year"), tf.weekday(ntz, convention).alias("weekday"))


# --- facts --------------------------------------------------------------------------------

_FACT_TAIL = ["user_id", "level", "song_id", "artist_id", "session_id", "location",
              "user_agent"]


def lake_fact(activity: DataFrame, tracks: DataFrame) -> DataFrame:
    """All plays, every exact match, sparse unique ids, with ``year`` and ``month``."""
    matched = match.match_tracks(staged_plays(activity), tracks, "left")
    return matched.select(
        F.monotonically_increasing_id().alias("songplay_id"), "start_time", *_FACT_TAIL,
        F.year("start_time").alias("year"), F.month("start_time").alias("month"))


def warehouse_fact(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Only plays found in the catalogue; a play matching k rows gives k rows."""
    plays = events.filter(F.col("page") == F.lit(PLAY_PAGE)).withColumn(
        "start_time", tf.epoch_ms_to_timestamp("ts"))
    matched = match.match_tracks(plays, tracks, "inner")
    return matched.select(F.monotonically_increasing_id().alias("songplay_id"), "start_time",
                          *_FACT_TAIL)


def hashed_fact(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """All plays matched on whole seconds, with the MD5 play id of session and start time."""
    matched = match.match_tracks(plays, tracks, "left", match.WHOLE_SECONDS)
    return matched.select(play_hash_id("session_id", "start_time").alias("songplay_id"),
                          "start_time", *_FACT_TAIL)


ROW_FACT_COLUMNS = ["start_time", *_FACT_TAIL]


def resolved_plays(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every play once, resolved to the least matching song id of the one-per-id catalogue
    (columns ``song_id, title, artist_id, artist_name, duration``). ``start_time`` stays in
    milliseconds; the play order columns are kept."""
    resolved = match.resolve_least_song(plays, catalogue, how="left")
    return resolved.select(F.col("ts").alias("start_time"), *_FACT_TAIL, "ts", "item_in_session")


def row_fact(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``resolved_plays`` numbered 1, 2, 3, ... in play order without gaps."""
    numbered = ordered_serial(resolved_plays(plays, catalogue), list(PLAY_ORDER), "songplay_id", 1)
    return numbered.select("songplay_id", *ROW_FACT_COLUMNS)


# --- merges of a new batch into existing dimensions -------------------------------------

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
USER_STATE_COLUMNS = USER_COLUMNS + [f"_first_{c}" for c in PLAY_ORDER] + \
    [f"_last_{c}" for c in PLAY_ORDER]


def empty_user_state(spark) -> DataFrame:
    """An empty users table that also stores each user's first and last play keys."""
    from pyspark.sql import types as T
    fields = [T.StructField("user_id", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in USER_COLUMNS[1:]]
    fields += [T.StructField(c, T.LongType()) for c in USER_STATE_COLUMNS[5:]]
    return spark.createDataFrame([], T.StructType(fields))


def merge_users(state: DataFrame, plays: DataFrame) -> DataFrame:
    """Merge typed plays into a users table with stored play keys: new users are inserted,
    known users keep their first names and gender and take the level of their latest play.
    A batch of older plays cannot revert a level, and merging a batch twice changes nothing."""
    known = plays.filter(F.col("user_id").isNotNull()).select(*USER_COLUMNS[:5], *PLAY_ORDER)
    merged = upsert_first_last(state, known, ["user_id"], list(PLAY_ORDER),
                               ["first_name", "last_name", "gender"], ["level"])
    return merged.select(*USER_STATE_COLUMNS)


def merge_time(time_table: DataFrame, plays: DataFrame,
               convention: str = tf.SUNDAY1) -> DataFrame:
    """Add the play seconds of a batch that the time table does not have yet."""
    return insert_ignore(time_table, time_dim(plays, convention), ["start_time"])


def merge_songs(songs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add the first-per-id songs of a batch of track files for ids not yet in ``songs``;
    existing rows never change."""
    return insert_ignore(songs, songs_first(tracks), ["song_id"],
                         ["title", "artist_id", "year", "duration"])
