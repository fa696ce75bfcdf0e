"""Music jobs: typed staging, dimensions, the four star builds and their checks.

Every function takes ``(spark, source_dir)``, reads the raw tables from ``source_dir`` and
returns a DataFrame. Jobs that write tables put them in a fresh folder under the session's
shared checkpoint folder unless a ``target`` is given. The ``*_SQL`` constants state the same
results in plain SQL over the raw tables; the test suite compares both.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import time as tf
from starloom.functions.ids import play_hash_id
from starloom.functions.conform import activity_violation, type_activity, type_catalogue
from starloom.operators import match
from starloom.operators.merge import insert_ignore, upsert_columns
from starloom.operators.quality import (
    constraint_report, duplicate_keys, non_empty_report, require_rows,
)
from starloom.plans import music
from starloom.plans.erasure import erase_users
from starloom.session import new_workspace
from starloom.sinks.catalog import reset_tables
from starloom.sinks.files import write_parquet, write_partitioned, write_small_partitions
from starloom.sinks.versioned import read_current, write_next
from starloom.sources import files as srcfiles
from starloom.sources import tables


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.activity(spark, root), tables.tracks(spark, root)


# --- staging ------------------------------------------------------------------------------

def activity_typed(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed activity rows that pass the staging rules; failing rows, with their raw values
    and a reason, are written to a quarantine table (``quarantine`` or a fresh folder)."""
    raw = tables.activity(spark, root)
    checked = raw.withColumn("_reason", activity_violation(raw))
    bad = checked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    write_parquet(bad, quarantine or f"{new_workspace(spark, 'activity_quarantine')}/rows")
    return type_activity(checked.filter(F.col("_reason").isNull()))


ACTIVITY_TYPED_SQL = """
SELECT artist, auth, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, length, level, location, method, page,
       CAST(trunc(registration) AS BIGINT) AS registration, sessionId AS session_id, song,
       CAST(status AS INTEGER) AS status, ts, userAgent AS user_agent,
       CASE WHEN userId = '' THEN NULL ELSE TRY_CAST(userId AS BIGINT) END AS user_id,
       source_file
FROM activity_log
WHERE ts IS NOT NULL AND sessionId IS NOT NULL AND itemInSession IS NOT NULL
  AND page IS NOT NULL AND auth IS NOT NULL
  AND NOT COALESCE(userId <> '' AND NOT regexp_full_match(userId, '[0-9]+'), FALSE)
  AND NOT COALESCE(page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL),
                   FALSE)
"""


def catalogue_typed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The track catalogue with its declared schema, written once as Parquet and read back;
    later jobs read this table instead of the raw files."""
    out = target or f"{new_workspace(spark, 'catalogue')}/staging_songs"
    write_parquet(type_catalogue(tables.tracks(spark, root)), out)
    return spark.read.schema(schemas.STAGING_SONGS).parquet(out).select(
        "song_id", "num_songs", "artist_id", "artist_latitude", "artist_longitude",
        "artist_location", "artist_name", "title", "duration", "year")


CATALOGUE_TYPED_SQL = """
SELECT song_id, CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_latitude,
       artist_longitude, artist_location, artist_name, title, duration,
       CAST(year AS INTEGER) AS year
FROM track_files
"""


def log_day_slice(spark: SparkSession, root: str, run_date: _dt.date = _dt.date(2024, 11, 15),
                  target: str | None = None) -> DataFrame:
    """Stage one arrival day: the rows of the file whose path renders from ``run_date``.

    The staging table is replaced by the slice; the filter on ``source_file`` is pushed to
    the Parquet scan."""
    path = srcfiles.render_slice_path(srcfiles.DAILY_LOG_TEMPLATE, run_date)
    raw = tables.activity(spark, root).filter(F.col("source_file") == F.lit(path))
    out = target or f"{new_workspace(spark, 'log_day_slice')}/staging_events"
    write_parquet(type_activity(raw), out)
    return spark.read.parquet(out)


LOG_DAY_SLICE_SQL = """
SELECT artist, auth, firstName AS first_name, gender, itemInSession AS item_in_session,
       lastName AS last_name, length, level, location, method, page,
       CAST(trunc(registration) AS BIGINT) AS registration, sessionId AS session_id, song,
       CAST(status AS INTEGER) AS status, ts, userAgent AS user_agent,
       CASE WHEN userId = '' THEN NULL ELSE TRY_CAST(userId AS BIGINT) END AS user_id,
       source_file
FROM activity_log
WHERE source_file = 'log_data/2024/11/2024-11-15-events.json'
"""


# --- dimensions -------------------------------------------------------------------------

def songs_distinct(spark: SparkSession, root: str) -> DataFrame:
    return music.songs_distinct(tables.tracks(spark, root))


SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM track_files
"""


def songs_first(spark: SparkSession, root: str) -> DataFrame:
    return music.songs_first(tables.tracks(spark, root))


SONGS_FIRST_SQL = """
SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY title NULLS FIRST,
         artist_id NULLS FIRST, year NULLS FIRST, duration NULLS FIRST) AS rn
  FROM track_files) WHERE rn = 1
"""


def artists_distinct(spark: SparkSession, root: str) -> DataFrame:
    return music.artists_distinct(tables.tracks(spark, root))


ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM track_files
"""


def artists_first(spark: SparkSession, root: str) -> DataFrame:
    return music.artists_first(tables.tracks(spark, root))


ARTISTS_FIRST_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY artist_name NULLS FIRST,
         artist_location NULLS FIRST, artist_latitude NULLS FIRST,
         artist_longitude NULLS FIRST) AS rn
  FROM track_files) WHERE rn = 1
"""


def song_with_artist(spark: SparkSession, root: str) -> DataFrame:
    return music.song_with_artist(tables.tracks(spark, root))


SONG_WITH_ARTIST_SQL = f"""
SELECT s.song_id, s.title, s.artist_id, a.name, s.duration, s.year
FROM ({SONGS_FIRST_SQL}) s JOIN ({ARTISTS_FIRST_SQL}) a ON s.artist_id = a.artist_id
"""


def users_distinct(spark: SparkSession, root: str) -> DataFrame:
    return music.users_distinct(music.staged_plays(tables.activity(spark, root)))


PLAYS_TYPED_SQL = """
SELECT *, CASE WHEN userId = '' THEN NULL ELSE TRY_CAST(userId AS BIGINT) END AS user_id,
       make_timestamp((ts // 1000) * 1000000) AS start_time
FROM activity_log WHERE page = 'NextSong'
"""

USERS_DISTINCT_SQL = f"""
SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM ({PLAYS_TYPED_SQL})
"""


def users_current(spark: SparkSession, root: str) -> DataFrame:
    return music.users_current(music.staged_plays(tables.activity(spark, root)))


USERS_CURRENT_SQL = f"""
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY ts, sessionId, itemInSession) AS rn FROM ({PLAYS_TYPED_SQL})
        WHERE user_id IS NOT NULL) WHERE rn = 1) f
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn FROM ({PLAYS_TYPED_SQL})
        WHERE user_id IS NOT NULL) WHERE rn = 1) l
ON f.user_id = l.user_id
"""


def time_dim(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct play second, weekday numbered Sunday = 1."""
    return music.time_dim(music.staged_plays(tables.activity(spark, root)), tf.SUNDAY1)


TIME_DIM_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) + 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT start_time FROM ({PLAYS_TYPED_SQL}))
"""


def weekday_numbering(spark: SparkSession, root: str) -> DataFrame:
    """Each play date with its weekday as Monday=0, Sunday=1 and Sunday=0, and its plays."""
    plays = music.raw_plays(tables.activity(spark, root))
    dated = plays.select(tf.utc_date("ts").alias("play_date"))
    return dated.groupBy("play_date").agg(F.count(F.lit(1)).alias("play_count")).select(
        "play_date",
        tf.weekday("play_date", tf.MONDAY0).alias("monday0"),
        tf.weekday("play_date", tf.SUNDAY1).alias("sunday1"),
        tf.weekday("play_date", tf.SUNDAY0).alias("sunday0"),
        "play_count")


WEEKDAY_NUMBERING_SQL = f"""
SELECT play_date, CAST(isodow(play_date) - 1 AS INTEGER) AS monday0,
       CAST(dayofweek(play_date) + 1 AS INTEGER) AS sunday1,
       CAST(dayofweek(play_date) AS INTEGER) AS sunday0, count(*) AS play_count
FROM (SELECT CAST(start_time AS DATE) AS play_date FROM ({PLAYS_TYPED_SQL}))
GROUP BY play_date
"""


def play_local_time(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Each play's time as second-precision wall-clock text in zone ``tz``."""
    plays = music.raw_plays(tables.activity(spark, root))
    return plays.select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "ts", tf.local_time_text("ts", tz).alias("local_time"))


PLAY_LOCAL_TIME_SQL = f"""
SELECT sessionId AS session_id, itemInSession AS item_in_session, ts,
       strftime(start_time, '%Y-%m-%d %H:%M:%S') AS local_time
FROM ({PLAYS_TYPED_SQL})
"""


# --- facts and star builds ----------------------------------------------------------------

def lake_star_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the star as partitioned Parquet, replacing earlier output; return the fact.

    songs are partitioned by (year, artist_id), time and songplays by (year, month)."""
    activity, tracks = _inputs(spark, root)
    out = target or new_workspace(spark, "lake_star")
    write_small_partitions(music.songs_distinct(tracks), f"{out}/songs", ["year", "artist_id"])
    write_parquet(music.artists_distinct(tracks), f"{out}/artists")
    plays = music.staged_plays(activity)
    write_parquet(music.users_distinct(plays), f"{out}/users")
    write_partitioned(music.time_dim(plays, tf.SUNDAY1), f"{out}/time", ["year", "month"])
    write_partitioned(music.lake_fact(activity, tracks), f"{out}/songplays", ["year", "month"],
                      unique_id="songplay_id")
    return spark.read.parquet(f"{out}/songplays")


def _fact_sql(join: str, on: str, extra: str = "") -> str:
    return f"""
SELECT p.start_time, p.user_id, p.level, t.song_id, t.artist_id, p.sessionId AS session_id,
       p.location, p.userAgent AS user_agent{extra}
FROM ({PLAYS_TYPED_SQL}) p {join} track_files t ON {on}
"""


_EXACT_ON = "t.title = p.song AND t.artist_name = p.artist AND t.duration = p.length"

LAKE_STAR_BUILD_SQL = _fact_sql(
    "LEFT JOIN", _EXACT_ON,
    ", CAST(year(p.start_time) AS INTEGER) AS year, CAST(month(p.start_time) AS INTEGER) AS month")


def user_erasure(spark: SparkSession, root: str, users: Sequence[int] = (77,),
                 target: str | None = None) -> DataFrame:
    """Erase chosen users from the stored lake star, as their owners may ask, and return the plays that
    remain. Without the folder of a built star in ``target``, the star is built first."""
    star = target
    if star is None:
        star = new_workspace(spark, "lake_star")
        lake_star_build(spark, root, star)
    erase_users(spark, star, users)
    return spark.read.parquet(f"{star}/songplays")


USER_ERASURE_SQL = f"SELECT * FROM ({LAKE_STAR_BUILD_SQL}) WHERE user_id IS DISTINCT FROM 77"


def warehouse_star_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Recreate staging and star tables, then fill the fact with catalogue-matched plays."""
    activity, tracks = _inputs(spark, root)
    out = target or new_workspace(spark, "warehouse_star")
    reset_tables(spark, out, schemas.MUSIC_TABLES)
    write_parquet(music.staged_events(activity), f"{out}/staging_events")
    write_parquet(music.staged_songs(tracks), f"{out}/staging_songs")
    events = spark.read.parquet(f"{out}/staging_events")
    songs = spark.read.parquet(f"{out}/staging_songs")
    write_parquet(music.warehouse_fact(events, songs), f"{out}/songplays")
    plays = events.filter(F.col("page") == F.lit(music.PLAY_PAGE))
    write_parquet(music.users_distinct(plays), f"{out}/users")
    write_parquet(music.songs_distinct(songs), f"{out}/songs")
    write_parquet(music.artists_distinct(songs), f"{out}/artists")
    fact = spark.read.parquet(f"{out}/songplays")
    write_parquet(music.time_dim(fact, tf.SUNDAY0), f"{out}/time")
    return fact


WAREHOUSE_STAR_BUILD_SQL = _fact_sql("JOIN", _EXACT_ON)


def row_star_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Keyed-upsert load: reset the five tables, load one-per-id songs and artists, upsert
    users (first names, latest level), insert new time rows, then number plays 1, 2, 3, ...
    in play order."""
    activity, tracks = _inputs(spark, root)
    out = target or new_workspace(spark, "row_star")
    reset_tables(spark, out, schemas.ROW_TABLES)
    write_parquet(music.songs_first(tracks), f"{out}/songs")
    write_parquet(music.artists_first(tracks), f"{out}/artists")
    plays = music.staged_plays(activity)
    # A job cannot overwrite the table it reads: merged rows are written next to it, then published.
    # Users are upserted: known ids keep their names and take the level of their latest play.
    users = upsert_columns(spark.read.parquet(f"{out}/users"), music.users_current(plays),
                           ["user_id"], ["level"])
    write_next(users, f"{out}/users_merged")
    write_parquet(read_current(spark, f"{out}/users_merged"), f"{out}/users")
    times = insert_ignore(spark.read.parquet(f"{out}/time"),
                          music.time_dim_from_ms(plays, tf.MONDAY0), ["start_time"])
    write_next(times, f"{out}/time_merged")
    write_parquet(read_current(spark, f"{out}/time_merged"), f"{out}/time")
    catalogue = spark.read.parquet(f"{out}/songs").join(
        spark.read.parquet(f"{out}/artists"), "artist_id").select(
            "song_id", "title", "artist_id", F.col("name").alias("artist_name"), "duration")
    write_parquet(music.row_fact(plays, catalogue), f"{out}/songplays")
    return spark.read.parquet(f"{out}/songplays")


_ROW_CATALOGUE_SQL = f"""
SELECT s.song_id, s.title, s.artist_id, a.name, s.duration
FROM ({SONGS_FIRST_SQL}) s JOIN ({ARTISTS_FIRST_SQL}) a ON s.artist_id = a.artist_id
"""

ROW_STAR_BUILD_SQL = f"""
SELECT row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession) AS songplay_id,
       p.ts AS start_time, p.user_id, p.level, m.song_id, m.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM ({PLAYS_TYPED_SQL}) p
LEFT JOIN (SELECT title, name, duration, min(song_id) AS song_id,
                  arg_min(artist_id, song_id) AS artist_id
           FROM ({_ROW_CATALOGUE_SQL}) GROUP BY title, name, duration) m
  ON m.title = p.song AND m.name = p.artist AND m.duration = p.length
"""


def first_plays_by_song(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The first ``k`` rows of the row-wise fact by song id (NULLs last), then play id.

    Takes the first ``k`` plays by song and play order, then counts the plays before each of them
    for its id, so no other play is numbered or stored. ``k`` is the length of a short report."""
    activity, tracks = _inputs(spark, root)
    catalogue = music.songs_first(tracks).join(music.artists_first(tracks), "artist_id").select(
        "song_id", "title", "artist_id", F.col("name").alias("artist_name"), "duration")
    plays = music.staged_plays(activity)
    top = music.resolved_plays(plays, catalogue).orderBy(
        F.col("song_id").asc_nulls_last(), *music.PLAY_ORDER).limit(k).collect()
    keys = [tuple(r[c] for c in music.PLAY_ORDER) for r in top]
    place = F.struct(*music.PLAY_ORDER)
    before = plays.agg(F.count(F.lit(1)), *[
        F.count_if(place < F.struct(*[F.lit(v).cast("bigint").alias(c) for c, v in zip(music.PLAY_ORDER, key)]))
        for key in keys]).first()[1:]
    rows = [(i + 1, before[i] + keys[:i].count(key) + 1, *[top[i][c] for c in music.ROW_FACT_COLUMNS])
            for i, key in enumerate(keys)]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ROW_SONGPLAYS.fields)
    return spark.createDataFrame(rows, f"position int, {fields}")


FIRST_PLAYS_BY_SONG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY song_id NULLS LAST, songplay_id) AS INTEGER) AS position,
       songplay_id, start_time, user_id, level, song_id, artist_id, session_id, location,
       user_agent
FROM ({ROW_STAR_BUILD_SQL}) ORDER BY song_id NULLS LAST, songplay_id LIMIT 3
"""


def hourly_star_load(spark: SparkSession, root: str, prefix: str = "log_data/",
                     target: str | None = None) -> DataFrame:
    """Scheduled run over the log slice whose source file starts with ``prefix``.

    Empties and reloads staging, loads the MD5-keyed fact matched on whole seconds, then the
    distinct-row dimensions, and fails naming the first empty star table. Every table is
    replaced, so a rerun with the same prefix leaves the same tables.
    """
    activity, tracks = _inputs(spark, root)
    out = target or new_workspace(spark, "hourly_star")
    tables_out = build_hourly_star(spark, activity, tracks, prefix, out)
    require_rows(tables_out)
    return tables_out["songplays"]


def build_hourly_star(spark: SparkSession, activity: DataFrame, tracks: DataFrame,
                      prefix: str | None, out: str) -> dict[str, DataFrame]:
    """Write staging and the five star tables of the scheduled load; return them by name. Without a
    ``prefix`` of the arrival files, all rows are loaded."""
    sliced = activity if prefix is None else activity.filter(F.col("source_file").startswith(prefix))
    write_parquet(music.staged_events(sliced), f"{out}/staging_events")
    write_parquet(music.staged_songs(tracks), f"{out}/staging_songs")
    events = spark.read.parquet(f"{out}/staging_events")
    songs = spark.read.parquet(f"{out}/staging_songs")
    plays = events.filter(F.col("page") == F.lit(music.PLAY_PAGE)).withColumn(
        "start_time", tf.epoch_ms_to_timestamp("ts"))
    write_parquet(music.hashed_fact(plays, songs), f"{out}/songplays")
    write_parquet(music.users_distinct(plays), f"{out}/users")
    write_parquet(music.songs_distinct(songs), f"{out}/songs")
    write_parquet(music.artists_distinct(songs), f"{out}/artists")
    fact = spark.read.parquet(f"{out}/songplays")
    write_parquet(music.time_dim(fact, tf.SUNDAY0), f"{out}/time")
    return {name: spark.read.parquet(f"{out}/{name}")
            for name in ("songplays", "users", "songs", "artists", "time")}


_HASH_ID_SQL = ("md5(CAST(p.sessionId AS VARCHAR) || "
                "strftime(p.start_time, '%Y-%m-%d %H:%M:%S'))")
_FLOOR_ON = ("t.title = p.song AND t.artist_name = p.artist "
             "AND floor(t.duration) = floor(p.length)")

HOURLY_STAR_LOAD_SQL = f"""
SELECT {_HASH_ID_SQL} AS songplay_id, p.start_time, p.user_id, p.level, t.song_id,
       t.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM ({PLAYS_TYPED_SQL}) p LEFT JOIN track_files t ON {_FLOOR_ON}
"""


def songplays_rounded_match(spark: SparkSession, root: str) -> DataFrame:
    """Plays matched on whole seconds after rounding both durations half away from zero."""
    activity, tracks = _inputs(spark, root)
    matched = match.match_tracks(music.staged_plays(activity), tracks, "left", match.ROUNDED)
    return matched.select("start_time", "user_id", "level", "song_id", "artist_id",
                          "session_id", "item_in_session", "location", "user_agent")


SONGPLAYS_ROUNDED_MATCH_SQL = f"""
SELECT p.start_time, p.user_id, p.level, t.song_id, t.artist_id, p.sessionId AS session_id,
       p.itemInSession AS item_in_session, p.location, p.userAgent AS user_agent
FROM ({PLAYS_TYPED_SQL}) p LEFT JOIN track_files t
  ON t.title = p.song AND t.artist_name = p.artist AND round(t.duration) = round(p.length)
"""


def songplay_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """MD5 play ids of the scheduled load that occur in more than one fact row."""
    activity, tracks = _inputs(spark, root)
    plays = music.staged_plays(activity)
    fact = match.match_tracks(plays, tracks, "left", match.WHOLE_SECONDS).select(
        play_hash_id("session_id", "start_time").alias("songplay_id"), "song_id", "session_id", "item_in_session", "ts")
    # Copies are counted first. An id covers one session's second, so its sets stay small.
    play = ["session_id", "item_in_session", "ts"]
    counted = fact.groupBy("songplay_id", "song_id", *play).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy("songplay_id").agg(
        F.sum("_n").alias("copies"),
        F.size(F.collect_set(F.struct(*play))).cast("bigint").alias("distinct_plays"),
        F.size(F.collect_set("song_id")).cast("bigint").alias("distinct_songs"),
    ).filter("copies > 1")


SONGPLAY_ID_COLLISIONS_SQL = f"""
SELECT songplay_id, count(*) AS copies,
       count(DISTINCT (session_id, item_in_session, ts)) AS distinct_plays,
       count(DISTINCT song_id) AS distinct_songs
FROM (SELECT {_HASH_ID_SQL} AS songplay_id, t.song_id, p.sessionId AS session_id,
             p.itemInSession AS item_in_session, p.ts
      FROM ({PLAYS_TYPED_SQL}) p LEFT JOIN track_files t ON {_FLOOR_ON})
GROUP BY songplay_id HAVING count(*) > 1
"""


# --- checks -----------------------------------------------------------------------------

STAR_ORDER = ("songplays", "users", "songs", "artists", "time")


def star_non_empty_check(spark: SparkSession, root: str) -> DataFrame:
    """Build the scheduled star over all rows, report each table's rows and fail at the first
    empty table in the order songplays, users, songs, artists, time."""
    activity, tracks = _inputs(spark, root)
    out = new_workspace(spark, "checked_star")
    built = build_hourly_star(spark, activity, tracks, None, out)
    require_rows(built)
    return non_empty_report(built)


def star_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated in the distinct-row dimensions: users on two levels, song and artist ids
    whose files disagree, repeated play seconds."""
    activity, tracks = _inputs(spark, root)
    plays = music.staged_plays(activity)
    reports = [
        duplicate_keys(music.users_distinct(plays), ["user_id"],
                       F.col("user_id").cast("string"), "users"),
        duplicate_keys(music.songs_distinct(tracks), ["song_id"], F.col("song_id"), "songs"),
        duplicate_keys(music.artists_distinct(tracks), ["artist_id"], F.col("artist_id"),
                       "artists"),
        duplicate_keys(music.time_dim(plays, tf.SUNDAY0), ["start_time"],
                       F.date_format("start_time", "yyyy-MM-dd HH:mm:ss"), "time"),
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


STAR_KEY_UNIQUENESS_SQL = f"""
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS copies
FROM ({USERS_DISTINCT_SQL}) GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*) FROM ({SONGS_DISTINCT_SQL}) GROUP BY song_id
HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*) FROM ({ARTISTS_DISTINCT_SQL}) GROUP BY artist_id
HAVING count(*) > 1
"""


_INT4 = (-2**31, 2**31 - 1)


def staging_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the warehouse staging rules per table, column and rule: text over 256
    UTF-8 bytes and integers outside the 32-bit range. Zero counts are reported too."""
    activity, tracks = _inputs(spark, root)
    events = constraint_report(
        activity, "staging_events",
        max_bytes={c: 256 for c in ("artist", "auth", "firstName", "gender", "lastName",
                                    "level", "location", "method", "page", "song",
                                    "userAgent")},
        int_range={c: _INT4 for c in ("itemInSession", "sessionId", "status", "userId")},
        numeric_text=("userId",))
    songs = constraint_report(
        tracks, "staging_songs",
        max_bytes={c: 256 for c in ("artist_id", "artist_name", "artist_location", "song_id",
                                    "title")},
        int_range={c: _INT4 for c in ("num_songs", "year")})
    return events.unionByName(songs)


def _constraint_sql(table: str, source: str, text_cols, int_cols) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'max_bytes_256' AS rule, "
             f"count(*) FILTER (WHERE strlen({c}) > 256) AS violations, "
             f"count(*) AS rows FROM {source}" for c in text_cols]
    for c in int_cols:
        v = f"TRY_CAST(NULLIF(CAST({c} AS VARCHAR), '') AS HUGEINT)"
        parts.append(
            f"SELECT '{table}', '{c}', 'int4_range', count(*) FILTER (WHERE {v} < -2147483648 "
            f"OR {v} > 2147483647), count(*) FROM {source}")
    return "\nUNION ALL\n".join(parts)


STAGING_CONSTRAINT_REPORT_SQL = (
    _constraint_sql("staging_events", "activity_log",
                    ["artist", "auth", "firstName", "gender", "lastName", "level", "location",
                     "method", "page", "song", "userAgent"],
                    ["itemInSession", "sessionId", "status", "userId"])
    + "\nUNION ALL\n"
    + _constraint_sql("staging_songs", "track_files",
                      ["artist_id", "artist_name", "artist_location", "song_id", "title"],
                      ["num_songs", "year"]))


def star_append_rerun(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Append the users query result to an initially empty table ``runs`` times, as the
    scheduled loader does, and report each distinct row with how often it occurs."""
    if runs < 1:
        raise ValueError("runs must be at least 1")
    out = f"{new_workspace(spark, 'append_rerun')}/users"
    spark.createDataFrame([], schemas.USERS).write.mode("overwrite").parquet(out)
    users = music.users_distinct(music.staged_plays(tables.activity(spark, root)))
    for _ in range(runs):
        users.write.mode("append").parquet(out)
    table = spark.read.parquet(out)
    return table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))


STAR_APPEND_RERUN_SQL = f"""
SELECT user_id, first_name, last_name, gender, level, 2 AS copies FROM ({USERS_DISTINCT_SQL})
"""



STAR_NON_EMPTY_CHECK_SQL = f"""
SELECT table_name, rows, rows > 0 AS passed FROM (
  SELECT 1 AS i, 'songplays' AS table_name, count(*) AS rows FROM ({HOURLY_STAR_LOAD_SQL})
  UNION ALL SELECT 2, 'users', count(*) FROM ({USERS_DISTINCT_SQL})
  UNION ALL SELECT 3, 'songs', count(*) FROM ({SONGS_DISTINCT_SQL})
  UNION ALL SELECT 4, 'artists', count(*) FROM ({ARTISTS_DISTINCT_SQL})
  UNION ALL SELECT 5, 'time', count(DISTINCT start_time) FROM ({HOURLY_STAR_LOAD_SQL}))
ORDER BY i
"""


PROFILES = ("lake", "warehouse", "row", "scheduled")


def build_music_star(spark: SparkSession, root: str, target: str | None = None,
                     profile: str = "lake") -> DataFrame:
    """Build the music star with one of the four load profiles and return its fact:
    ``lake`` (partitioned Parquet, all matches), ``warehouse`` (staged, matched plays only),
    ``row`` (keyed upserts, serial ids) or ``scheduled`` (MD5 ids, whole-second matching,
    quality gate)."""
    builders = {"lake": lake_star_build, "warehouse": warehouse_star_build,
                "row": row_star_build, "scheduled": hourly_star_load}
    if profile not in builders:
        raise ValueError(f"unknown profile {profile!r}; use one of {PROFILES}")
    return builders[profile](spark, root, target=target)

