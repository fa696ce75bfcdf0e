"""Lookup jobs over the CSV event export: the typed export, the play extract, the three
query-shaped tables and the questions they answer.

Parameterised lookups take their key as arguments; when a key is not given they answer for
the least key present in the table, a deterministic sample question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.conform import type_export
from starloom.plans import lookups
from starloom.session import new_workspace
from starloom.sinks.files import write_csv_quoted, write_lookup_table
from starloom.sources import tables
from starloom.sources.files import read_lookup

NULL_MARKER = "\\N"   # written for NULL in the quoted extract CSV, where "" is an empty text
BUCKETS = 64


def export_typed(spark: SparkSession, root: str) -> DataFrame:
    """The all-text export parsed into typed columns; bad values become NULL, rows stay."""
    return type_export(tables.export(spark, root))


EXPORT_TYPED_SQL = """
SELECT artist, auth, firstName AS first_name, gender,
       TRY_CAST(NULLIF(itemInSession, '') AS BIGINT) AS item_in_session,
       lastName AS last_name, TRY_CAST(NULLIF(length, '') AS DOUBLE) AS length, level, location,
       method, page,
       CAST(round(TRY_CAST(NULLIF(registration, '') AS DECIMAL(38, 6))) AS BIGINT)
         AS registration,
       TRY_CAST(NULLIF(sessionId, '') AS BIGINT) AS session_id, song,
       TRY_CAST(NULLIF(status, '') AS INTEGER) AS status,
       CAST(round(TRY_CAST(NULLIF(ts, '') AS DECIMAL(38, 6))) AS BIGINT) AS ts,
       TRY_CAST(NULLIF(userId, '') AS BIGINT) AS user_id
FROM event_export
"""


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return lookups.play_extract(tables.export(spark, root))


_EXTRACT_SQL = """
SELECT artist, firstName AS first_name, gender,
       TRY_CAST(NULLIF(itemInSession, '') AS BIGINT) AS item_in_session, lastName AS last_name,
       TRY_CAST(NULLIF(length, '') AS DOUBLE) AS length, level, location,
       TRY_CAST(NULLIF(sessionId, '') AS BIGINT) AS session_id, song,
       TRY_CAST(NULLIF(userId, '') AS BIGINT) AS user_id
FROM event_export WHERE artist IS NOT NULL AND artist <> ''
"""


def write_extract_csv(extract: DataFrame, path: str) -> None:
    """The extract as CSV: header line, every field quoted, NULL written as ``\\N``."""
    write_csv_quoted(lookups.extract_as_text(extract).fillna(NULL_MARKER), path)


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """The extract CSV read back as text, header skipped, ``\\N`` read as NULL."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("nullValue", NULL_MARKER)
            .option("inferSchema", False).csv(path))


def build_lookup_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the extract CSV and the three lookup tables under ``out``; return the extract."""
    extract = _extract(spark, root)
    write_extract_csv(extract, f"{out}/extract_csv")
    write_lookup_table(lookups.song_play_history(extract), f"{out}/song_play_history",
                       ["session_id"], ["item_in_session"], BUCKETS)
    write_lookup_table(lookups.song_playlist_session(extract), f"{out}/song_playlist_session",
                       ["session_id", "user_id"], ["item_in_session"], BUCKETS)
    write_lookup_table(lookups.songplay_username(extract), f"{out}/songplay_username",
                       ["song"], ["user_id", "first_name"], BUCKETS)
    return extract


def lookup_tables_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the quoted extract CSV and the three lookup tables; return the extract."""
    return build_lookup_tables(spark, root, target or new_workspace(spark, "lookups"))


LOOKUP_TABLES_BUILD_SQL = _EXTRACT_SQL


def extract_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the extract as quoted CSV and read it back as text."""
    out = f"{new_workspace(spark, 'extract_csv')}/extract_csv"
    write_extract_csv(_extract(spark, root), out)
    return read_extract_csv(spark, out)


EXTRACT_CSV_ROUNDTRIP_SQL = f"""
SELECT artist, first_name, gender, CAST(item_in_session AS VARCHAR) AS item_in_session,
       last_name, CAST(length AS VARCHAR) AS length, level, location,
       CAST(session_id AS VARCHAR) AS session_id, song, CAST(user_id AS VARCHAR) AS user_id
FROM ({_EXTRACT_SQL})
"""


def _table(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    out = f"{new_workspace(spark, name)}/{name}"
    key = {"song_play_history": (["session_id"], ["item_in_session"]),
           "song_playlist_session": (["session_id", "user_id"], ["item_in_session"]),
           "songplay_username": (["song"], ["user_id", "first_name"])}[name]
    write_lookup_table(build(_extract(spark, root)), out, key[0], key[1], BUCKETS)
    return spark.read.parquet(out)


def song_play_history_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole session-position table, written laid out by session id."""
    return _table(spark, root, "song_play_history", lookups.song_play_history).select(
        "session_id", "item_in_session", "artist", "song", "length")


SONG_PLAY_HISTORY_TABLE_SQL = f"""
SELECT session_id, item_in_session, v.artist, v.song, v.length FROM (
  SELECT session_id, item_in_session,
         max({{'artist': artist, 'song': song, 'length': length}}) AS v
  FROM ({_EXTRACT_SQL}) WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
  GROUP BY session_id, item_in_session)
"""


def song_playlist_session_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole session-user playlist table, laid out by (session, user), sorted by item."""
    return _table(spark, root, "song_playlist_session", lookups.song_playlist_session).select(
        "session_id", "user_id", "item_in_session", "artist", "song", "first_name",
        "last_name")


_PLAYLIST_SQL = f"""
SELECT session_id, user_id, item_in_session, v.artist, v.song, v.first_name, v.last_name
FROM (SELECT session_id, user_id, item_in_session,
             max({{'artist': artist, 'song': song, 'first_name': first_name,
                  'last_name': last_name}}) AS v
      FROM ({_EXTRACT_SQL})
      WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND item_in_session IS NOT NULL
      GROUP BY session_id, user_id, item_in_session)
"""
SONG_PLAYLIST_SESSION_TABLE_SQL = _PLAYLIST_SQL


def songplay_username_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole song-listener table, laid out by song."""
    return _table(spark, root, "songplay_username", lookups.songplay_username).select(
        "user_id", "song", "first_name", "last_name")


_USERNAME_SQL = f"""
SELECT user_id, song, first_name, max(last_name) AS last_name
FROM ({_EXTRACT_SQL}) WHERE user_id IS NOT NULL AND song IS NOT NULL
GROUP BY user_id, song, first_name
"""
SONGPLAY_USERNAME_TABLE_SQL = _USERNAME_SQL


def _least(df: DataFrame, *cols: str, **given) -> tuple:
    """The least key present among rows that agree with the values ``given`` (one row through the
    Spark driver); the given values themselves where no row does."""
    for name, value in given.items():
        if value is not None:
            df = df.filter(F.col(name) == F.lit(value))
    row = df.select(*cols).orderBy(*cols).first()
    return tuple(row) if row is not None else tuple(given.get(c) for c in cols)


def play_at_position(spark: SparkSession, root: str, session: int | None = None,
                     item: int | None = None) -> DataFrame:
    """Artist, song and length heard at (session, item), read from the session-keyed table
    through its bucket layout; the least key of the table when none is given."""
    out = f"{new_workspace(spark, 'song_play_history')}/song_play_history"
    write_lookup_table(lookups.song_play_history(_extract(spark, root)), out,
                       ["session_id"], ["item_in_session"], BUCKETS)
    if session is None or item is None:
        session, item = _least(spark.read.parquet(out), "session_id", "item_in_session",
                               session_id=session, item_in_session=item)
    hit = read_lookup(spark, out, {"session_id": session}, BUCKETS)
    return hit.filter(F.col("item_in_session") == F.lit(item)).select("artist", "song", "length")


PLAY_AT_POSITION_SQL = f"""
WITH t AS ({SONG_PLAY_HISTORY_TABLE_SQL}),
k AS (SELECT session_id, item_in_session FROM t ORDER BY 1, 2 LIMIT 1)
SELECT t.artist, t.song, t.length FROM t JOIN k USING (session_id, item_in_session)
"""


def session_playlist(spark: SparkSession, root: str, user: int | None = None,
                     session: int | None = None) -> DataFrame:
    """The songs one user heard in one session, in play order with ``position`` 1, 2, ...;
    the least (session, user) key of the table when none is given."""
    out = f"{new_workspace(spark, 'song_playlist_session')}/song_playlist_session"
    write_lookup_table(lookups.song_playlist_session(_extract(spark, root)), out,
                       ["session_id", "user_id"], ["item_in_session"], BUCKETS)
    if user is None or session is None:
        session, user = _least(spark.read.parquet(out), "session_id", "user_id",
                               session_id=session, user_id=user)
    hit = read_lookup(spark, out, {"session_id": session, "user_id": user}, BUCKETS)
    # One session of one user: a small group, ordered in one task.
    w = Window.partitionBy("session_id", "user_id").orderBy("item_in_session")
    return hit.select(F.row_number().over(w).cast("int").alias("position"), "item_in_session",
                      "artist", "song", "first_name", "last_name")


SESSION_PLAYLIST_SQL = f"""
WITH t AS ({_PLAYLIST_SQL}),
k AS (SELECT session_id, user_id FROM t ORDER BY 1, 2 LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY item_in_session) AS INTEGER) AS position,
       item_in_session, artist, song, first_name, last_name
FROM t JOIN k USING (session_id, user_id)
"""


def song_listeners(spark: SparkSession, root: str, song: str | None = None) -> DataFrame:
    """Every user who listened to ``song`` (exact title), one row per (user, first name);
    the least title in the table when none is given."""
    out = f"{new_workspace(spark, 'songplay_username')}/songplay_username"
    write_lookup_table(lookups.songplay_username(_extract(spark, root)), out,
                       ["song"], ["user_id", "first_name"], BUCKETS)
    if song is None:
        (song,) = _least(spark.read.parquet(out), "song")
    hit = read_lookup(spark, out, {"song": song}, BUCKETS)
    return hit.select("user_id", "first_name", "last_name")


SONG_LISTENERS_SQL = f"""
WITH t AS ({_USERNAME_SQL})
SELECT user_id, first_name, last_name FROM t WHERE song = (SELECT min(song) FROM t)
"""


def session_song_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per session and user of the playlist table: plays, distinct songs, first/last item."""
    return lookups.session_song_counts(lookups.song_playlist_session(_extract(spark, root)))


SESSION_SONG_COUNTS_SQL = f"""
SELECT session_id, user_id, count(*) AS plays, count(DISTINCT song) AS distinct_songs,
       min(item_in_session) AS first_item, max(item_in_session) AS last_item
FROM ({_PLAYLIST_SQL}) GROUP BY session_id, user_id
"""
