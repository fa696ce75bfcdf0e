"""Query-shaped tables from the event export, one per access path.

Each table is unique on its key (a later row with the same key replaces the kept one by a
fixed rule, so loading the same rows twice changes nothing) and is written laid out by its
lookup key: hashed into bucket directories and sorted inside each file.

* ``song_play_history``     key (session_id, item_in_session): what played at a position.
* ``song_playlist_session`` key (session_id, user_id), clustered by item_in_session: a
  user's playlist in one session.
* ``songplay_username``     key (user_id, song, first_name), laid out by song: who listened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.conform import double_text, integer_text

EXTRACT_COLUMNS = ["artist", "first_name", "gender", "item_in_session", "last_name", "length",
                   "level", "location", "session_id", "song", "user_id"]


def play_extract(export: DataFrame) -> DataFrame:
    """Export rows with a non-empty artist, as the 11 typed extract columns."""
    plays = export.filter(F.col("artist").isNotNull() & (F.col("artist") != F.lit("")))
    return plays.select(
        "artist",
        F.col("firstName").alias("first_name"),
        "gender",
        integer_text("itemInSession").alias("item_in_session"),
        F.col("lastName").alias("last_name"),
        double_text("length").alias("length"),
        "level",
        "location",
        integer_text("sessionId").alias("session_id"),
        "song",
        integer_text("userId").alias("user_id"),
    )


def extract_as_text(extract: DataFrame) -> DataFrame:
    """Every extract column as text; numbers in plain decimal form."""
    return extract.select(*[F.col(c).cast("string").alias(c) for c in EXTRACT_COLUMNS])


def _keep_greatest(df: DataFrame, key: list[str], values: list[str]) -> DataFrame:
    """One row per key with the values of the greatest (values...) tuple, NULL lowest."""
    kept = df.dropna(how="any", subset=key).groupBy(*key).agg(
        F.max(F.struct(*values)).alias("_v"))
    return kept.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])


def song_play_history(extract: DataFrame) -> DataFrame:
    return _keep_greatest(extract, ["session_id", "item_in_session"],
                          ["artist", "song", "length"])


def song_playlist_session(extract: DataFrame) -> DataFrame:
    return _keep_greatest(extract, ["session_id", "user_id", "item_in_session"],
                          ["artist", "song", "first_name", "last_name"])


def songplay_username(extract: DataFrame) -> DataFrame:
    """Unique on (user_id, song, first_name); a NULL first name is a key value of its own."""
    rows = extract.filter(F.col("user_id").isNotNull() & F.col("song").isNotNull())
    return rows.groupBy("user_id", "song", "first_name").agg(
        F.max("last_name").alias("last_name"))


def session_song_counts(playlist: DataFrame) -> DataFrame:
    """Per (session_id, user_id): plays, distinct songs, first and last item."""
    return playlist.groupBy("session_id", "user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("song").alias("distinct_songs"),
        F.min("item_in_session").alias("first_item"),
        F.max("item_in_session").alias("last_item"),
    )
