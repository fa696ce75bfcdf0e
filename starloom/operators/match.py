"""Matching plays to the track catalogue.

A play names its song by title, artist name and length; the catalogue has no such key, so
the match is a three-column equi-join. Profiles differ in how durations compare and in what
happens to misses and to plays that match several catalogue rows:

* ``match_tracks`` keeps every matching catalogue row (a play can fan out) and, with
  ``how="left"``, keeps unmatched plays once with NULL ids.
* ``resolve_least_song`` first reduces the catalogue to one row per match key (the least
  ``song_id``), so the join never adds rows.

Both are plain equi-joins; adaptive execution picks broadcast or sort-merge from runtime
sizes and splits skewed partitions of popular tracks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "exact"
WHOLE_SECONDS = "floor"
ROUNDED = "round"
DURATION_MODES = (EXACT, WHOLE_SECONDS, ROUNDED)


def _duration_key(c: Column, mode: str) -> Column:
    if mode == EXACT:
        return c
    if mode == WHOLE_SECONDS:
        return F.floor(c)
    if mode == ROUNDED:
        return F.round(c, 0)
    raise ValueError(f"unknown duration mode {mode!r}; use one of {DURATION_MODES}")


def catalogue_keys(
    tracks: DataFrame, mode: str = EXACT, title: str = "title", artist: str = "artist_name",
    duration: str = "duration",
) -> DataFrame:
    """Catalogue rows with the match key columns ``_k_title, _k_artist, _k_duration``."""
    return tracks.select(
        F.col(title).alias("_k_title"),
        F.col(artist).alias("_k_artist"),
        _duration_key(F.col(duration), mode).alias("_k_duration"),
        F.col("song_id"),
        F.col("artist_id"),
    )


def _play_condition(plays: DataFrame, keyed: DataFrame, mode: str, song: str, artist: str,
                    length: str) -> Column:
    return (
        (plays[song] == keyed["_k_title"])
        & (plays[artist] == keyed["_k_artist"])
        & (_duration_key(plays[length], mode) == keyed["_k_duration"])
    )


def match_tracks(
    plays: DataFrame, tracks: DataFrame, how: str = "left", mode: str = EXACT,
    song: str = "song", artist: str = "artist", length: str = "length",
) -> DataFrame:
    """Plays joined to every matching catalogue row, adding ``song_id`` and ``artist_id``.

    ``how`` is ``"left"`` (misses kept once with NULL ids) or ``"inner"`` (misses dropped).
    Text compares exactly: case, accents and spaces are significant.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    keyed = catalogue_keys(tracks, mode)
    joined = plays.join(keyed, _play_condition(plays, keyed, mode, song, artist, length), how)
    return joined.drop("_k_title", "_k_artist", "_k_duration")


def least_song_per_key(tracks: DataFrame, mode: str = EXACT, **names) -> DataFrame:
    """One row per match key: the least ``song_id`` and that row's ``artist_id``.

    A grouped aggregate with map-side partial aggregation, so a catalogue with many copies of
    one track never sends them all through the shuffle.
    """
    keyed = catalogue_keys(tracks, mode, **names)
    return keyed.groupBy("_k_title", "_k_artist", "_k_duration").agg(
        F.min("song_id").alias("song_id"),
        F.min_by("artist_id", "song_id").alias("artist_id"),
    )


def resolve_least_song(
    plays: DataFrame, tracks: DataFrame, how: str = "left", mode: str = EXACT,
    song: str = "song", artist: str = "artist", length: str = "length", **names,
) -> DataFrame:
    """Plays with the least matching ``song_id`` (and its ``artist_id``); never adds rows."""
    keyed = least_song_per_key(tracks, mode, **names)
    joined = plays.join(keyed, _play_condition(plays, keyed, mode, song, artist, length), how)
    return joined.drop("_k_title", "_k_artist", "_k_duration")
