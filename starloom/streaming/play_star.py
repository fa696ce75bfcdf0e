"""The play star folded from arriving log files: songplays, users and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import time as tf
from starloom.operators import match
from starloom.plans import music
from starloom.schemas import struct_of
from starloom.sinks.files import write_parquet
from starloom.sinks.versioned import current_version, read_current, release_version, write_next
from starloom.streaming.source import (
    EVENT_DATE, EVENT_KEY, append_by_date, batch_dates, dealt_by_event, read_or_empty, run_available,
    stored_dates,
)

PLAY_COLUMNS = [
    "session_id", "item_in_session", "ts", "start_time", "user_id", "first_name", "last_name", "gender", "level",
    "song", "artist", "length", "location", "user_agent",
]
SONGPLAYS_STATE = struct_of(
    "session_id bigint, item_in_session bigint, ts bigint, start_time timestamp_ntz, "
    "user_id bigint, level string, song_id string, artist_id string, location string, "
    "user_agent string, event_date date")
USER_PARTIALS = struct_of(
    "user_id bigint, first_name string, last_name string, gender string, level string, "
    "_first_ts bigint, _first_session_id bigint, _first_item_in_session bigint, "
    "_last_ts bigint, _last_session_id bigint, _last_item_in_session bigint")
TIME_STATE = struct_of(
    "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int, "
    "event_date date")


class PlayStarLoad:
    """Folds arriving log files into ``songplays``, ``users`` and ``time`` under ``target``.

    * songplays: one row per play (sessionId, itemInSession, ts), inserted once, with the
      least exactly matching song id of ``tracks``.
    * users: one row per user, published after each run. Each batch appends per-user first/last
      play summaries next to it; the run's end merges them into one summary per user (names from
      the first play, level from the latest), so a late file never reverts a level and a replayed
      batch changes nothing.
    * time: play seconds not yet present.
    """

    def __init__(self, spark: SparkSession, tracks: DataFrame, target: str):
        self.spark = spark
        self.catalogue = match.least_song_per_key(tracks)  # one row per match key
        self.target = target

    def fold(self, batch: DataFrame, epoch_id: int) -> None:
        # The deduplicated plays feed four jobs; keep them for the length of the batch.
        needed = music.staged_plays(batch).select(*PLAY_COLUMNS)
        plays = dealt_by_event(needed).distinct().withColumn(EVENT_DATE, F.to_date("start_time")).persist()
        try:
            self._fold(plays)
        finally:
            plays.unpersist()

    def _fold(self, plays: DataFrame) -> None:
        spark = self.spark
        dates = batch_dates(plays)
        existing = stored_dates(spark, f"{self.target}/songplays", SONGPLAYS_STATE, dates)
        fresh = plays.join(existing.select(*EVENT_KEY), EVENT_KEY, "left_anti")
        resolved = fresh.join(
            self.catalogue,
            (fresh["song"] == self.catalogue["_k_title"])
            & (fresh["artist"] == self.catalogue["_k_artist"])
            & (fresh["length"] == self.catalogue["_k_duration"]), "left")
        append_by_date(resolved.select(*[f.name for f in SONGPLAYS_STATE.fields]),
                f"{self.target}/songplays")

        # Per-user summaries of this batch; read back whole, so not partitioned by date.
        partial = music.merge_users(music.empty_user_state(spark), plays)
        partial.select(*[f.name for f in USER_PARTIALS.fields]).hint("rebalance") \
            .write.mode("append").parquet(self._batches())

        times = stored_dates(spark, f"{self.target}/time", TIME_STATE, dates)
        new_times = music.time_dim(plays, tf.SUNDAY1).withColumn(
            EVENT_DATE, F.to_date("start_time")).join(
            times.select("start_time", EVENT_DATE), ["start_time", EVENT_DATE], "left_anti")
        append_by_date(new_times, f"{self.target}/time")

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        self.catalogue.persist()  # reduced once for all micro-batches of the run
        try:
            run_available(stream, self.fold, checkpoint)
        finally:
            self.catalogue.unpersist()
        batches, summaries = self._batches(), f"{self.target}/user_summaries"
        merged = write_next(self._user_summaries(), summaries)
        # The new summaries hold all that the batches and the last version did.
        if merged > 1:
            release_version(self.spark, summaries, merged - 1)
        write_parquet(self.spark.createDataFrame([], USER_PARTIALS), batches)
        write_parquet(self.users(), f"{self.target}/users")

    def _batches(self) -> str:
        """Where batches put their user summaries until the next merged version replaces them."""
        merged = current_version(self.spark, f"{self.target}/user_summaries") or 0
        return f"{self.target}/user_batches/after={merged}"

    def _user_summaries(self) -> DataFrame:
        merged = read_current(self.spark, f"{self.target}/user_summaries", USER_PARTIALS)
        return _merge_partials(merged.unionByName(read_or_empty(self.spark, self._batches(), USER_PARTIALS)))

    def songplays(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.target}/songplays", SONGPLAYS_STATE) \
            .drop(EVENT_DATE)

    def users(self) -> DataFrame:
        return self._user_summaries().select(*music.USER_COLUMNS)

    def time(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.target}/time", TIME_STATE).drop(EVENT_DATE)


def _merge_partials(partials: DataFrame) -> DataFrame:
    """Reduce user summaries to one per user."""
    first = [f"_first_{c}" for c in music.PLAY_ORDER]
    last = [f"_last_{c}" for c in music.PLAY_ORDER]
    agg = partials.groupBy("user_id").agg(
        F.min(F.struct(*first, "first_name", "last_name", "gender")).alias("_f"),
        F.max(F.struct(*last, "level")).alias("_l"))
    return agg.select("user_id", "_f.first_name", "_f.last_name", "_f.gender", "_l.level",
                      *[f"_f.{c}" for c in first], *[f"_l.{c}" for c in last])


# The same songplays computed in one batch over the whole activity table.

_PLAYS = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts) AS _r
               FROM activity_log WHERE page = 'NextSong') WHERE _r = 1
"""

SONGPLAYS_BATCH_SQL = f"""
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, p.ts,
       make_timestamp((p.ts // 1000) * 1000000) AS start_time,
       CASE WHEN p.userId = '' THEN NULL ELSE TRY_CAST(p.userId AS BIGINT) END AS user_id,
       p.level, m.song_id, m.artist_id, p.location, p.userAgent AS user_agent
FROM ({_PLAYS}) p
LEFT JOIN (SELECT title, artist_name, duration, min(song_id) AS song_id,
                  arg_min(artist_id, song_id) AS artist_id
           FROM track_files GROUP BY ALL) m
  ON m.title = p.song AND m.artist_name = p.artist AND m.duration = p.length
"""
