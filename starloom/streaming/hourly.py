"""Plays per event hour and level from arriving log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import time as tf
from starloom.plans import music
from starloom.schemas import struct_of
from starloom.streaming.source import (
    EVENT_DATE, EVENT_KEY, HOUR_MS, append_by_date, batch_dates, read_or_empty, run_available,
    stored_dates,
)

SEEN_PLAYS = struct_of(
    "session_id bigint, item_in_session bigint, ts bigint, window_start timestamp_ntz, "
    "level string, event_date date")
HOURLY_COUNTS = struct_of(
    "window_start timestamp_ntz, level string, plays bigint, event_date date")


class HourlyPlays:
    """Plays per event hour and level, exact under late, replayed and reordered files.

    Each batch appends the play keys it has not seen, then recounts the days it touches from
    the seen keys and overwrites just those days of the counts table. Recounting instead of
    adding makes a replayed batch harmless, and a late row simply lands in its own day.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.seen = f"{target}/seen_plays"
        self.counts = f"{target}/hourly_plays"

    def fold(self, batch: DataFrame, epoch_id: int) -> None:
        # The batch's distinct plays feed three jobs; keep them for the length of the batch.
        plays = music.staged_plays(batch).select(
            *EVENT_KEY, tf.epoch_ms_to_timestamp(F.col("ts") - F.pmod("ts", F.lit(HOUR_MS)))
            .alias("window_start"), "level",
            F.to_date("start_time").alias(EVENT_DATE)).distinct().persist()
        try:
            self._fold(plays)
        finally:
            plays.unpersist()

    def _fold(self, plays: DataFrame) -> None:
        spark = self.spark
        days = batch_dates(plays)
        seen = stored_dates(spark, self.seen, SEEN_PLAYS, days)
        fresh = plays.join(seen.select(*EVENT_KEY, EVENT_DATE), [*EVENT_KEY, EVENT_DATE],
                           "left_anti")
        append_by_date(fresh, self.seen)
        recount = spark.read.schema(SEEN_PLAYS).parquet(self.seen) \
            .filter(F.col(EVENT_DATE).isin(days)) \
            .groupBy("window_start", "level", EVENT_DATE).agg(F.count(F.lit(1)).alias("plays"))
        (recount.select(*[f.name for f in HOURLY_COUNTS.fields]).hint("rebalance", EVENT_DATE)
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(EVENT_DATE)
         .parquet(self.counts))

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_available(stream, self.fold, checkpoint)

    def hourly(self) -> DataFrame:
        return read_or_empty(self.spark, self.counts, HOURLY_COUNTS).drop(EVENT_DATE)


# --- plays per hour with streaming state -------------------------------------------------

WINDOW_UPDATES = struct_of("window_start timestamp_ntz, level string, plays bigint, batch bigint")


class HourlyPlaysWindowed:
    """Plays per event hour and level kept in Spark's streaming state, for feeds that arrive
    roughly in order: a watermark of ``lateness`` on event time, copies dropped while they
    are within it, hourly tumbling windows counted in update mode.

    Each micro-batch appends the running counts it changed, tagged with the batch id; reading
    keeps the latest count per (hour, level). A replayed batch appends the same counts again,
    so the result does not change. Rows later than the watermark are not counted; use
    ``HourlyPlays`` when files may arrive in any order.
    """

    def __init__(self, spark: SparkSession, target: str, lateness: str = "3 days"):
        self.spark = spark
        self.path = f"{target}/hourly_updates"
        self.lateness = lateness

    def counts(self, stream: DataFrame) -> DataFrame:
        plays = stream.filter(F.col("page") == F.lit(music.PLAY_PAGE)).select(
            "sessionId", "itemInSession", "ts", "level",
            F.timestamp_seconds(F.floor(F.col("ts") / F.lit(1000))).alias("event_time"))
        windows = plays.withWatermark("event_time", self.lateness) \
            .dropDuplicatesWithinWatermark(list(music.RAW_PLAY_KEY)) \
            .groupBy(F.window("event_time", "1 hour"), "level").count()
        start_ms = (F.unix_micros(F.col("window.start")) / F.lit(1000)).cast("bigint")
        return windows.select(tf.epoch_ms_to_timestamp(start_ms).alias("window_start"),
                              "level", F.col("count").alias("plays"))

    def fold(self, batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("batch", F.lit(epoch_id).cast("bigint")) \
            .write.mode("append").parquet(self.path)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        query = (self.counts(stream).writeStream.outputMode("update")
                 .foreachBatch(self.fold).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def hourly(self) -> DataFrame:
        updates = read_or_empty(self.spark, self.path, WINDOW_UPDATES)
        return updates.groupBy("window_start", "level").agg(
            F.max_by("plays", "batch").alias("plays"))


# The same counts computed in one batch over the whole activity table.

_PLAYS = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts) AS _r
               FROM activity_log WHERE page = 'NextSong') WHERE _r = 1
"""

HOURLY_PLAYS_BATCH_SQL = f"""
SELECT date_trunc('hour', make_timestamp((ts // 1000) * 1000000)) AS window_start, level,
       count(*) AS plays
FROM ({_PLAYS}) GROUP BY ALL
"""
