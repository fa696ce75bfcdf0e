"""Listening visits from arriving log files, formed by inactivity alone.

A visit is a run of one user's events with no pause longer than a gap. Each micro-batch forms visits
of the events that it brings and adds them as pieces; pieces that touch or overlap are then joined.
Joining gives the same visits in any order, so events may be late by any time: they extend a visit or
join two without the older events being read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import time as tf
from starloom.functions.conform import digits_to_bigint
from starloom.schemas import struct_of
from starloom.sinks.versioned import current_version, read_current, release_version, write_next
from starloom.streaming.source import EVENT_DATE, EVENT_KEY, batch_dates, read_or_empty, run_available

GAP_MS = 30 * 60_000
VISIT = struct_of("user_id bigint, started_at bigint, ended_at bigint, events bigint, plays bigint")
_PIECES = struct_of("user_id bigint, started_at bigint, ended_at bigint, events bigint, plays bigint, batch bigint")
_SEEN = struct_of("session_id bigint, item_in_session bigint, ts bigint, batch bigint, event_date date")


def _join_within(pieces: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    by_start = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = reached.isNull() | (F.col("started_at") > reached + F.lit(gap_ms))
    return (pieces.withColumn("_begins", begins.cast("int"))
            .withColumn("_visit", F.sum("_begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_visit").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                          F.sum("events").alias("events"), F.sum("plays").alias("plays")))


def join_visits(pieces: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Join all pieces of a user that lie at most ``gap_ms`` apart; counts are added up.

    Pieces are joined within each day first. What is left of a user's day is at most one piece per
    gap, so a user with most of the log is no burden when days are joined."""
    days = pieces.withColumn("_day", tf.utc_date("started_at"))
    return _join_within(_join_within(days, ["user_id", "_day"], gap_ms), ["user_id"], gap_ms).select(*VISIT.names)


class Visits:
    """Keeps the table of visits current while log files arrive.

    Everything a micro-batch writes goes to folders of its own number. One that is repeated after a
    failure replaces what it had written, so events are neither lost nor counted twice."""

    def __init__(self, spark: SparkSession, target: str, gap_ms: int = GAP_MS):
        self.spark, self.target, self.gap_ms = spark, target, gap_ms

    def fold(self, batch: DataFrame, epoch_id: int) -> None:
        """Add the events of a micro-batch that no earlier one has brought."""
        events = batch.filter(F.col("userId") != F.lit("")).select(
            F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"), "ts",
            digits_to_bigint("userId").alias("user_id"), (F.col("page") == F.lit("NextSong")).cast("long").alias("plays"),
            tf.utc_date("ts").alias(EVENT_DATE)).dropDuplicates(EVENT_KEY).persist()
        try:
            seen = read_or_empty(self.spark, f"{self.target}/seen", _SEEN).filter(
                F.col(EVENT_DATE).isin(batch_dates(events)) & (F.col("batch") != epoch_id))
            new = events.join(seen, [*EVENT_KEY, EVENT_DATE], "left_anti")
            pieces = new.select("user_id", F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"),
                                F.lit(1).cast("long").alias("events"), "plays")
            join_visits(pieces, self.gap_ms).write.mode("overwrite").parquet(f"{self.target}/pieces/batch={epoch_id}")
            new.select(*EVENT_KEY, EVENT_DATE).hint("rebalance", EVENT_DATE).write.mode("overwrite").partitionBy(
                EVENT_DATE).parquet(f"{self.target}/seen/batch={epoch_id}")
        finally:
            events.unpersist()

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Take all files that have arrived, then publish the visits in place of the earlier ones."""
        run_available(stream, self.fold, checkpoint)
        table = f"{self.target}/visits"
        before = current_version(self.spark, table)
        write_next(join_visits(read_or_empty(self.spark, f"{self.target}/pieces", _PIECES), self.gap_ms), table)
        if before is not None:
            release_version(self.spark, table, before)

    def visits(self) -> DataFrame:
        """One row per visit: user, first and last event, events and plays."""
        return read_current(self.spark, f"{self.target}/visits", VISIT)


# The same table computed in one batch over the whole activity table.

VISITS_BATCH_SQL = f"""
WITH e AS (SELECT DISTINCT sessionId, itemInSession, ts, CAST(userId AS BIGINT) AS user_id, page
           FROM activity_log WHERE userId <> ''),
     marked AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= {GAP_MS} THEN 0 ELSE 1 END
                          AS begins FROM e),
     numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts, begins DESC, sessionId, itemInSession
                                              ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM numbered GROUP BY user_id, visit
"""
