"""A clean event table from arriving log files: each event once, from its least source file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import time as tf
from starloom.functions.conform import type_activity
from starloom.operators.merge import pick_per_key
from starloom.schemas import struct_of
from starloom.streaming.source import (
    EVENT_DATE, EVENT_KEY, append_by_date, batch_dates, dealt_by_event, read_or_empty,
    run_available, stored_dates,
)

EVENTS_STATE = struct_of(
    "session_id bigint, item_in_session bigint, ts bigint, user_id bigint, page string, "
    "level string, song string, artist string, length double, source_file string, "
    "event_date date")


class EventDedup:
    """Keeps each event once, from the least source file among its copies.

    Writes are append-only: a batch appends events not seen before, and copies from a file
    that sorts before the stored one; reading keeps the least source file per event.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.path = f"{target}/events"

    def fold(self, batch: DataFrame, epoch_id: int) -> None:
        # The batch's candidates feed two jobs; keep them for the length of the batch.
        typed = type_activity(batch).withColumn(EVENT_DATE, tf.utc_date("ts")).select(
            *[f.name for f in EVENTS_STATE.fields])
        candidates = pick_per_key(dealt_by_event(typed), EVENT_KEY, ["source_file"], "first").persist()
        try:
            self._fold(candidates)
        finally:
            candidates.unpersist()

    def _fold(self, candidates: DataFrame) -> None:
        stored = stored_dates(self.spark, self.path, EVENTS_STATE, batch_dates(candidates)) \
            .groupBy(*EVENT_KEY).agg(F.min("source_file").alias("_stored"))
        joined = candidates.join(stored, EVENT_KEY, "left")
        new = joined.filter(F.col("_stored").isNull()
                            | (F.col("source_file") < F.col("_stored"))).drop("_stored")
        append_by_date(new, self.path)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_available(stream, self.fold, checkpoint)

    def events(self) -> DataFrame:
        stored = read_or_empty(self.spark, self.path, EVENTS_STATE)
        return pick_per_key(stored, EVENT_KEY, ["source_file"], "first").drop(EVENT_DATE)


# The same table computed in one batch over the whole activity table.

EVENT_DEDUP_BATCH_SQL = """
SELECT sessionId AS session_id, itemInSession AS item_in_session, ts,
       CASE WHEN userId = '' THEN NULL ELSE TRY_CAST(userId AS BIGINT) END AS user_id,
       page, level, song, artist, length, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts
                                   ORDER BY source_file) AS _r FROM activity_log)
WHERE _r = 1
"""
