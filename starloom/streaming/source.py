"""Restartable incremental loads over arriving activity log files.

Each job is a Structured Streaming query over a folder (or glob) of arriving JSON log files:
the file source's checkpoint records which files were taken, ``trigger(availableNow=True)``
processes everything that has arrived and stops, and ``foreachBatch`` folds each micro-batch
into Parquet tables with writes that are safe to repeat. A micro-batch that is replayed after
a failure finds its rows already present and adds nothing, so a restart neither loses nor
repeats rows, whatever order and grouping the files arrive in.

Tables are partitioned by the UTC date of the event, and every merge reads only the stored
dates a batch touches. This module holds the stream source and the helpers the jobs share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import ACTIVITY_RAW
from starloom.session import shuffle_tasks

EVENT_DATE = "event_date"
EVENT_KEY = ["session_id", "item_in_session", "ts"]
HOUR_MS = 3_600_000


def arriving_activity(spark: SparkSession, landing: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of activity rows from JSON log files arriving under ``landing`` (a folder or
    a glob such as ``/landing/*``)."""
    reader = spark.readStream.schema(ACTIVITY_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(landing)


def run_available(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process every file that has arrived, in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(batch_fn)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def dealt_by_event(df: DataFrame) -> DataFrame:
    """Rows spread by event. Copies of an event can then be dropped, and events joined to stored ones, without
    moving the wide rows again; the number of partitions is named so that a cached table keeps it."""
    return df.repartition(shuffle_tasks(df.sparkSession), *EVENT_KEY)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; an empty one only when nothing has been written there yet.
    Any other read failure propagates, so a broken table never looks empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_by_date(df: DataFrame, path: str) -> None:
    """Append rows partitioned by event date, a few files per date rather than one per task."""
    df.hint("rebalance", EVENT_DATE).write.mode("append").partitionBy(EVENT_DATE).parquet(path)


def batch_dates(df: DataFrame) -> list:
    """The event dates of a micro-batch: one value per day, a short list."""
    return [r[0] for r in df.select(EVENT_DATE).distinct().collect()]


def stored_dates(spark: SparkSession, path: str, schema: T.StructType, dates: list) -> DataFrame:
    """The stored rows of the given event dates only; partition pruning skips the rest."""
    return read_or_empty(spark, path, schema).filter(F.col(EVENT_DATE).isin(dates))
