"""Loading a table from a caller's SELECT, the extension point of the scheduled loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import struct_of
from starloom.plans import music
from starloom.session import new_workspace
from starloom.sources import tables

# How much each subscription level is used: plays, the sessions they fall in and the last play.
LEVEL_USE_SELECT = """
SELECT level, count(*), count(DISTINCT session_id), max(ts)
FROM staging_events
WHERE page = 'NextSong'
GROUP BY level
"""

LEVEL_USE = struct_of("level string, plays bigint, sessions bigint, last_play_ms bigint")

LEVEL_USE_SQL = """
SELECT level, count(*) AS plays, count(DISTINCT sessionId) AS sessions, max(ts) AS last_play_ms
FROM activity_log WHERE page = 'NextSong' GROUP BY level
"""


def load_from_select(spark: SparkSession, select_sql: str, target: T.StructType) -> DataFrame:
    """Run ``select_sql`` and bind its result columns by position to ``target``'s columns and
    types. The SELECT must return exactly as many columns as the table has."""
    result = spark.sql(select_sql)
    if len(result.columns) != len(target.fields):
        raise ValueError(f"the SELECT returns {len(result.columns)} columns; the table has "
                         f"{len(target.fields)}")
    # Renamed by position first, so that two result columns may have one name.
    return result.toDF(*target.names).select(
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in target.fields])


def append_select(spark: SparkSession, select_sql: str, target: T.StructType, path: str) -> None:
    """Append the rows of ``select_sql`` to the Parquet table at ``path``."""
    load_from_select(spark, select_sql, target).write.mode("append").parquet(path)


def custom_select_load(spark: SparkSession, root: str, select_sql: str = LEVEL_USE_SELECT,
                       target: T.StructType = LEVEL_USE,
                       path: str | None = None) -> DataFrame:
    """Stage the activity log and catalogue as ``staging_events`` and ``staging_songs``, then
    append the rows of a caller's SELECT over them to a table, binding columns by position.
    Returns the table after the append."""
    activity, tracks = tables.activity(spark, root), tables.tracks(spark, root)
    music.staged_events(activity).createOrReplaceTempView("staging_events")
    music.staged_songs(tracks).createOrReplaceTempView("staging_songs")
    out = path or f"{new_workspace(spark, 'select_load')}/level_use"
    if path is None:
        spark.createDataFrame([], target).write.mode("overwrite").parquet(out)
    append_select(spark, select_sql, target, out)
    return spark.read.schema(target).parquet(out)

