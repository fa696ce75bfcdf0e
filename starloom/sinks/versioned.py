"""Tables that are replaced by writing a new version next to the old one.

Parquet files cannot be rewritten in place and a job cannot overwrite the folder it reads.
A versioned table is a folder of ``version=<n>`` sub-folders; a merge reads the current
version and writes version n + 1. A version is recorded in the ``written`` table only after its
write has ended, and readers take the highest recorded one, so an unfinished write is never read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "version"
WRITTEN = "written"


def current_version(spark: SparkSession, root: str) -> int | None:
    """The highest version whose write has ended, or None if there is none."""
    try:
        row = spark.read.schema("version int").parquet(f"{root}/{WRITTEN}").agg(F.max(VERSION)).first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row[0] if row is not None else None


def read_current(spark: SparkSession, root: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """The current version of the table; an empty frame of ``schema`` if there is none."""
    v = current_version(spark, root)
    if v is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/{VERSION}={v}")


def write_next(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as the next version (or as ``version``) and return its number."""
    spark = df.sparkSession
    if version is None:
        version = (current_version(spark, root) or 0) + 1
    df.write.mode("overwrite").parquet(f"{root}/{VERSION}={version}")
    done = spark.range(1).select(F.lit(version).cast("int").alias(VERSION))
    done.coalesce(1).write.mode("append").parquet(f"{root}/{WRITTEN}")
    return version


def release_version(spark: SparkSession, root: str, version: int) -> None:
    """Empty a version that a later one has replaced, so that its rows no longer take up space. Call it
    when no reader of that version is left; the current one can't be released."""
    if version == current_version(spark, root):
        raise ValueError(f"version {version} is the current one")
    old = spark.read.parquet(f"{root}/{VERSION}={version}")
    spark.createDataFrame([], old.schema).write.mode("overwrite").parquet(f"{root}/{VERSION}={version}")
