"""Row numbers and running totals that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def with_row(docs: DataFrame, name: str = "row") -> DataFrame:
    """Number rows by their file and their place in it, also where ids repeat or are null.

    ``docs`` must be a table read from Parquet files (possibly filtered or projected). A row then has
    the same number in every scan, however Spark cuts the files into tasks. Each file counts on from a
    62-bit hash of its path; that two of 100,000 files with a million rows each share numbers has a
    chance of one in 500."""
    return docs.select("*", _row(docs).alias(name))


def beside_row(docs: DataFrame) -> DataFrame:
    """The same number as ``row``, beside all columns of ``docs`` in a struct ``doc``, so that their
    names can't clash with others."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), _row(docs).alias("row"))


def _row(docs: DataFrame) -> Column:
    file = docs.metadataColumn("_metadata")
    return F.shiftrightunsigned(F.xxhash64(file["file_path"]), 2) + file["row_index"]


def spare_name(docs: DataFrame, name: str) -> str:
    """``name``, or the next longer one that no column of ``docs`` has."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def running_total(df: DataFrame, group: Column, value: Column, key: list[str], name: str,
                  buckets: int = BUCKETS) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same ``group``.

    Rows are ordered by a hash of ``key``, then by ``key``; rows equal in all of it may trade
    places. A group is split into ``buckets`` parts that are summed separately and put end to
    end, so one group may hold most rows. The order depends on the rows alone, so reruns agree.
    """
    cut = df.select("*", group.alias("_group"), value.alias("_value"),
                    F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int").alias("_bucket"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = cut.groupBy("_group", "_bucket").agg(F.sum("_value").alias("_part"))
    ahead = parts.select(
        F.col("_group").alias("_g"), F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_part").over(
            before.partitionBy("_group").orderBy("_bucket")), F.lit(0)).alias("_ahead"))
    inside = F.coalesce(F.sum("_value").over(
        before.partitionBy("_group", "_bucket").orderBy(*key)), F.lit(0))
    return (cut.withColumn("_inside", inside)
            .join(ahead, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b")))
            .withColumn(name, F.col("_ahead") + F.col("_inside"))
            .drop("_group", "_value", "_bucket", "_g", "_b", "_ahead", "_inside"))
