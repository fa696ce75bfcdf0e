"""Generated keys: gap-free serial numbers, dense keys and sparse unique ids.

A gap-free number in a global order is the one thing a plain ``row_number()`` window can only
do on a single partition. ``ordered_serial`` instead sorts the rows into ordered ranges across
all partitions, materialises them with ``checkpoint()`` so the range boundaries stay fixed,
numbers rows inside each range and adds the count of all earlier ranges. The only data that
meets in one place is one count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root, shuffle_tasks

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def ordered_serial(
    df: DataFrame, order: Sequence, name: str = "serial", start: int = 1,
    partitions: int | None = None, dtype: str = "bigint",
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in the order of ``order``.

    Rows equal in every order column may take either of their numbers.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = shuffle_tasks(spark)
    ordered = df.repartitionByRange(max(1, partitions), *order).sortWithinPartitions(*order)
    # Fix the ranges on the shared checkpoint folder: retries and both uses below see the same
    # partitions in the same order.
    checkpoint_root(spark)
    fixed = ordered.checkpoint(eager=True)
    tagged = fixed.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction, so a single-partition window is fine.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast(dtype)
    )
    return numbered.drop("_part", "_pos", "_offset")


def dense_key(
    df: DataFrame, key: Sequence[str], name: str = "key", start: int = 0, dtype: str = "int",
) -> DataFrame:
    """One row per distinct ``key`` with ``name`` numbering the keys from ``start`` in ascending
    (binary) order of the key columns, without gaps."""
    distinct = df.select(*key).distinct()
    return ordered_serial(distinct, [F.col(k).asc_nulls_first() for k in key], name, start,
                          dtype=dtype).select(name, *key)


def unique_id(df: DataFrame, name: str = "id") -> DataFrame:
    """A unique, possibly sparse, bigint id per row; computed without a shuffle."""
    return df.select(F.monotonically_increasing_id().alias(name), "*")
