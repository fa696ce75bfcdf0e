"""Ordered operators that stay parallel when one group is huge.

A window partitioned by user sends all of one user's rows to one task; with one user owning
a large share of the log that task does a large share of the work. These operators cut each
group into ordered blocks (by a time bucket), work inside blocks in parallel and stitch the
block boundaries with a much smaller per-block summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def value_changes(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
    block: Column | None = None, prev_name: str = "from_value", next_name: str = "to_value",
) -> DataFrame:
    """Rows whose ``value`` differs from the previous row of the same group in ``order``.

    Returns the changed rows with the previous value as ``prev_name`` and the new one as
    ``next_name``. ``block`` must be non-decreasing along ``order`` (default: the day of the
    first order column read as epoch milliseconds). Rows are ordered within (group, block) in
    parallel; only each block's first and last row and its changes meet the group's other
    blocks, and the input is read once.
    """
    if block is None:
        block = F.floor(F.col(order[0]) / F.lit(DAY_MS))
    ordered = [F.col(c) for c in order]
    inner = Window.partitionBy(*group, "_blk").orderBy(*ordered)
    marked = df.withColumn("_blk", block).select(
        "*", (F.row_number().over(inner) == 1).alias("_first"),
        F.lead(F.lit(True)).over(inner).isNull().alias("_last"),
        F.lag(value).over(inner).eqNullSafe(F.col(value)).alias("_same"))
    # Between two kept rows the value is constant, so the last kept row has the previous value.
    kept = marked.filter(F.col("_first") | F.col("_last") | ~F.col("_same"))
    across = Window.partitionBy(*group).orderBy("_blk", *ordered)
    return kept.withColumn(prev_name, F.lag(value).over(across)) \
        .filter(F.col(prev_name) != F.col(value)) \
        .withColumn(next_name, F.col(value)).drop("_blk", "_first", "_last", "_same")


def neighbour_pairs(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, block: Column) -> DataFrame:
    """``group``, ``from_value`` and ``to_value`` for each row and the next one of its group in ``order``.

    ``block`` must be non-decreasing along ``order``. Rows are ordered within (group, block) in
    parallel; only the first and last value of each block meet those of the group's other blocks.
    """
    blocks = df.select(*group, block.alias("_blk"), F.struct(*order).alias("_at"), F.struct(value).alias("_v"))
    inner = Window.partitionBy(*group, "_blk").orderBy("_at")
    inside = blocks.select(*group, F.lag("_v").over(inner).alias("_from"), F.col("_v").alias("_to"))
    ends = blocks.groupBy(*group, "_blk").agg(F.min_by("_v", "_at").alias("_to"), F.max_by("_v", "_at").alias("_last"))
    across = ends.select(*group, F.lag("_last").over(Window.partitionBy(*group).orderBy("_blk")).alias("_from"), "_to")
    return inside.union(across).filter(F.col("_from").isNotNull()).select(
        *group, F.col(f"_from.{value}").alias("from_value"), F.col(f"_to.{value}").alias("to_value"))


def as_of(df: DataFrame, states: DataFrame, group: Sequence[str], order: Sequence[str],
          block: Column | None = None) -> DataFrame:
    """Each row of ``df`` with the latest row of ``states`` of its group that is not after it.

    Both tables have the columns ``group`` and ``order``; the latter must not be NULL. ``held`` is a
    struct of the other columns of ``states``, NULL where none precedes the row. Rows meet states only
    within one ``block`` (default: the day of the first order column read as epoch milliseconds), and
    each block starts with the state carried over from the group's earlier ones, so a group with most
    of the rows is spread over many tasks.
    """
    if block is None:
        block = F.floor(F.col(order[0]) / F.lit(DAY_MS))
    at = F.struct(*order).alias("_at")
    facts = df.select(*group, block.alias("_blk"), at, F.struct(*df.columns).alias("_row"))
    held = F.struct(*[c for c in states.columns if c not in (*group, *order)]).alias("held")
    begun = states.select(*group, block.alias("_blk"), at, held)
    ends = begun.groupBy(*group, "_blk").agg(F.max_by("held", "_at").alias("held"))
    starts = facts.select(*group, "_blk").distinct().join(ends, [*group, "_blk"], "full")
    earlier = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = starts.select(*group, "_blk", F.last("held", True).over(earlier).alias("held"))
    # NULL sorts first: the carried state, then at equal places the state before the row.
    so_far = Window.partitionBy(*group, "_blk").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    together = facts.unionByName(begun, True).unionByName(carried, True)
    return together.select("_row", F.last("held", True).over(so_far).alias("held")).filter(
        F.col("_row").isNotNull()).select("_row.*", "held")


def rank_desc_within(df: DataFrame, group: Sequence[str], value: str,
                     name: str = "rank") -> DataFrame:
    """``1 + number of rows in the same group with a greater value`` (ties share a rank).

    Computed from a histogram of values per group instead of a sort of every row: the
    histogram has one row per distinct value, so a group with millions of rows is ranked
    by a cumulative sum over a few thousand numbers and a join back.
    """
    hist = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.select(*group, value,
                        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + F.lit(1))
                        .cast("int").alias(name))
    return df.join(ranks, [*group, value])
