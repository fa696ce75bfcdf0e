"""Rebuilding chosen months of the partitioned play fact.

A backfill reads every raw file again (late files included), keeps only plays whose start
time falls in the chosen months, and overwrites exactly those ``(year, month)`` partitions
with dynamic partition overwrite; every other partition is left as it is. The month filter
is also stated as a range on the raw ``ts`` column, so it reaches the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as _dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import time as tf
from starloom.plans import music
from starloom.sinks.files import write_partitioned


def _epoch_ms(d: _dt.date) -> int:
    return calendar.timegm(d.timetuple()) * 1000


def month_ranges(months: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Epoch-millisecond [start, end) of each (year, month)."""
    out = []
    for y, m in sorted(set(months)):
        start = _dt.date(y, m, 1)
        end = _dt.date(y + (m == 12), m % 12 + 1, 1)
        out.append((_epoch_ms(start), _epoch_ms(end)))
    return out


def in_months(ts: Column, months: Iterable[tuple[int, int]]) -> Column:
    """``ts`` (epoch ms) falls in one of the months."""
    conds = [(ts >= F.lit(lo)) & (ts < F.lit(hi)) for lo, hi in month_ranges(months)]
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def backfill_months(activity: DataFrame, tracks: DataFrame, table: str,
                    months: Iterable[tuple[int, int]]) -> DataFrame:
    """Rebuild the months of ``table`` (a songplays table partitioned by year and month) from
    all raw rows and return the rebuilt rows read back.

    New ``songplay_id`` values start above the table's greatest id, so ids stay unique in the
    whole table.
    """
    months = sorted(set(months))
    if not months:
        raise ValueError("no months to rebuild")
    spark = activity.sparkSession
    existing = spark.read.parquet(table)
    top = existing.agg(F.max("songplay_id")).first()[0]
    offset = (top if top is not None else -1) + 1
    rows = activity.filter(in_months(F.col("ts"), months))
    fact = music.lake_fact(rows, tracks)
    played = {tuple(r) for r in rows.where(F.col("page") == F.lit(music.PLAY_PAGE)).select(
        F.year(tf.epoch_ms_to_timestamp("ts")), F.month(tf.epoch_ms_to_timestamp("ts"))
    ).distinct().collect()}
    write_partitioned(fact, table, ["year", "month"], mode="overwrite", dynamic=True,
                      unique_id="songplay_id", first_id=offset)
    # Dynamic overwrite leaves partitions without new rows alone; months without plays are emptied.
    for year, month in set(months) - played:
        spark.createDataFrame([], fact.drop("year", "month").schema).write.mode(
            "overwrite").parquet(f"{table}/year={year}/month={month}")
    chosen = reduce(lambda a, b: a | b,
                    [(F.col("year") == y) & (F.col("month") == m) for y, m in months])
    return spark.read.parquet(table).filter(chosen)
