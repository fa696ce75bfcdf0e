"""Erasing users from a stored music star.

Only the months that hold a chosen user are written anew; the files of all other months stay as they
are. Rows keep their ids. A run that was cut off is finished by running it again: months already
rewritten hold none of the users any more and are passed over.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import new_workspace
from starloom.sinks.files import replace_partitions, write_parquet

MONTH = ["year", "month"]


def _of_months(months: list[tuple[int | None, int | None]]):
    return reduce(lambda a, b: a | b, [
        F.col("year").eqNullSafe(F.lit(y)) & F.col("month").eqNullSafe(F.lit(m)) for y, m in months])


def erase_users(spark: SparkSession, star: str, users: Iterable[int] | DataFrame) -> list[tuple[int, int]]:
    """Remove all rows of ``users`` (ids, or a table with a column ``user_id``) from the tables
    ``songplays`` and ``users`` in the folder ``star``. Returns the months that were rewritten.

    Plays without a user stay. An id without rows changes nothing."""
    if not isinstance(users, DataFrame):
        # Ids that a caller lists go to every task, so that the plays are not dealt out by user.
        chosen = F.broadcast(spark.createDataFrame([(int(u),) for u in set(users)], "user_id long"))
    else:
        chosen = users.select("user_id").where("user_id IS NOT NULL").distinct()
    months = _erase_plays(spark, f"{star}/songplays", chosen)
    known = spark.read.parquet(f"{star}/users")
    if not known.join(chosen, "user_id", "left_semi").isEmpty():
        # A job can't overwrite the table it reads; the copy, outside the star, has only rows that stay.
        copy = f"{new_workspace(spark, 'erasure')}/users"
        write_parquet(known.join(chosen, "user_id", "left_anti").select(*known.columns), copy)
        write_parquet(spark.read.schema(known.schema).parquet(copy), f"{star}/users")
    return months


def _erase_plays(spark: SparkSession, table: str, chosen: DataFrame) -> list[tuple[int, int]]:
    plays = spark.read.parquet(table)
    months = [tuple(r) for r in plays.join(chosen, "user_id", "left_semi").select(*MONTH).distinct().collect()]
    if not months:
        return []
    kept = plays.where(_of_months(months)).join(chosen, "user_id", "left_anti").select(*plays.columns)
    replace_partitions(kept, table, MONTH, months)
    return sorted(months, key=str)
