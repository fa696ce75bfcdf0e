"""Versions of users over time, and the version that held at each play.

The log repeats a user's names, gender and subscription level with every event. A version is a
longest run of one user's events that agree in all four; NULL counts as a value of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.conform import digits_to_bigint
from starloom.operators.sequences import as_of, value_changes
from starloom.plans.music import PLAY_PAGE
from starloom.plans.reports import distinct_events

ATTRIBUTES = {"firstName": "first_name", "lastName": "last_name", "gender": "gender", "level": "level"}
_ORDER = ["ts", "session_id", "item_in_session"]


def _events(activity: DataFrame) -> DataFrame:
    events = distinct_events(activity.filter(F.col("userId") != F.lit("")), "userId", "page", *ATTRIBUTES)
    return events.select(digits_to_bigint("userId").alias("user_id"), "ts", F.col("sessionId").alias("session_id"),
                         F.col("itemInSession").alias("item_in_session"), "page",
                         F.struct(*[F.col(c).alias(n) for c, n in ATTRIBUTES.items()]).alias("state"))


def user_history(activity: DataFrame) -> DataFrame:
    """One row per version: the user, its number from 1, the event that began it (``valid_from``,
    ``session_id``, ``item_in_session``), ``valid_to`` (NULL for the last) and the four attributes."""
    events = _events(activity)
    first = events.groupBy("user_id").agg(F.min(F.struct(*_ORDER, "state")).alias("e")).select("user_id", "e.*")
    changed = value_changes(events, ["user_id"], _ORDER, "state").select(*first.columns)
    # Only the starts of versions meet here, not all events of a user.
    by_time = Window.partitionBy("user_id").orderBy(*_ORDER)
    return first.union(changed).select(
        "user_id", F.row_number().over(by_time).alias("version"), F.col("ts").alias("valid_from"),
        F.lead("ts").over(by_time).alias("valid_to"), "session_id", "item_in_session", "state.*")


def versions_of_plays(activity: DataFrame, history: DataFrame) -> DataFrame:
    """Every play of a known user with the version of ``history`` that it belongs to."""
    plays = _events(activity).filter(F.col("page") == F.lit(PLAY_PAGE)).select("user_id", *_ORDER)
    found = as_of(plays, history.withColumn("ts", F.col("valid_from")), ["user_id"], _ORDER)
    return found.select("session_id", "item_in_session", "ts", "user_id", "held.version", "held.valid_from",
                        "held.valid_to", "held.level")
