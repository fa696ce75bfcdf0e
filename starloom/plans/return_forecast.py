"""How likely each listener is to come back in the coming week, learned from earlier weeks.

Every past week is an example: what was known of a user before it, and whether the user played a song
in it. A logistic regression over all users and the last weeks turns the same facts, as of today, into
a probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.conform import digits_to_bigint
from starloom.plans.reports import distinct_plays

WEEK_MS = 7 * 86_400_000
TAUGHT_WEEKS = 8  # past weeks that teach; older ones only count as history
FACTS = ["last_week", "last_month", "all_plays", "weeks_last_month", "share_of_weeks", "away", "tenure"]


def weekly_facts(activity: DataFrame, day: dt.date) -> DataFrame:
    """What was known of each user ``back`` weeks before ``day``, for 0 to ``TAUGHT_WEEKS``, and whether the
    user played in the week that followed (``came``; always 0 for ``back`` = 0, which isn't known yet)."""
    until = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp() * 1000)
    plays = distinct_plays(activity.filter((F.col("userId") != F.lit("")) & (F.col("ts") < until)), "userId")
    weeks = plays.groupBy(digits_to_bigint("userId").alias("user_id"),
                          F.floor((F.lit(until - 1) - F.col("ts")) / WEEK_MS).alias("week")).agg(F.count("*").alias("plays"))
    # A week is history for every later moment, and the outcome (age -1) of the one just before it.
    seen = weeks.withColumn("back", F.explode(F.sequence(
        F.lit(0).cast("long"), F.least(F.col("week") + 1, F.lit(TAUGHT_WEEKS))))).withColumn(
        "age", F.col("week") - F.col("back"))
    known, month = F.col("age") >= 0, F.col("age").between(0, 3)

    def amount(which: Column) -> Column:
        return F.log1p(F.coalesce(F.sum(F.when(which, F.col("plays"))), F.lit(0)))

    return seen.groupBy("user_id", "back").agg(
        amount(F.col("age") == 0).alias("last_week"), amount(month).alias("last_month"),
        amount(known).alias("all_plays"), F.count_if(month).alias("weeks_last_month"),
        (F.count_if(known) / (F.max("age") + 1)).alias("share_of_weeks"),
        F.log1p(F.min(F.when(known, F.col("age")))).alias("away"), F.log1p(F.max("age")).alias("tenure"),
        F.max((F.col("age") == -1).cast("int")).alias("came")).filter(F.col("away").isNotNull())


def forecast_returns(activity: DataFrame, day: dt.date) -> DataFrame:
    """``user_id`` and ``probability`` of a play in the seven days from ``day`` (UTC), for every user with an
    earlier play. If all examples ended alike, or there are none, all users get the same probability."""
    facts = weekly_facts(activity, day)
    today, past = facts.filter("back = 0"), facts.filter("back > 0")
    n, came = past.agg(F.count("*"), F.coalesce(F.sum("came"), F.lit(0))).first()
    if came in (0, n):
        return today.select("user_id", F.lit((came + 1) / (n + 2)).alias("probability"))
    vectors = VectorAssembler(inputCols=FACTS, outputCol="facts")
    model = LogisticRegression(featuresCol="facts", labelCol="came", regParam=0.01).fit(vectors.transform(past))
    return model.transform(vectors.transform(today)).select(
        "user_id", vector_to_array("probability")[1].alias("probability"))
