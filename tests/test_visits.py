"""Visits formed from arriving files equal those of one batch, whatever arrives late or twice."""

from __future__ import annotations

from pyspark.sql import functions as F

import compare
from starloom.sources import tables
from starloom.streaming.source import arriving_activity
from starloom.streaming.visits import VISITS_BATCH_SQL, Visits, join_visits


def test_pieces_join_across_days_and_only_within_the_gap(spark):
    day = 86_400_000
    rows = [(1, day - 20, day - 10, 2, 1), (1, day, day + 5, 3, 0), (1, day + 16, day + 16, 1, 1), (2, day, day, 1, 0),
            (1, day - 19, day - 15, 4, 4)]
    got = join_visits(spark.createDataFrame(rows, "user_id long, started_at long, ended_at long, events long, "
                                                  "plays long"), gap_ms=10)
    assert sorted(map(tuple, got.collect())) == [
        (1, day - 20, day + 5, 9, 5), (1, day + 16, day + 16, 1, 1), (2, day, day, 1, 0)]


def test_restarts_late_files_and_repeated_batches(spark, odd, scratch):
    activity = tables.activity(spark, odd)
    part = F.pmod(F.xxhash64("sessionId", "itemInSession"), F.lit(2))  # neighbouring events arrive apart
    job = Visits(spark, f"{scratch}/visits")
    for i, rows in enumerate([activity.filter(part == 1), activity.filter(part == 0), activity.filter(part == 1)]):
        rows.coalesce(2).write.json(f"{scratch}/landing/{i}")
        job.run(arriving_activity(spark, f"{scratch}/landing/*"), f"{scratch}/checkpoint")
        if i == 1:
            job.fold(activity.filter(part == 0), 1)  # as after a failure before its end was recorded
    assert compare.diff(job.visits(), odd, VISITS_BATCH_SQL) == ""
