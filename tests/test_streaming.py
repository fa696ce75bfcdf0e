"""A real file stream with restarts over hand-built log files: replayed copies, a late file
and a level change must give the same tables as one batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.schemas import ACTIVITY_RAW
from starloom.streaming.event_dedup import EventDedup
from starloom.streaming.hourly import HourlyPlays, HourlyPlaysWindowed
from starloom.streaming.play_star import PlayStarLoad
from starloom.streaming.source import EVENT_KEY, arriving_activity, dealt_by_event

DAY = 86_400_000
T0 = 1_730_000_000_000  # 2024-10-27 03:33:20 UTC


def _event(session, item, ts, user, level, page="NextSong", song="Song", artist="Band",
           length=200.5, file="log_data/2024/10/2024-10-27-events.json"):
    # Made-up activity rows for the test.
    return {"artist": artist if page == "NextSong" else None, "auth": "Logged In",
            "firstName": f"F{user}", "gender": "F", "itemInSession": item,
            "lastName": f"L{user}", "length": length if page == "NextSong" else None,
            "level": level, "location": "Town, ST", "method": "PUT", "page": page,
            "registration": 1.7e12, "sessionId": session,
            "song": song if page == "NextSong" else None, "status": 200, "ts": ts,
            "userAgent": '"Agent"', "userId": str(user), "source_file": file}


def _frame(spark, events):
    return spark.createDataFrame([tuple(e[f.name] for f in ACTIVITY_RAW.fields) for e in events],
                                 ACTIVITY_RAW)


def test_stream_restarts_equal_one_batch(spark, scratch):
    day1 = [_event(1, 0, T0, 5, "free"), _event(1, 1, T0 + 1000, 5, "free", song="Other"),
            _event(2, 0, T0 + 5000, 6, "paid", page="Home")]
    day2 = [_event(3, 0, T0 + DAY, 5, "paid", file="log_data/2024/10/2024-10-28-events.json"),
            _event(4, 0, T0 + DAY + 10, 6, "paid", file="log_data/2024/10/2024-10-28-events.json")]
    # A late file holding an older play of user 5 on the old level, and a replay of day 1.
    late = [_event(9, 0, T0 + 500, 5, "free", file="log_data/2024/10/2024-10-30-events.json")]
    replay = [dict(e, source_file="log_data/2024/10/2024-10-29-events.json") for e in day1]
    tracks = spark.createDataFrame(
        [("S2", 1, "A1", None, None, "", "Band", "Song", 200.5, 0),
         ("S1", 1, "A9", None, None, "", "Band", "Song", 200.5, 0)],
        "song_id string, num_songs bigint, artist_id string, artist_latitude double, "
        "artist_longitude double, artist_location string, artist_name string, title string, "
        "duration double, year bigint")

    star = PlayStarLoad(spark, tracks, f"{scratch}/star")
    dedup = EventDedup(spark, f"{scratch}/clean")
    hourly = HourlyPlays(spark, f"{scratch}/agg")
    for i, group in enumerate([day2, day1, replay, late]):
        _frame(spark, group).write.json(f"{scratch}/landing/arrival_{i}")
        for n, job in enumerate((star, dedup, hourly)):
            job.run(arriving_activity(spark, f"{scratch}/landing/*"), f"{scratch}/ck{n}")

    # Summaries that a later run has merged take up no space.
    assert spark.read.parquet(f"{scratch}/star/user_summaries/version=*").count() == 2
    assert spark.read.parquet(f"{scratch}/star/user_batches/after=*").isEmpty()

    plays = sorted((r["session_id"], r["item_in_session"], r["song_id"])
                   for r in star.songplays().collect())
    assert plays == [(1, 0, "S1"), (1, 1, None), (3, 0, "S1"), (4, 0, "S1"), (9, 0, "S1")]
    users = sorted(tuple(r) for r in star.users().collect())
    assert users == [(5, "F5", "L5", "F", "paid"), (6, "F6", "L6", "F", "paid")]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/star/users").collect()) == users
    assert star.time().count() == 3  # plays 1/9 and 3/4 share their seconds

    events = {(r["session_id"], r["item_in_session"]): r["source_file"]
              for r in dedup.events().collect()}
    assert len(events) == 6
    assert events[(1, 0)] == "log_data/2024/10/2024-10-27-events.json"

    counts = sorted((r["window_start"], r["level"], r["plays"]) for r in hourly.hourly().collect())
    hour0 = dt.datetime(2024, 10, 27, 3, 0)
    assert counts == [(hour0, "free", 3), (hour0 + dt.timedelta(days=1), "paid", 2)]
    assert spark.read.parquet(f"{scratch}/agg/seen_plays").filter(F.col("level") == "free") \
        .count() == 3


def test_windowed_hourly_plays_count_late_rows_within_the_watermark(spark, scratch):
    hour = 3_600_000
    day1 = [_event(1, 0, T0, 5, "free"), _event(1, 1, T0 + 10, 5, "free"),
            _event(2, 0, T0 + hour, 6, "paid")]
    day2 = [_event(3, 0, T0 + DAY, 5, "paid", file="log_data/2024/10/2024-10-28-events.json"),
            # Two days late, and a replayed copy of a day-1 play.
            _event(4, 0, T0 + 20, 6, "free", file="log_data/2024/10/2024-10-29-events.json"),
            dict(day1[0], source_file="log_data/2024/10/2024-10-29-events.json")]
    job = HourlyPlaysWindowed(spark, f"{scratch}/agg")
    for i, group in enumerate([day1, day2]):
        _frame(spark, group).write.json(f"{scratch}/landing/arrival_{i}")
        job.run(arriving_activity(spark, f"{scratch}/landing/*"), f"{scratch}/ck")
    got = sorted((r["window_start"], r["level"], r["plays"]) for r in job.hourly().collect())
    h0 = dt.datetime(2024, 10, 27, 3, 0)
    assert got == [(h0, "free", 3), (h0 + dt.timedelta(hours=1), "paid", 1),
                   (h0 + dt.timedelta(days=1), "paid", 1)]


def test_events_dealt_out_once_are_not_moved_again(spark):
    events = spark.range(200).selectExpr("id % 50 AS session_id", "id % 7 AS item_in_session", "id % 3 AS ts", "'x' AS song")
    once = dealt_by_event(events).distinct().persist()
    try:
        once.count()
        stored = spark.range(9).selectExpr("id AS session_id", "id AS item_in_session", "id AS ts")
        joined = once.join(stored.hint("merge"), EVENT_KEY, "left_anti")
        plan = joined._jdf.queryExecution().sparkPlan().toString()
        executed = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        # The cached side is read before the only new exchange, that of the stored events.
        assert "Exchange" not in executed[executed.index("SortMergeJoin"):executed.index("InMemoryTableScan")]
    finally:
        once.unpersist()
