"""Job-level laws: quality gates, reruns, backfills, stream replays and restarts, estimate
error bounds and plan shapes."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import compare
from starloom.operators.quality import (
    DataQualityError, check_non_empty, check_references, constraint_report, fill_counts,
    reference_report,
)
from starloom.plans import music
from starloom.plans.backfill import backfill_months
from starloom.queries import climate, music as music_jobs, reports
from starloom.sinks.files import write_partitioned
from starloom.sources import tables
from starloom.streaming.event_dedup import EVENT_DEDUP_BATCH_SQL, EventDedup
from starloom.streaming.hourly import HOURLY_PLAYS_BATCH_SQL, HourlyPlays
from starloom.streaming.play_star import SONGPLAYS_BATCH_SQL, PlayStarLoad


def test_check_non_empty_names_first_empty_table(spark):
    full, empty = spark.range(2), spark.range(0)
    with pytest.raises(DataQualityError, match="users"):
        check_non_empty({"songplays": full, "users": empty, "songs": empty})
    assert check_non_empty({"a": full}) == [("a", 2)]


def test_constraint_report_counts_bytes(spark):
    df = spark.createDataFrame([("é" * 129, "2147483648"), ("e" * 256, ""), (None, "-5")],
                               "t string, n string")
    out = {(r["column_name"], r["rule"]): r["violations"] for r in constraint_report(
        df, "x", max_bytes={"t": 256}, int_range={"n": (-2**31, 2**31 - 1)},
        numeric_text=("n",)).collect()}
    assert out == {("t", "max_bytes_256"): 1, ("n", "int4_range"): 1}


def test_fill_counts_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), None), (None, "x")],
                               "d double, s string")
    out = {r["column_name"]: (r["non_missing"], r["rows"]) for r in fill_counts(df, "t").collect()}
    assert out == {"d": (1, 3), "s": (2, 3)}


def test_hourly_load_rerun_is_idempotent(spark, small, scratch):
    first = music_jobs.hourly_star_load(spark, small, target=f"{scratch}/star")
    n = first.count()
    again = music_jobs.hourly_star_load(spark, small, target=f"{scratch}/star")
    assert again.count() == n
    assert compare.diff(spark.read.parquet(f"{scratch}/star/users"), small, music_jobs.USERS_DISTINCT_SQL) == ""
    assert compare.diff(spark.read.parquet(f"{scratch}/star/songs"), small, music_jobs.SONGS_DISTINCT_SQL) == ""


def test_missing_references_are_counted_and_fail(spark):
    fact = spark.createDataFrame([(1,), (1,), (2,), (None,)], "user_id int")
    users = spark.createDataFrame([(2,), (2,), (None,)], "user_id int")
    report = reference_report({"plays": fact, "users": users}, [("plays", "user_id", "users")])
    assert [tuple(r) for r in report.collect()] == [("plays", "user_id", "users", 4, 1, 2)]
    with pytest.raises(DataQualityError, match="user_id"):
        check_references(report)


def test_level_changes_and_id_collisions_read_each_play_once(spark, small):
    for job, scans in ((reports.user_level_changes, 1), (music_jobs.songplay_id_collisions, 2)):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == scans  # the second one reads the catalogue
        assert "Expand" not in plan


def test_backfill_empties_months_without_plays(spark, small, scratch):
    activity, tracks = tables.activity(spark, small), tables.tracks(spark, small)
    table = f"{scratch}/fact"
    write_partitioned(music.lake_fact(activity, tracks), table, ["year", "month"])
    total = spark.read.parquet(table).count()
    month = (F.col("year") == 2024) & (F.col("month") == 11)
    gone = spark.read.parquet(table).filter(month).count()
    without = activity.filter(F.col("ts") >= 1733011200000)  # from December 2024 on
    assert gone > 0 and backfill_months(without, tracks, table, [(2024, 11)]).count() == 0
    assert spark.read.parquet(table).count() == total - gone


def test_backfill_replaces_only_chosen_months(spark, small, scratch):
    activity, tracks = tables.activity(spark, small), tables.tracks(spark, small)
    table = f"{scratch}/songplays"
    early = activity.filter(F.col("source_file") < "log_data/2024/12/")
    write_partitioned(music.lake_fact(early, tracks), table, ["year", "month"])
    before = spark.read.parquet(table).filter("NOT (year = 2024 AND month = 11)")
    keep = sorted(map(tuple, before.collect()), key=str)
    rebuilt = backfill_months(activity, tracks, table, [(2024, 11)])
    after = spark.read.parquet(table)
    assert sorted(map(tuple, after.filter("NOT (year = 2024 AND month = 11)").collect()),
                  key=str) == keep
    want = music_jobs.LAKE_STAR_BUILD_SQL + \
        " WHERE year(p.start_time) = 2024 AND month(p.start_time) = 11"
    assert compare.diff(rebuilt.drop("songplay_id"), small, want) == ""
    assert after.select("songplay_id").distinct().count() == after.count()


def _batches(spark, root):
    activity = tables.activity(spark, root)
    files = sorted(r[0] for r in activity.select("source_file").distinct().collect())
    files.reverse()  # newest first: late rows arrive before the files they belong after
    half = len(files) // 2
    return activity.filter(F.col("source_file").isin(files[:half])), \
        activity.filter(F.col("source_file").isin(files[half:]))


def test_stream_folds_equal_one_batch_under_replay(spark, small, scratch):
    a, b = _batches(spark, small)
    star = PlayStarLoad(spark, tables.tracks(spark, small), f"{scratch}/star")
    dedup = EventDedup(spark, f"{scratch}/clean")
    hourly = HourlyPlays(spark, f"{scratch}/agg")
    for job in (star, dedup, hourly):
        job.fold(a, 0)
        job.fold(b, 1)
        job.fold(b, 1)  # a replayed micro-batch
        job.fold(a, 2)  # a replayed delivery of old files
    assert compare.diff(star.songplays(), small, SONGPLAYS_BATCH_SQL) == ""
    assert compare.diff(star.users(), small, music_jobs.USERS_CURRENT_SQL) == ""
    assert compare.diff(star.time(), small, music_jobs.TIME_DIM_SQL) == ""
    assert compare.diff(dedup.events(), small, EVENT_DEDUP_BATCH_SQL) == ""
    assert compare.diff(hourly.hourly(), small, HOURLY_PLAYS_BATCH_SQL) == ""


def test_approx_song_listeners_error_bound(spark, small):
    est = {r["song_id"]: (r["plays"], r["listeners_estimate"])
           for r in reports.approx_song_listeners(spark, small).collect()}
    exact = {r[0]: (r[1], r[2]) for r in compare.duck_rows(small, f"""
        SELECT song_id, count(*), count(DISTINCT NULLIF(userId, ''))
        FROM ({reports._RESOLVED_SQL}) GROUP BY song_id""")}
    assert est.keys() == exact.keys()
    for song, (plays, listeners) in exact.items():
        assert est[song][0] == plays
        if listeners < 50:
            assert est[song][1] == listeners
        else:
            assert abs(est[song][1] - listeners) <= 0.15 * listeners


def test_approx_session_quantiles_rank_bound(spark, small):
    got = reports.approx_session_quantiles(spark, small).collect()
    durations = {}
    for level, minutes in compare.duck_rows(small, f"""
            SELECT level, (max(ts) - min(ts)) / 60000.0 FROM (
              SELECT sessionId, ts, itemInSession, level,
                     last_value(level) OVER (PARTITION BY sessionId ORDER BY ts, itemInSession
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS lv,
                     min(NULLIF(userId, '')) OVER (PARTITION BY sessionId) AS u
              FROM (SELECT DISTINCT ON (sessionId, itemInSession, ts) * FROM activity_log))
            WHERE u IS NOT NULL GROUP BY sessionId, lv, level HAVING level = lv"""):
        durations.setdefault(level, []).append(minutes)
    assert {r["level"] for r in got} == set(durations)
    for r in got:
        xs = sorted(durations[r["level"]])
        n = len(xs)
        assert r["sessions"] == n
        lo = xs[max(0, math.ceil((r["quantile"] - 0.01) * n) - 1)]
        hi = xs[min(n - 1, math.floor((r["quantile"] + 0.01) * n))]
        assert lo - 1e-9 <= r["minutes"] <= hi + 1e-9


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("job", [reports.song_monthly_ranking, reports.user_level_changes,
                                 reports.session_summary, climate.temperature_anomalies,
                                 music_jobs.users_current, music_jobs.songplays_rounded_match])
def test_plans_stay_in_the_jvm_and_push_filters(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_play_filter_reaches_the_scan(spark, small):
    plan = music.staged_plays(tables.activity(spark, small)) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan


def _partial_below_exchange(plan: str, key: str) -> bool:
    lines = plan.splitlines()
    for i, line in enumerate(lines[:-1]):
        if f"Exchange hashpartitioning({key}" in line:
            below = lines[i + 1]
            if "Aggregate(" in below and "partial_" in below:
                return True
    return False


@pytest.mark.parametrize("job,key", [
    (music_jobs.users_current, "user_id"),
    (reports.artist_play_counts, "artist_id"),
    (reports.session_summary, "sessionId"),
])
def test_heavy_keys_are_pre_aggregated_before_the_shuffle(spark, small, job, key):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert _partial_below_exchange(plan, key), plan


def test_row_star_build_writes_merged_dimensions(spark, small, scratch):
    music_jobs.row_star_build(spark, small, target=f"{scratch}/row")
    users = spark.read.parquet(f"{scratch}/row/users")
    assert compare.diff(users, small, music_jobs.USERS_CURRENT_SQL) == ""
    time_sql = """
        SELECT ts AS start_time, CAST(hour(t) AS INTEGER), CAST(day(t) AS INTEGER),
               CAST(weekofyear(t) AS INTEGER), CAST(month(t) AS INTEGER),
               CAST(year(t) AS INTEGER), CAST(isodow(t) - 1 AS INTEGER)
        FROM (SELECT DISTINCT ts, make_timestamp((ts // 1000) * 1000000) AS t
              FROM activity_log WHERE page = 'NextSong')"""
    assert compare.diff(spark.read.parquet(f"{scratch}/row/time"), small, time_sql) == ""
    songs = spark.read.parquet(f"{scratch}/row/songs")
    assert compare.diff(songs, small, music_jobs.SONGS_FIRST_SQL) == ""


def test_lake_and_warehouse_builds_write_their_dimensions(spark, small, scratch):
    music_jobs.lake_star_build(spark, small, target=f"{scratch}/lake")
    songs = spark.read.parquet(f"{scratch}/lake/songs").select(
        "song_id", "title", "artist_id", "year", "duration")
    assert compare.diff(songs, small, music_jobs.SONGS_DISTINCT_SQL) == ""
    time = spark.read.parquet(f"{scratch}/lake/time").select(
        "start_time", "hour", "day", "week", "month", "year", "weekday")
    assert compare.diff(time, small, music_jobs.TIME_DIM_SQL) == ""
    assert compare.diff(spark.read.parquet(f"{scratch}/lake/users"), small,
                        music_jobs.USERS_DISTINCT_SQL) == ""
    music_jobs.warehouse_star_build(spark, small, target=f"{scratch}/wh")
    assert compare.diff(spark.read.parquet(f"{scratch}/wh/artists"), small,
                        music_jobs.ARTISTS_DISTINCT_SQL) == ""
    wh_time = spark.read.parquet(f"{scratch}/wh/time")
    fact_times = spark.read.parquet(f"{scratch}/wh/songplays").select("start_time").distinct()
    assert wh_time.count() == fact_times.count()
    assert wh_time.filter("weekday < 0 OR weekday > 6").count() == 0


def test_parameter_edges(spark, small, scratch):
    import datetime as dt
    from starloom.queries import lookups
    assert music_jobs.log_day_slice(spark, small, run_date=dt.date(1999, 1, 1)).count() == 0
    assert climate.temperature_series(spark, small, lo=dt.date(2000, 1, 1),
                                      hi=dt.date(1990, 1, 1)).count() == 0
    assert lookups.song_listeners(spark, small, song="no such title é ").count() == 0
    assert lookups.play_at_position(spark, small, session=-1, item=0).count() == 0
    assert lookups.session_playlist(spark, small, user=-1, session=-1).count() == 0
    everything = music_jobs.first_plays_by_song(spark, small, k=10**6)
    assert [r["position"] for r in everything.orderBy("position").collect()][-1] == \
        everything.count()


def test_activity_quarantine_holds_the_failing_rows(spark, odd, scratch):
    valid = music_jobs.activity_typed(spark, odd, quarantine=f"{scratch}/q")
    quarantined = spark.read.parquet(f"{scratch}/q")
    total = compare.duck_rows(odd, "SELECT count(*) FROM activity_log")[0][0]
    assert valid.count() + quarantined.count() == total
    assert quarantined.filter("reason IS NULL").count() == 0
    plays = quarantined.filter("page = 'NextSong'")
    assert plays.filter("song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL") \
        .count() == 0


def test_spec_report_counts_nulls_in_required_columns(spark):
    from starloom import schemas
    from starloom.operators.quality import spec_report
    users = spark.createDataFrame([(1, "A", "B", "F", "free"), (None, "C", "D", "M", "paid")],
                                  schemas.USERS)
    spec = next(t for t in schemas.MUSIC_TABLES if t.name == "users")
    got = {(r["column_name"], r["rule"]): r["violations"] for r in spec_report(users, spec).collect()}
    assert got == {("user_id", "not_null"): 1}


def test_build_music_star_profiles(spark, small):
    with pytest.raises(ValueError, match="unknown profile"):
        music_jobs.build_music_star(spark, small, profile="nightly")
    assert set(music_jobs.PROFILES) == {"lake", "warehouse", "row", "scheduled"}


def test_scheduled_load_fails_on_an_empty_slice(spark, small, scratch):
    with pytest.raises(DataQualityError, match="songplays"):
        music_jobs.hourly_star_load(spark, small, prefix="log_data/1999/",
                                    target=f"{scratch}/empty")
