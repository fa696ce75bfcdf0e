"""Listening reports over activity and catalogue DataFrames.

Events are counted once per (sessionId, itemInSession, ts): rows equal in these are copies of
one event from a replayed file. Plays are resolved to the least matching ``song_id`` of the
catalogue on exact title, artist name and duration. Every function takes raw activity
(and catalogue) DataFrames, so the reports run the same over tables, slices or streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import time as tf
from starloom.functions.conform import digits_to_bigint
from starloom.operators import match
from starloom.operators.sequences import rank_desc_within, value_changes
from starloom.plans.music import PLAY_PAGE, RAW_PLAY_KEY

QUANTILES = (0.5, 0.9, 0.99)
_FILE_DATE = r"(\d{4}-\d{2}-\d{2})-events\.json$"


def distinct_events(activity: DataFrame, *cols: str) -> DataFrame:
    """Events once per (sessionId, itemInSession, ts), with the event key and ``cols``.

    Copies of an event differ at most in their arrival file, so the distinct rows of the
    key and the needed columns are the events: a hash aggregate with map-side combining,
    cheaper than keeping the first of every column per key.
    """
    keep = [*RAW_PLAY_KEY, *[c for c in cols if c not in RAW_PLAY_KEY]]
    return activity.select(*keep).distinct()


def distinct_plays(activity: DataFrame, *cols: str) -> DataFrame:
    return distinct_events(activity.filter(F.col("page") == F.lit(PLAY_PAGE)), *cols)


def listener() -> Column:
    """The raw user id of an event, NULL when logged out."""
    return F.when(F.col("userId") != F.lit(""), F.col("userId"))


def listener_play_counts(activity: DataFrame, tracks: DataFrame, *period: Column) -> DataFrame:
    """Distinct plays counted per (song text, listener, ``period``) and then resolved to the
    least matching song id; misses dropped.

    Counting before the catalogue join (partially, on the map side) means the join shuffles
    one row per listener, song and period instead of one row per play. Columns: ``song_id``,
    ``artist_id``, the period columns, ``listener`` (NULL when logged out), ``plays``,
    ``first_ts`` and ``last_ts``.
    """
    plays = distinct_plays(activity, "song", "artist", "length", "userId")
    counted = plays.groupBy("song", "artist", "length", *period,
                            listener().alias("listener")).agg(
        F.count(F.lit(1)).alias("plays"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))
    return match.resolve_least_song(counted, tracks, how="inner")


def monthly_song_ranking(activity: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays and listeners per song and month, ranked within the month by plays."""
    t = tf.epoch_ms_to_timestamp("ts")
    counts = listener_play_counts(activity, tracks,
                                  F.year(t).alias("year"), F.month(t).alias("month"))
    monthly = counts.groupBy("year", "month", "song_id").agg(
        F.sum("plays").alias("plays"), F.countDistinct("listener").alias("listeners"))
    return rank_desc_within(monthly, ["year", "month"], "plays").select(
        "year", "month", "song_id", "plays", "listeners", "rank")


def artist_play_counts(activity: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per artist: plays, listeners, distinct songs, first and last play time (epoch ms)."""
    return listener_play_counts(activity, tracks).groupBy("artist_id").agg(
        F.sum("plays").alias("plays"),
        F.countDistinct("listener").alias("listeners"),
        F.countDistinct("song_id").alias("songs"),
        F.min("first_ts").alias("first_play"),
        F.max("last_ts").alias("last_play"))


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Per UTC day and level: distinct logged-in users and plays."""
    events = distinct_events(activity.filter(F.col("userId") != F.lit("")),
                             "userId", "level", "page")
    return events.groupBy(tf.utc_date("ts").alias("activity_date"), "level").agg(
        F.countDistinct("userId").alias("active_users"),
        F.count_if(F.col("page") == F.lit(PLAY_PAGE)).alias("plays"))


def plays_by_hour_level(activity: DataFrame) -> DataFrame:
    """Plays per UTC hour of day and level, with the level's share of the hour."""
    plays = distinct_plays(activity, "level")
    counts = plays.groupBy(F.hour(tf.epoch_ms_to_timestamp("ts")).alias("hour"), "level") \
        .agg(F.count(F.lit(1)).alias("plays"))
    # At most 24 hours x levels rows reach this window.
    return counts.withColumn(
        "share", F.col("plays") / F.sum("plays").over(Window.partitionBy("hour")))


def listening_dashboard(activity: DataFrame) -> DataFrame:
    """Plays, distinct listeners and hours heard by month, region and level, with every subtotal.

    ``grouped_by`` names the columns a row is grouped by. Plays are first summed per listener, so
    the subtotals are made from far fewer rows than there are plays."""
    place = F.trim(F.substring_index("location", ",", -1))
    plays = distinct_plays(activity, "location", "level", "length", "userId").groupBy(
        F.trunc(tf.utc_date("ts"), "month").alias("month"), place.alias("region"), "level",
        listener().alias("listener")).agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum(F.coalesce(F.nanvl("length", F.lit(0.0)), F.lit(0.0))).alias("seconds"))
    by = ["month", "region", "level"]
    return plays.cube(*by).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by]).alias("grouped_by"),
        F.sum("plays").alias("plays"), F.countDistinct("listener").alias("listeners"),
        (F.sum("seconds") / 3600).alias("hours")).select("grouped_by", *by, "plays", "listeners", "hours")


def peak_concurrent_plays(activity: DataFrame) -> DataFrame:
    """Per UTC day, the most songs that sound at the same moment and when that is first reached.

    A play sounds for its whole seconds. Starts and ends are summed in order within each hour; one
    row per hour then carries the songs still sounding into the next, so no task orders all plays."""
    length = F.floor(F.least("length", F.lit(1e12)))  # longer than any log, and safe as a bigint
    moments = distinct_plays(activity, "length").filter("length >= 1 AND length < double('inf')").select(
        F.explode(F.array(
            F.struct(F.col("ts").alias("at"), F.lit(1).alias("step")),
            F.struct((F.col("ts") + 1000 * length).alias("at"), F.lit(-1).alias("step")))).alias("m")
    ).groupBy("m.at").agg(F.sum("m.step").alias("step"), (F.max("m.step") == 1).alias("starts"))
    inside = Window.partitionBy("hour").orderBy("at")
    hours = moments.withColumn("hour", F.floor(F.col("at") / 3_600_000)).withColumn(
        "playing", F.sum("step").over(inside)).groupBy("hour").agg(
            F.max(F.when(F.col("starts"), F.struct("playing", (-F.col("at")).alias("back")))).alias("top"),
            F.sum("step").alias("step"))
    # One row per hour of the log meets in this window.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("top", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("carried"))
    peaks = carried.filter("top IS NOT NULL").select(
        (F.col("carried") + F.col("top.playing")).alias("peak_plays"), (-F.col("top.back")).alias("at"))
    return peaks.groupBy(tf.utc_date("at").alias("activity_date")).agg(
        F.max("peak_plays").alias("peak_plays"),
        F.max_by("at", F.struct("peak_plays", -F.col("at"))).alias("peak_at"))


def sessions(activity: DataFrame) -> DataFrame:
    """One row per session: user, first and last ts, duration, events, plays, last item, and
    the level of its last event."""
    events = distinct_events(activity, "userId", "page", "level")
    return events.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min(digits_to_bigint(F.nullif(F.col("userId"), F.lit("")))).alias("user_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == F.lit(PLAY_PAGE)).alias("plays"),
        F.max("itemInSession").alias("max_item"),
        F.max_by("level", F.struct("ts", "itemInSession")).alias("level"),
    ).withColumn("duration_ms", F.col("end_ts") - F.col("start_ts"))


def level_changes(activity: DataFrame) -> DataFrame:
    """Every change of a user's level between consecutive events, ordered by
    (ts, sessionId, itemInSession). A heavy user is split into day blocks ordered in parallel."""
    events = distinct_events(activity.filter(F.col("userId") != F.lit("")), "userId", "level")
    typed = events.select(digits_to_bigint("userId").alias("user_id"), "ts",
                          F.col("sessionId").alias("session_id"),
                          F.col("itemInSession").alias("item_in_session"), "level")
    changes = value_changes(typed, ["user_id"], ["ts", "session_id", "item_in_session"],
                            "level", prev_name="from_level", next_name="to_level")
    return changes.select("user_id", F.col("ts").alias("changed_at"), "session_id",
                          "item_in_session", "from_level", "to_level")


def _loose(c) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched_plays(activity: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays with no exact catalogue match, per (song, artist), with whether a whole-second
    match or a case- and space-insensitive text match exists."""
    plays = distinct_plays(activity, "song", "artist", "length")
    exact = match.catalogue_keys(tracks).select("_k_title", "_k_artist", "_k_duration").distinct()
    missed = plays.join(exact, (plays["song"] == exact["_k_title"])
                        & (plays["artist"] == exact["_k_artist"])
                        & (plays["length"] == exact["_k_duration"]), "left_anti")
    per_length = missed.groupBy("song", "artist", F.floor("length").alias("_sec")).agg(
        F.count(F.lit(1)).alias("_plays"))
    whole = match.catalogue_keys(tracks, match.WHOLE_SECONDS).select(
        F.col("_k_title").alias("song"), F.col("_k_artist").alias("artist"),
        F.col("_k_duration").alias("_sec"), F.lit(True).alias("_whole")).distinct()
    flagged = per_length.join(whole, ["song", "artist", "_sec"], "left")
    per_pair = flagged.groupBy("song", "artist").agg(
        F.sum("_plays").alias("plays"),
        F.coalesce(F.max("_whole"), F.lit(False)).alias("whole_second"))
    loose = tracks.select(_loose(F.col("title")).alias("_ls"),
                          _loose(F.col("artist_name")).alias("_la")).distinct() \
        .withColumn("loose_text", F.lit(True))
    out = per_pair.join(loose, (_loose(per_pair["song"]) == loose["_ls"])
                        & (_loose(per_pair["artist"]) == loose["_la"]), "left")
    return out.select("song", "artist", "plays", "whole_second",
                      F.coalesce("loose_text", F.lit(False)).alias("loose_text"))


def catalogue_conflicts(tracks: DataFrame) -> DataFrame:
    """Artist and song ids whose catalogue files disagree: versions and files per id.

    Two grouped aggregates (per id and version, then per id) count versions with NULL equal
    to NULL."""
    def conflicts(kind: str, key: str, cols: list[str]) -> DataFrame:
        versions = tracks.groupBy(key, *cols).agg(F.count(F.lit(1)).alias("_files"))
        per_id = versions.groupBy(key).agg(F.count(F.lit(1)).alias("versions"),
                                           F.sum("_files").alias("files"))
        return per_id.filter("versions > 1").select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), "versions", "files")

    return conflicts("artist", "artist_id", ["artist_name", "artist_location",
                                             "artist_latitude", "artist_longitude"]) \
        .unionByName(conflicts("song", "song_id", ["title", "artist_id", "year", "duration"]))


def page_daily_counts(activity: DataFrame) -> DataFrame:
    """Per UTC day and page: events, distinct logged-in users and logged-out events."""
    events = distinct_events(activity, "page", "userId", "auth")
    return events.groupBy(tf.utc_date("ts").alias("event_date"), "page").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(listener()).alias("users"),
        F.count_if(F.col("auth") == F.lit("Logged Out")).alias("logged_out"))


def arrival_report(activity: DataFrame) -> DataFrame:
    """Per arrival file: rows, replayed copies, late rows and the greatest lateness in days."""
    per_event = activity.groupBy("source_file", *RAW_PLAY_KEY).agg(
        F.count(F.lit(1)).alias("_n"))
    dated = per_event.withColumn(
        "file_date", F.to_date(F.regexp_extract("source_file", _FILE_DATE, 1))) \
        .withColumn("_late_days", F.datediff("file_date", tf.utc_date("ts")))
    return dated.groupBy("source_file", "file_date").agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("copies"),
        F.sum(F.when(F.col("_late_days") > 0, F.col("_n")).otherwise(0)).alias("late_rows"),
        F.coalesce(F.max(F.when(F.col("_late_days") > 0, F.col("_late_days"))), F.lit(0))
        .cast("int").alias("max_days_late"))


def estimate_listeners(counts: DataFrame, key: str = "song_id", log_entries: int = 13) -> DataFrame:
    """Per ``key``: exact ``plays`` (sum of ``plays``) and ``listeners_estimate``, the distinct
    non-NULL ``listener`` values by a theta sketch of ``2 ** log_entries`` entries: exact while the
    sketch holds every value, and within about 2% beyond."""
    return counts.groupBy(key).agg(
        F.sum("plays").alias("plays"),
        F.theta_sketch_estimate(F.theta_sketch_agg("listener", log_entries))
        .cast("double").alias("listeners_estimate")).fillna(0.0, ["listeners_estimate"])


def session_length_quantiles(activity: DataFrame, accuracy: int = 10_000,
                             quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles of session length in minutes per level of the session's last
    event, over sessions with a user; rank error at most 1/``accuracy`` of the sessions."""
    s = sessions(activity).filter(F.col("user_id").isNotNull())
    agg = s.groupBy("level").agg(
        F.percentile_approx(F.col("duration_ms") / F.lit(60000.0), list(quantiles), accuracy)
        .alias("_q"),
        F.count(F.lit(1)).alias("sessions"))
    q = F.array(*[F.lit(x) for x in quantiles])
    return agg.select("level", F.arrays_zip(q.alias("quantile"), F.col("_q").alias("minutes"))
                      .alias("_z"), "sessions") \
        .select("level", F.explode("_z").alias("_p"), "sessions") \
        .select("level", F.col("_p.quantile").alias("quantile"),
                F.col("_p.minutes").alias("minutes"), "sessions")


def catalogue_match_rate(activity: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per month of play: distinct plays, how many match the catalogue exactly, how many only
    on whole seconds, how many not at all, and the exact share."""
    plays = distinct_plays(activity, "song", "artist", "length")
    exact = match.catalogue_keys(tracks).select(
        F.col("_k_title").alias("song"), F.col("_k_artist").alias("artist"),
        F.col("_k_duration").alias("length"), F.lit(True).alias("_exact")).distinct()
    whole = match.catalogue_keys(tracks, match.WHOLE_SECONDS).select(
        F.col("_k_title").alias("song"), F.col("_k_artist").alias("artist"),
        F.col("_k_duration").alias("_sec"), F.lit(True).alias("_whole")).distinct()
    flagged = plays.withColumn("_sec", F.floor("length")) \
        .join(exact, ["song", "artist", "length"], "left") \
        .join(whole, ["song", "artist", "_sec"], "left")
    t = tf.epoch_ms_to_timestamp("ts")
    return flagged.groupBy(F.year(t).alias("year"), F.month(t).alias("month")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("_exact").isNotNull()).alias("exact"),
        F.count_if(F.col("_exact").isNull() & F.col("_whole").isNotNull())
        .alias("whole_second_only"),
        F.count_if(F.col("_exact").isNull() & F.col("_whole").isNull()).alias("unmatched"),
    ).withColumn("exact_share", F.col("exact") / F.col("plays"))


def _week_start(d: Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_sub(d, F.weekday(d))


def retention_by_first_week(activity: DataFrame) -> DataFrame:
    """Per week of a user's first play and each later week: how many of those users played,
    the cohort's size and the share. Weeks start on Monday (UTC dates)."""
    plays = distinct_plays(activity.filter(F.col("userId") != F.lit("")), "userId")
    weekly = plays.select("userId", _week_start(tf.utc_date("ts")).alias("week")).distinct()
    first = weekly.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    cohorts = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = weekly.join(first, "userId").groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int")
        .alias("week_offset")).agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(cohorts, "cohort_week").withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")).select(
        "cohort_week", "week_offset", "active_users", "cohort_users", "retention")


def song_transitions(activity: DataFrame, tracks: DataFrame) -> DataFrame:
    """How often one song directly follows another within a session: consecutive distinct
    plays by (itemInSession, ts), both resolved to their least matching song id. Only
    neighbouring plays pair up, and a session's plays are ordered within its own group."""
    plays = distinct_plays(activity, "song", "artist", "length")
    resolved = match.resolve_least_song(plays, tracks, how="left")
    w = Window.partitionBy("sessionId").orderBy("itemInSession", "ts")
    pairs = resolved.select("sessionId", F.lag("song_id").over(w).alias("from_song_id"),
                            F.col("song_id").alias("to_song_id"))
    return pairs.filter(F.col("from_song_id").isNotNull() & F.col("to_song_id").isNotNull()) \
        .groupBy("from_song_id", "to_song_id").agg(
            F.count(F.lit(1)).alias("transitions"),
            F.countDistinct("sessionId").alias("sessions"))
