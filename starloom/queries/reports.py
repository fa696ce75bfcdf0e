"""Listening report jobs: each reads the raw tables from a folder and runs the report of
``starloom.plans.reports``. The ``*_SQL`` constants state the same results in plain SQL over
the raw tables; the test suite compares both."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import central_songs as centrality
from starloom.plans import link_suggestions, recommend, return_forecast
from starloom.plans import reports as plans
from starloom.plans import user_history as history
from starloom.session import new_workspace
from starloom.sinks.files import reload_staging
from starloom.sources import tables


def _activity(spark: SparkSession, root: str) -> DataFrame:
    return tables.activity(spark, root)


def song_monthly_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per song and month, ranked within the month by plays."""
    return plans.monthly_song_ranking(_activity(spark, root), tables.tracks(spark, root))


def artist_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: plays, listeners, distinct songs, first and last play time (epoch ms)."""
    return plans.artist_play_counts(_activity(spark, root), tables.tracks(spark, root))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and level: distinct logged-in users and plays."""
    return plans.daily_active_users(_activity(spark, root))


def plays_by_hour_level(spark: SparkSession, root: str) -> DataFrame:
    """Plays per UTC hour of day and level, with the level's share of the hour."""
    return plans.plays_by_hour_level(_activity(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per listening session with its user, start, end, duration, events and plays."""
    return plans.sessions(_activity(spark, root)).select(
        "session_id", "user_id", "start_ts", "end_ts", "duration_ms", "events", "plays",
        "max_item")


def user_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a user's subscription level between consecutive events."""
    return plans.level_changes(_activity(spark, root))


def unmatched_play_report(spark: SparkSession, root: str) -> DataFrame:
    """Plays without an exact catalogue match, with the near matches that explain why."""
    return plans.unmatched_plays(_activity(spark, root), tables.tracks(spark, root))


def catalogue_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Artist and song ids whose catalogue files disagree."""
    return plans.catalogue_conflicts(tables.tracks(spark, root))


def page_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and page: events, distinct logged-in users and logged-out events."""
    return plans.page_daily_counts(_activity(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival file: rows, replayed copies, late rows and the greatest lateness."""
    return plans.arrival_report(_activity(spark, root))


def approx_song_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners per song, estimated (exact for small songs); plays are exact."""
    counts = plans.listener_play_counts(_activity(spark, root), tables.tracks(spark, root))
    return plans.estimate_listeners(counts, "song_id")


def approx_session_quantiles(spark: SparkSession, root: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of session length in minutes per level."""
    return plans.session_length_quantiles(_activity(spark, root), accuracy)


def catalogue_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per month: plays matched exactly, only on whole seconds, or not at all."""
    return plans.catalogue_match_rate(_activity(spark, root), tables.tracks(spark, root))


_DISTINCT_PLAYS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts) AS _r
               FROM activity_log WHERE page = 'NextSong') WHERE _r = 1
"""

_DISTINCT_EVENTS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession, ts) AS _r
               FROM activity_log) WHERE _r = 1
"""

_RESOLVED_SQL = f"""
SELECT p.*, m.song_id, m.artist_id FROM ({_DISTINCT_PLAYS_SQL}) p
JOIN (SELECT title, artist_name, duration, min(song_id) AS song_id,
             arg_min(artist_id, song_id) AS artist_id
      FROM track_files GROUP BY title, artist_name, duration) m
  ON m.title = p.song AND m.artist_name = p.artist AND m.duration = p.length
"""

_UTC_TS_SQL = "make_timestamp((ts // 1000) * 1000000)"

SONG_MONTHLY_RANKING_SQL = f"""
SELECT year, month, song_id, plays, listeners,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY plays DESC) AS INTEGER) AS rank
FROM (SELECT CAST(year({_UTC_TS_SQL}) AS INTEGER) AS year,
             CAST(month({_UTC_TS_SQL}) AS INTEGER) AS month, song_id, count(*) AS plays,
             count(DISTINCT NULLIF(userId, '')) AS listeners
      FROM ({_RESOLVED_SQL}) GROUP BY ALL)
"""

ARTIST_PLAY_COUNTS_SQL = f"""
SELECT artist_id, count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners,
       count(DISTINCT song_id) AS songs, min(ts) AS first_play, max(ts) AS last_play
FROM ({_RESOLVED_SQL}) GROUP BY artist_id
"""

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST({_UTC_TS_SQL} AS DATE) AS activity_date, level,
       count(DISTINCT userId) AS active_users, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM ({_DISTINCT_EVENTS_SQL}) WHERE userId <> '' GROUP BY ALL
"""

PLAYS_BY_HOUR_LEVEL_SQL = f"""
SELECT hour, level, plays, plays / sum(plays) OVER (PARTITION BY hour) AS share
FROM (SELECT CAST(hour({_UTC_TS_SQL}) AS INTEGER) AS hour, level, count(*) AS plays
      FROM ({_DISTINCT_PLAYS_SQL}) GROUP BY ALL)
"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId AS session_id, min(TRY_CAST(NULLIF(userId, '') AS BIGINT)) AS user_id,
       min(ts) AS start_ts, max(ts) AS end_ts, max(ts) - min(ts) AS duration_ms,
       count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       max(itemInSession) AS max_item
FROM ({_DISTINCT_EVENTS_SQL}) GROUP BY sessionId
"""

USER_LEVEL_CHANGES_SQL = f"""
SELECT user_id, ts AS changed_at, sessionId AS session_id, itemInSession AS item_in_session,
       prev AS from_level, level AS to_level
FROM (SELECT CAST(userId AS BIGINT) AS user_id, ts, sessionId, itemInSession, level,
             lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession) AS prev
      FROM ({_DISTINCT_EVENTS_SQL}) WHERE userId <> '')
WHERE prev IS NOT NULL AND prev <> level
"""

UNMATCHED_PLAY_REPORT_SQL = f"""
WITH p AS ({_DISTINCT_PLAYS_SQL}),
m AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM track_files t WHERE t.title = p.song
      AND t.artist_name = p.artist AND t.duration = p.length))
SELECT song, artist, count(*) AS plays,
       bool_or(EXISTS (SELECT 1 FROM track_files t WHERE t.title = m.song
               AND t.artist_name = m.artist AND floor(t.duration) = floor(m.length)))
         AS whole_second,
       bool_or(EXISTS (SELECT 1 FROM track_files t
               WHERE lower(regexp_replace(t.title, '^\\s+|\\s+$', '', 'g'))
                     = lower(regexp_replace(m.song, '^\\s+|\\s+$', '', 'g'))
                 AND lower(regexp_replace(t.artist_name, '^\\s+|\\s+$', '', 'g'))
                     = lower(regexp_replace(m.artist, '^\\s+|\\s+$', '', 'g'))))
         AS loose_text
FROM m GROUP BY song, artist
"""

CATALOGUE_CONFLICTS_SQL = """
SELECT 'artist' AS kind, artist_id AS id, count(*) AS versions, sum(n) AS files FROM (
  SELECT artist_id, count(*) AS n FROM track_files
  GROUP BY artist_id, artist_name, artist_location, artist_latitude, artist_longitude)
GROUP BY artist_id HAVING count(*) > 1
UNION ALL
SELECT 'song', song_id, count(*), sum(n) FROM (
  SELECT song_id, count(*) AS n FROM track_files GROUP BY song_id, title, artist_id, year, duration)
GROUP BY song_id HAVING count(*) > 1
"""

PAGE_DAILY_COUNTS_SQL = f"""
SELECT CAST({_UTC_TS_SQL} AS DATE) AS event_date, page, count(*) AS events,
       count(DISTINCT NULLIF(userId, '')) AS users,
       count(*) FILTER (WHERE auth = 'Logged Out') AS logged_out
FROM ({_DISTINCT_EVENTS_SQL}) GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT source_file,
       CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events\\.json$', 1) AS DATE)
         AS file_date,
       count(*) AS rows, count(*) - count(DISTINCT (sessionId, itemInSession, ts)) AS copies,
       count(*) FILTER (WHERE CAST({_UTC_TS_SQL} AS DATE) < CAST(regexp_extract(source_file,
         '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events\\.json$', 1) AS DATE)) AS late_rows,
       CAST(coalesce(max(date_diff('day', CAST({_UTC_TS_SQL} AS DATE), CAST(regexp_extract(
         source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events\\.json$', 1) AS DATE)))
         FILTER (WHERE CAST({_UTC_TS_SQL} AS DATE) < CAST(regexp_extract(source_file,
         '(\\d{{4}}-\\d{{2}}-\\d{{2}})-events\\.json$', 1) AS DATE)), 0) AS INTEGER)
         AS max_days_late
FROM activity_log GROUP BY source_file
"""

CATALOGUE_MATCH_RATE_SQL = f"""
WITH p AS ({_DISTINCT_PLAYS_SQL}),
f AS (SELECT p.ts,
             EXISTS (SELECT 1 FROM track_files t WHERE t.title = p.song
                     AND t.artist_name = p.artist AND t.duration = p.length) AS e,
             EXISTS (SELECT 1 FROM track_files t WHERE t.title = p.song
                     AND t.artist_name = p.artist AND floor(t.duration) = floor(p.length)) AS w
      FROM p)
SELECT CAST(year({_UTC_TS_SQL}) AS INTEGER) AS year, CAST(month({_UTC_TS_SQL}) AS INTEGER) AS month,
       count(*) AS plays, count(*) FILTER (WHERE e) AS exact,
       count(*) FILTER (WHERE NOT e AND w) AS whole_second_only,
       count(*) FILTER (WHERE NOT e AND NOT w) AS unmatched,
       count(*) FILTER (WHERE e) / count(*) AS exact_share
FROM f GROUP BY ALL
"""


def user_retention_by_first_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly listening retention of users grouped by the week of their first play."""
    return plans.retention_by_first_week(_activity(spark, root))


USER_RETENTION_BY_FIRST_WEEK_SQL = f"""
WITH w AS (SELECT DISTINCT userId, date_trunc('week', CAST({_UTC_TS_SQL} AS DATE)) AS week
           FROM ({_DISTINCT_PLAYS_SQL}) WHERE userId <> ''),
f AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
c AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY cohort_week)
SELECT CAST(f.cohort_week AS DATE) AS cohort_week,
       CAST(date_diff('day', f.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
       count(*) AS active_users, c.cohort_users, count(*) / c.cohort_users AS retention
FROM w JOIN f USING (userId) JOIN c USING (cohort_week)
GROUP BY f.cohort_week, w.week, c.cohort_users
"""


def song_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often one song directly follows another within a listening session."""
    return plans.song_transitions(_activity(spark, root), tables.tracks(spark, root))


SONG_TRANSITIONS_SQL = f"""
WITH r AS ({_DISTINCT_PLAYS_SQL}),
m AS (SELECT title, artist_name, duration, min(song_id) AS song_id FROM track_files GROUP BY ALL),
p AS (SELECT r.sessionId, m.song_id,
             lag(m.song_id) OVER (PARTITION BY r.sessionId ORDER BY r.itemInSession, r.ts) AS prev
      FROM r LEFT JOIN m ON m.title = r.song AND m.artist_name = r.artist
                        AND m.duration = r.length)
SELECT prev AS from_song_id, song_id AS to_song_id, count(*) AS transitions,
       count(DISTINCT sessionId) AS sessions
FROM p WHERE prev IS NOT NULL AND song_id IS NOT NULL GROUP BY prev, song_id
"""


def listening_dashboard(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the dashboard table of plays, listeners and hours by month, region and level, with
    every subtotal, and return it."""
    out = target or f"{new_workspace(spark, 'dashboard')}/listening"
    return reload_staging(plans.listening_dashboard(_activity(spark, root)), out)


LISTENING_DASHBOARD_SQL = f"""
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                 CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(level) = 0 THEN 'level' END) AS grouped_by,
       month, region, level, count(*) AS plays, count(DISTINCT NULLIF(userId, '')) AS listeners,
       sum(CASE WHEN length IS NULL OR isnan(length) THEN 0 ELSE length END) / 3600 AS hours
FROM (SELECT *, CAST(date_trunc('month', {_UTC_TS_SQL}) AS DATE) AS month,
             trim(string_split(location, ',')[-1], ' ') AS region FROM ({_DISTINCT_PLAYS_SQL}))
GROUP BY CUBE (month, region, level)
"""


def peak_concurrent_plays(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, the most songs playing at the same moment and when that was first reached."""
    return plans.peak_concurrent_plays(_activity(spark, root))


PEAK_CONCURRENT_PLAYS_SQL = f"""
WITH p AS (SELECT ts, ts + 1000 * CAST(floor(length) AS BIGINT) AS stop FROM ({_DISTINCT_PLAYS_SQL})
           WHERE length >= 1 AND isfinite(length)),
s AS (SELECT t, sum(d) AS d, max(d) AS starts
      FROM (SELECT ts AS t, 1 AS d FROM p UNION ALL SELECT stop, -1 FROM p) GROUP BY t),
r AS (SELECT t, starts, CAST(sum(d) OVER (ORDER BY t) AS BIGINT) AS n FROM s)
SELECT CAST(make_timestamp(t * 1000) AS DATE) AS activity_date, n AS peak_plays, t AS peak_at
FROM r WHERE starts = 1
QUALIFY row_number() OVER (PARTITION BY activity_date ORDER BY n DESC, t) = 1
"""


def song_recommendations(spark: SparkSession, root: str, before: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """Ten songs for each user that the user has not heard yet, learned from all plays before a day."""
    return recommend.recommend_songs(_activity(spark, root), tables.tracks(spark, root), before)


def user_history_build(spark: SparkSession, root: str) -> DataFrame:
    """Store every version of each user with its period; return the plays with the version that held."""
    activity = _activity(spark, root)
    stored = reload_staging(history.user_history(activity),
                            f"{new_workspace(spark, 'user_history')}/user_history")
    return history.versions_of_plays(activity, stored)


USER_HISTORY_BUILD_SQL = """
WITH e AS (SELECT DISTINCT sessionId, itemInSession, ts, CAST(userId AS BIGINT) AS user_id, page, level,
                  {'f': firstName, 'l': lastName, 'g': gender, 'v': level} AS state
           FROM activity_log WHERE userId <> ''),
     marked AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(state) OVER w IS NOT DISTINCT FROM state
                               THEN 0 ELSE 1 END AS begins
                FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)),
     numbered AS (SELECT *, CAST(sum(begins) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS INT)
                            AS version FROM marked),
     versions AS (SELECT user_id, version, min(ts) AS valid_from,
                         lead(min(ts)) OVER (PARTITION BY user_id ORDER BY version) AS valid_to
                  FROM numbered GROUP BY user_id, version)
SELECT sessionId AS session_id, itemInSession AS item_in_session, ts, user_id, version, valid_from, valid_to, level
FROM numbered JOIN versions USING (user_id, version) WHERE page = 'NextSong'
"""


def central_songs(spark: SparkSession, root: str) -> DataFrame:
    """How central each song is to listening, from which songs lead to which."""
    return centrality.central_songs(_activity(spark, root))


def catalogue_link_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The most similar track for each song that was played but isn't in the catalogue as written."""
    return link_suggestions.suggest_links(_activity(spark, root), tables.tracks(spark, root))


def listener_return_forecast(spark: SparkSession, root: str, day: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """The probability that each listener plays a song in the week from ``day``."""
    return return_forecast.forecast_returns(_activity(spark, root), day)
