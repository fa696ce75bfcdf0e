"""Column functions: epoch time, weekday numberings, local time text, typing raw text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import time as tf
from starloom.functions.conform import activity_violation, type_export
from starloom.functions.ids import play_hash_id
from starloom.schemas import ACTIVITY_RAW, EXPORT_RAW


def test_epoch_to_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(1735516799999,), (1735516800000,)], "ts long")
    out = df.select(tf.epoch_ms_to_timestamp("ts").alias("t"),
                    *tf.time_parts(tf.epoch_ms_to_timestamp("ts"), tf.SUNDAY1)).collect()
    assert out[0]["t"] == dt.datetime(2024, 12, 29, 23, 59, 59)
    assert (out[0]["hour"], out[0]["weekday"], out[0]["week"]) == (23, 1, 52)
    # 2024-12-30 is a Monday and starts ISO week 1; the calendar year stays 2024.
    assert (out[1]["day"], out[1]["week"], out[1]["year"], out[1]["weekday"]) == (30, 1, 2024, 2)


def test_weekday_conventions(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 29),), (dt.date(2024, 12, 30),)], "d date")
    out = df.select(*[tf.weekday("d", c).alias(c) for c in tf.WEEKDAY_CONVENTIONS]).collect()
    assert [tuple(r) for r in out] == [(6, 1, 0), (0, 2, 1)]


def test_local_time_follows_daylight_saving(spark):
    # 2024-07-01 12:00:00.999 UTC and 2024-12-01 12:00:00 UTC
    df = spark.createDataFrame([(1719835200999,), (1733054400000,)], "ts long")
    out = [r[0] for r in df.select(tf.local_time_text("ts", "America/New_York")).collect()]
    assert out == ["2024-07-01 08:00:00", "2024-12-01 07:00:00"]


def test_play_hash_id(spark):
    df = spark.createDataFrame([(42, dt.datetime(2024, 10, 1, 8, 5, 9))],
                               "s long, t timestamp_ntz")
    import hashlib
    assert df.select(play_hash_id("s", "t")).first()[0] == \
        hashlib.md5(b"422024-10-01 08:05:09").hexdigest()


def test_type_export_parses_text(spark):
    values = ["Band", "Logged In", "Ann", "F", "3", "Lee", "200.5", "free", "Town, ST", "PUT",
              "NextSong", "1.66980E+12", "12", "Song", "200", "1.72774E+12", "77"]
    odd = ["A", "Logged In", None, None, "", None, "abc", "paid", None, "GET", "Home",
           "", "x", None, "", "1.5E+00", ""]
    df = spark.createDataFrame([tuple(values), tuple(odd)], EXPORT_RAW)
    out = type_export(df).collect()
    assert out[0]["ts"] == 1727740000000 and out[0]["registration"] == 1669800000000
    assert (out[0]["item_in_session"], out[0]["session_id"], out[0]["status"],
            out[0]["user_id"], out[0]["length"]) == (3, 12, 200, 77, 200.5)
    assert out[0]["location"] == "Town, ST"
    assert (out[1]["item_in_session"], out[1]["length"], out[1]["session_id"],
            out[1]["user_id"], out[1]["registration"]) == (None, None, None, None, None)
    assert out[1]["ts"] == 2  # 1.5 rounds half up


def test_activity_violations(spark):
    base = dict(artist="A", auth="Logged In", firstName="F", gender="F", itemInSession=0,
                lastName="L", length=1.0, level="free", location="X", method="PUT",
                page="NextSong", registration=1.0, sessionId=1, song="S", status=200, ts=1,
                userAgent="u", userId="7", source_file="f")
    cases = [base, {**base, "userId": ""}, {**base, "userId": "7a"}, {**base, "song": None},
             {**base, "page": "Home", "song": None}, {**base, "ts": None}]
    df = spark.createDataFrame([tuple(c[f.name] for f in ACTIVITY_RAW.fields) for c in cases],
                               ACTIVITY_RAW)
    reasons = [r[0] for r in df.select(activity_violation(df)).collect()]
    assert reasons == [None, None, "userId is not a decimal number", "play without song", None,
                       "ts is null"]


def test_command_line_lists_every_job():
    from starloom.__main__ import jobs
    found = jobs()
    assert {"lake_star_build", "users_current", "song_monthly_ranking", "city_keys",
            "lookup_tables_build", "custom_select_load"} <= set(found)
    assert "build_climate_star" not in found  # needs an output folder
