"""Erasing users from a stored star, refreshing the climate star and the nearest-place search, on
tables built here (all names and places are made up) and on the small scale."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.operators.nearest import nearest_place
from starloom.plans import climate, erasure
from starloom.plans.climate_refresh import READINGS, main_table, refresh_climate_star
from starloom.plans.erasure import erase_users
from starloom.queries.music import lake_star_build

PLAYS = "songplay_id long, user_id long, level string, year int, month int"
PLAY_ROWS = [(1, 7, "free", 2024, 11), (2, 8, "paid", 2024, 11), (3, None, "free", 2024, 11), (3, None, "free", 2024, 11),
             (4, 8, "paid", 2024, 12), (5, 9, "free", 2025, 1), (6, 7, "paid", None, None), (7, 7, "paid", None, None)]


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
            for d, _, names in os.walk(root) for f in names if f.startswith("part-")}


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def star(spark, scratch):
    plays = spark.createDataFrame(PLAY_ROWS, PLAYS)
    plays.write.partitionBy("year", "month").parquet(f"{scratch}/star/songplays")
    plays.where("user_id is not null").select("user_id", "level").distinct().write.parquet(f"{scratch}/star/users")
    return f"{scratch}/star"


def _stored(spark, star):
    return [_rows(spark.read.parquet(f"{star}/{name}")) for name in ("songplays", "users")]


def test_erasure_rewrites_only_months_of_the_user(spark, star):
    before = _files(star)
    assert erase_users(spark, star, [7]) == [(2024, 11), (None, None)]
    plays, users = _stored(spark, star)
    assert plays == Counter(r for r in PLAY_ROWS if r[1] != 7)
    assert users == Counter([(8, "paid"), (9, "free")])
    after = _files(star)
    untouched = {f for f in before if "month=12" in f or "month=1/" in f}
    assert untouched and all(after[f] == before[f] for f in untouched)
    for name in after:  # nothing is left under another name either
        assert spark.read.parquet(name).where("user_id = 7").isEmpty()
    assert erase_users(spark, star, [7]) == [] and erase_users(spark, star, [12345]) == []
    assert _files(star) == after


def test_plays_are_not_dealt_out_to_find_listed_users(spark, star, monkeypatch):
    plans = []
    monkeypatch.setattr(erasure, "replace_partitions", lambda kept, *_: plans.append(
        kept._jdf.queryExecution().executedPlan().toString()))
    erase_users(spark, star, [7, 7, 8])
    assert len(plans) == 1 and "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_erasing_in_turn_equals_erasing_at_once(spark, star, scratch):
    plays = spark.createDataFrame(PLAY_ROWS, PLAYS)
    plays.write.partitionBy("year", "month").parquet(f"{scratch}/other/songplays")
    spark.read.parquet(f"{star}/users").write.parquet(f"{scratch}/other/users")
    erase_users(spark, star, [7])
    erase_users(spark, star, [8])
    erase_users(spark, f"{scratch}/other", spark.createDataFrame([(8,), (7,), (7,), (None,)], "user_id long"))
    assert _stored(spark, star) == _stored(spark, f"{scratch}/other")
    erase_users(spark, star, [9])
    plays, users = _stored(spark, star)
    assert set(plays) == {(3, None, "free", 2024, 11)} and not users


def test_erasure_keeps_ids_and_other_tables_of_the_lake_star(spark, small, scratch):
    lake_star_build(spark, small, f"{scratch}/lake")
    plays = _rows(spark.read.parquet(f"{scratch}/lake/songplays"))
    others = {k: v for k, v in _files(f"{scratch}/lake").items() if "/songplays/" not in k and "/users/" not in k}
    erase_users(spark, f"{scratch}/lake", [77])
    user = spark.read.parquet(f"{scratch}/lake/songplays").columns.index("user_id")
    left = _rows(spark.read.parquet(f"{scratch}/lake/songplays"))
    assert left == Counter({r: n for r, n in plays.items() if r[user] != 77}) and left != plays
    assert others.items() <= _files(f"{scratch}/lake").items()


# --- climate refresh ----------------------------------------------------------------------

def _reading(year, month, city, country, degrees):
    return (dt.date(year, month, 1), degrees, 0.1, city, country, "1.0N", "2.0E")


FIRST = [_reading(1900, 1, "Obe", "Landa", 1.0), _reading(1900, 1, "Obe", "Landa", 1.0), _reading(1901, 1, "Udo", "Landb", 2.0)]
SECOND = [_reading(1901, 2, "Ado", "Landa", 3.0), _reading(1902, 1, "Obe", "Landa", None), _reading(1902, 1, None, "Landa", 4.0)]
PLACES = [("la", "Obe", 10.0), ("la", "Ado", 20.0), ("lb", "Udo", 30.0), ("la", "Ado", 21.5)]


@pytest.fixture()
def inputs(spark):
    def places(rows):
        return spark.createDataFrame([(*r, 1.0, 2.0) for r in rows],
                                     "Country string, AccentCity string, Population double, Latitude double, Longitude double")
    codes = spark.createDataFrame([("LA", "Landa"), ("LB", "Landb")], "Code string, Name string")
    return (lambda rows: spark.createDataFrame(rows, READINGS)), places, codes


def _named(spark, star):
    """The star's tables with city names instead of keys."""
    keys = spark.read.parquet(f"{star}/city_keys")
    names = keys.select("city_key", F.col("city").alias("_city"), F.col("country").alias("_country"))
    by_name = lambda df: _rows(df.join(names, "city_key").drop("city_key"))
    return (by_name(main_table(spark, star)), by_name(spark.read.parquet(f"{star}/city_table")),
            _rows(spark.read.parquet(f"{star}/time_table")))


def test_deliveries_equal_one_build_and_keep_keys(spark, scratch, inputs):
    readings, places, codes = inputs
    star, whole = f"{scratch}/star", f"{scratch}/whole"
    refresh_climate_star(star, readings(FIRST), places(PLACES), codes)
    keys = _rows(spark.read.parquet(f"{star}/city_keys"))
    assert keys == Counter([(0, "Obe", "Landa"), (1, "Udo", "Landb")])
    assert refresh_climate_star(star, readings(SECOND), places(PLACES), codes) == [1901, 1902]
    assert _rows(spark.read.parquet(f"{star}/city_keys")) == keys + Counter([(2, None, "Landa"), (3, "Ado", "Landa")])
    refresh_climate_star(whole, readings(FIRST + SECOND), places(PLACES), codes)
    assert _named(spark, star) == _named(spark, whole)

    data = readings(FIRST + SECOND)
    once = climate.city_keys(data)
    population = climate.population_staged(places(PLACES), codes, once)
    built = climate.main_table(climate.temperature_staged(data, once), population)
    without_key = lambda df: _rows(df.select("date", "temperature", "population"))
    assert without_key(main_table(spark, star)) == without_key(built)


def test_a_repeated_delivery_writes_nothing(spark, scratch, inputs):
    readings, places, codes = inputs
    star = f"{scratch}/star"
    refresh_climate_star(star, readings(FIRST), places(PLACES), codes)
    refresh_climate_star(star, readings(SECOND), places(PLACES), codes)
    before = _files(star)
    for rows in (FIRST, SECOND, FIRST[:1], []):
        assert refresh_climate_star(star, readings(rows), places(PLACES), codes) == []
    assert _files(star) == before


def test_changed_populations_reach_earlier_years(spark, scratch, inputs):
    readings, places, codes = inputs
    star, whole = f"{scratch}/star", f"{scratch}/whole"
    refresh_climate_star(star, readings(FIRST), places(PLACES), codes)
    newer = [("la", "Obe", 11.0), *PLACES[1:2]]
    assert refresh_climate_star(star, readings([]), places(newer), codes) == [1900, 1901]
    refresh_climate_star(whole, readings(FIRST), places(newer), codes)
    assert _named(spark, star) == _named(spark, whole)
    assert main_table(spark, star).where("year(date) = 1901").isEmpty()  # its only city lost its population


# --- nearest place --------------------------------------------------------------------------

def _km(a, b):
    (p, q), (r, s) = [[math.radians(x) for x in point] for point in (a, b)]
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("count", [0, 1, 400])
def test_nearest_place_equals_brute_force(spark, count):
    draw = random.Random(count)
    places = [(draw.choice([draw.uniform(-90, 90), draw.gauss(50, 0.1)]), draw.choice([draw.uniform(-180, 180), 179.9]),
               f"p{i}", draw.randint(1, 3)) for i in range(count)]
    places += places[:40] + [(90.0, 10.0, "pole", 5), (90.0, -170.0, "pole too", 6), (0.0, 1.0, "east", 2),
                             (0.0, -1.0, "west", 2), (0.0, -1.0, "west again", 1)] * (count > 1)
    points = [(90.0, 0.0), (-90.0, 5.0), (0.0, 0.0), (0.0, 180.0), (0.0, -180.0), (50.0, 179.99), (None, 1.0)]
    points += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    near = nearest_place(spark.createDataFrame(points + points[:2], "lat double, lon double"),
                         spark.createDataFrame(places, "lat double, lon double, name string, size int"),
                         [-F.col("size"), F.col("name")])
    got = {(r.lat, r.lon): r.nearest for r in near.collect()}
    assert near.count() == len(points) and set(got) == set(points)
    for point, found in got.items():
        if point[0] is None or not places:
            assert found is None
            continue
        best = min(places, key=lambda p: (round(_km(point, p[:2]), 6), -p[3], p[2]))
        assert (found.name, found.size) == best[2:]
        assert found.distance_km == pytest.approx(_km(point, best[:2]), abs=1e-6)
