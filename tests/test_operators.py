"""Operators on small hand-built rows, each checked against a brute-force answer."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starloom.operators import match
from starloom.operators.keys import dense_key, ordered_serial, unique_id
from starloom.operators.merge import insert_ignore, pick_per_key, upsert_first_last, upsert_rows
from starloom.operators.sequences import rank_desc_within, value_changes


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else \
        sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ordered_serial_is_gap_free_in_order(spark, partitions):
    rng = random.Random(partitions)
    data = [(rng.randint(0, 50), rng.randint(0, 5), f"r{i}") for i in range(300)]
    data += [(7, 1, "copy"), (7, 1, "copy")]  # identical rows may take either number
    df = spark.createDataFrame(data, "a int, b int, tag string").repartition(5)
    out = ordered_serial(df, ["a", "b"], "n", start=1, partitions=partitions)
    got = sorted((r["n"], r["a"], r["b"]) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, len(data) + 1))
    assert [(g[1], g[2]) for g in got] == sorted((a, b) for a, b, _ in data)


def test_dense_key_binary_order_and_no_gaps(spark):
    pairs = [("b", "X"), ("B", "X"), ("é", "X"), ("a", "Y"), ("a", "X"), ("a", "X"), ("b", "Z")]
    df = spark.createDataFrame(pairs, "City string, Country string")
    out = dense_key(df, ["City", "Country"], "k", start=0)
    expected = sorted(set(pairs), key=lambda p: (p[0].encode(), p[1].encode()))
    assert rows(out, "k", "City", "Country") == [(i, c, n) for i, (c, n) in enumerate(expected)]


def test_unique_id_is_unique(spark):
    df = unique_id(spark.range(1000).repartition(7), "id2")
    assert df.select("id2").distinct().count() == 1000


def test_pick_per_key_nulls_first(spark):
    df = spark.createDataFrame(
        [("k", "b", 2), ("k", None, 9), ("k", "a", 1), ("j", "z", None), ("j", "z", 0)],
        "key string, t string, n int")
    first = pick_per_key(df, ["key"], ["t", "n"], "first")
    last = pick_per_key(df, ["key"], ["t", "n"], "last")
    assert rows(first) == [("j", "z", None), ("k", None, 9)]
    assert rows(last) == [("j", "z", 0), ("k", "b", 2)]


def test_insert_ignore_keeps_existing_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old")], "id int, v string")
    batch = spark.createDataFrame([(1, "new"), (2, "b"), (2, "a")], "id int, v string")
    once = insert_ignore(target, batch, ["id"], ["v"])
    twice = insert_ignore(once, batch, ["id"], ["v"])
    assert rows(once) == [(1, "old"), (2, "a")]
    assert rows(twice) == rows(once)


def test_upsert_first_last_never_reverts(spark):
    schema = "user_id int, name string, level string, ts long"
    early = spark.createDataFrame([(1, "Ann", "free", 10), (1, "Ann", "paid", 20)], schema)
    late = spark.createDataFrame([(1, "Anne", "free", 15), (2, "Bo", "free", 5)], schema)
    empty = spark.createDataFrame([], schema).select(
        "user_id", "name", "level", F.col("ts").alias("_first_ts"), F.col("ts").alias("_last_ts"))
    state = upsert_first_last(empty, early, ["user_id"], ["ts"], ["name"], ["level"])
    merged = upsert_first_last(state, late, ["user_id"], ["ts"], ["name"], ["level"])
    again = upsert_first_last(merged, late, ["user_id"], ["ts"], ["name"], ["level"])
    expected = [(1, "Ann", "paid"), (2, "Bo", "free")]
    assert rows(merged, "user_id", "name", "level") == expected
    assert rows(again, "user_id", "name", "level") == expected


def test_upsert_rows_last_wins(spark):
    target = spark.createDataFrame([(1, "a", 1)], "k int, v string, o int")
    new = spark.createDataFrame([(1, "b", 2), (2, "c", 1)], "k int, v string, o int")
    assert rows(upsert_rows(target, new, ["k"], ["o"])) == [(1, "b", 2), (2, "c", 1)]


def _brute_changes(data):
    out = []
    by_user = {}
    for r in sorted(data, key=lambda r: (r[0], r[1], r[2])):
        by_user.setdefault(r[0], []).append(r)
    for user, evs in by_user.items():
        for prev, cur in zip(evs, evs[1:]):
            if prev[3] != cur[3]:
                out.append((user, cur[1], cur[2], prev[3], cur[3]))
    return sorted(out)


def test_value_changes_match_brute_force_with_a_hot_user(spark):
    rng = random.Random(3)
    day = 86_400_000
    data = []
    for i in range(2000):
        user = 77 if i % 3 else rng.randint(1, 20)  # one user owns most rows
        data.append((user, rng.randint(0, 30) * day + rng.randint(0, day), rng.randint(1, 4),
                     rng.choice(["free", "paid"])))
    df = spark.createDataFrame(data, "user_id long, ts long, session_id long, level string")
    out = value_changes(df, ["user_id"], ["ts", "session_id"], "level")
    got = rows(out, "user_id", "ts", "session_id", "from_value", "to_value")
    assert got == _brute_changes(data)


def test_rank_desc_within_matches_brute_force(spark):
    rng = random.Random(5)
    data = [(rng.randint(1, 3), f"s{i}", rng.randint(1, 10)) for i in range(200)]
    df = spark.createDataFrame(data, "g int, s string, plays int")
    out = rank_desc_within(df, ["g"], "plays")
    expected = sorted((g, s, p, 1 + sum(1 for g2, _, p2 in data if g2 == g and p2 > p))
                      for g, s, p in data)
    assert rows(out, "g", "s", "plays", "rank") == expected


def _tracks(spark):
    return spark.createDataFrame(
        [("S2", "A1", "Song", "Band", 200.5), ("S1", "A9", "Song", "Band", 200.5),
         ("S3", "A1", "Other", "Band", 100.0), ("S4", "A1", "Song", "Band", 200.4)],
        "song_id string, artist_id string, title string, artist_name string, duration double")


def _plays(spark):
    return spark.createDataFrame(
        [(1, "Song", "Band", 200.5), (2, "song", "Band", 200.5), (3, "Other", "Band", 100.4),
         (4, None, None, None)],
        "id int, song string, artist string, length double")


def test_match_tracks_fans_out_and_keeps_misses(spark):
    out = match.match_tracks(_plays(spark), _tracks(spark), "left")
    assert rows(out, "id", "song_id") == [(1, "S1"), (1, "S2"), (2, None), (3, None),
                                          (4, None)]
    inner = match.match_tracks(_plays(spark), _tracks(spark), "inner")
    assert rows(inner, "id", "song_id") == [(1, "S1"), (1, "S2")]


def test_match_whole_seconds_and_rounding(spark):
    floor = match.match_tracks(_plays(spark), _tracks(spark), "inner", match.WHOLE_SECONDS)
    assert rows(floor, "id", "song_id") == [(1, "S1"), (1, "S2"), (1, "S4"), (3, "S3")]
    rounded = match.match_tracks(_plays(spark), _tracks(spark), "inner", match.ROUNDED)
    assert rows(rounded, "id", "song_id") == [(1, "S1"), (1, "S2"), (3, "S3")]


def test_resolve_least_song_never_adds_rows(spark):
    out = match.resolve_least_song(_plays(spark), _tracks(spark))
    assert rows(out, "id", "song_id", "artist_id") == [
        (1, "S1", "A9"), (2, None, None), (3, None, None), (4, None, None)]


def test_listener_estimate_bounds(spark):
    from starloom.plans.reports import estimate_listeners
    # One song heard by 20,000 listeners, one by 49, one by a single listener twice.
    big = spark.range(20_000).select(F.lit("hot").alias("song_id"),
                                     F.col("id").cast("string").alias("listener"),
                                     F.lit(2).cast("bigint").alias("plays"))
    small = spark.range(49).select(F.lit("niche").alias("song_id"),
                                   F.col("id").cast("string").alias("listener"),
                                   F.lit(1).cast("bigint").alias("plays"))
    one = spark.createDataFrame([("solo", "7", 1), ("solo", "7", 1), ("solo", None, 3)],
                                "song_id string, listener string, plays bigint")
    out = {r["song_id"]: (r["plays"], r["listeners_estimate"])
           for r in estimate_listeners(big.unionByName(small).unionByName(one)).collect()}
    assert out["niche"] == (49, 49.0) and out["solo"] == (5, 1.0)
    assert out["hot"][0] == 40_000 and abs(out["hot"][1] - 20_000) <= 0.15 * 20_000


def test_upsert_columns_updates_only_the_named_columns(spark):
    from starloom.operators.merge import upsert_columns
    target = spark.createDataFrame([(1, None, "free"), (2, "Bo", "paid")],
                                   "user_id int, name string, level string")
    rows = spark.createDataFrame([(1, "Ann", "paid"), (3, "Cy", None)],
                                 "user_id int, name string, level string")
    got = sorted(tuple(r) for r in upsert_columns(target, rows, ["user_id"], ["level"]).collect())
    assert got == [(1, None, "paid"), (2, "Bo", "paid"), (3, "Cy", None)]

