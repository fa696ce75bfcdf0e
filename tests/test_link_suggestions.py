"""Suggested links against comparing every unmatched play with every track."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import compare
from starloom.plans.link_suggestions import _similar_names, suggest_links
from starloom.queries import reports


def pieces(text: str) -> frozenset:
    text = re.sub(" +", " ", text).strip(" ").lower()
    return frozenset(text[i:i + 3] for i in range(max(len(text) - 2, 1)))


def similarity(x: frozenset, y: frozenset) -> float:
    return len(x & y) / len(x | y)


def brute_force(plays: list, tracks: list, least: float) -> dict:
    known = [(pieces(t), pieces(a), (i, t, a)) for i, t, a in tracks if a is not None]
    found = {}
    for song, artist, n in plays:
        s, p = pieces(song), pieces(artist)
        near = [(-min(similarity(s, t), similarity(p, a)), track) for t, a, track in known if p & a and s & t]
        if near and -min(near)[0] >= least:
            found[song, artist] = (n, *min(near)[1], -min(near)[0])
    return found


@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_finds_every_similar_track(spark, request, which):
    root = request.getfixturevalue(which)
    plays = [tuple(r)[:3] for r in reports.unmatched_play_report(spark, root).select("song", "artist", "plays").collect()
             if r.song is not None and r.artist is not None]
    tracks = compare.duck_rows(root, "SELECT DISTINCT song_id, title, artist_name FROM track_files")
    want = brute_force(plays, tracks, 0.7)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.catalogue_link_suggestions(spark, root).collect()}
    assert want and got == want


def test_misspelt_and_short_texts(spark):
    tracks = spark.createDataFrame(
        [("S2", "Ab", "X", 1.0), ("S1", "ab ", "x", 2.0), ("S3", "Slow Morning Train", "The Longest Band", 3.0)],
        "song_id string, title string, artist_name string, duration double").withColumn("artist_id", F.lit("A"))
    plays = [("AB", "x"), ("Slow  Morning Trains", "The Longest Band"), ("Slow", "The Longest Band"), (None, "x")]
    log = spark.createDataFrame([(1, i, i, "NextSong", s, a, 9.0) for i, (s, a) in enumerate(plays)],
                                "sessionId long, itemInSession long, ts long, page string, song string, "
                                "artist string, length double")
    found = suggest_links(log, tracks).select("song", "song_id", "similarity")
    assert sorted(map(tuple, found.collect())) == [("AB", "S1", 1.0), ("Slow  Morning Trains", "S3", 16 / 17)]


@pytest.mark.parametrize("least", [0.2, 0.5, 0.7, 1.0])
def test_all_similar_names_meet(spark, least):
    rng = random.Random(5)
    # Made-up names of few syllables, so that many are close; some are shorter than a sequence.
    words = ("".join(rng.choices(["ka", "lo", "mi", "r", " "], k=rng.randint(1, 7))) for _ in range(150))
    names = sorted({" ".join(w.split()) for w in words})
    played, known = names[::2] + names[1:9], names[1::2]
    found = _similar_names(*(spark.createDataFrame([(n,) for n in side], "a string") for side in (played, known)), least)
    want = {(x, y): similarity(pieces(x), pieces(y)) for x in played for y in known}
    assert {(r.a, r.ta): r.near for r in found.collect()} == {k: v for k, v in want.items() if v >= least}
