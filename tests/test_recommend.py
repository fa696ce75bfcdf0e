"""Song recommendations: what the job promises for every user, on the given tables, and the scores
against a direct computation on a small log made up here."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import compare
from starloom.plans import recommend
from starloom.queries import reports

DAY = dt.date(2025, 1, 1)
PLAYS_SQL = """
SELECT DISTINCT a.sessionId, a.itemInSession, a.ts, CAST(a.userId AS BIGINT) AS user_id, t.song_id
FROM activity_log a JOIN (SELECT title, artist_name, duration, min(song_id) AS song_id FROM track_files GROUP BY ALL) t
  ON t.title = a.song AND t.artist_name = a.artist AND t.duration = a.length
WHERE a.page = 'NextSong' AND a.userId <> ''
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_user_gets_ten_unheard_songs_and_enough_hits(spark, request, which):
    root = request.getfixturevalue(which)
    cut = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000
    heard, later = defaultdict(set), defaultdict(set)
    for _, _, ts, user, song in compare.duck_rows(root, PLAYS_SQL):
        (heard if ts < cut else later)[user].add(song)
    listeners = Counter(song for songs in heard.values() for song in songs)
    popular = sorted(listeners, key=lambda s: (-listeners[s], s))
    got = defaultdict(dict)
    for user, position, song in reports.song_recommendations(spark, root).collect():
        got[user][position] = song
    assert set(got) == set(heard)
    hits = plain = 0
    for user, songs in got.items():
        chosen = set(songs.values())
        assert sorted(songs) == list(range(1, min(10, len(popular) - len(heard[user])) + 1))
        assert len(chosen) == len(songs) and chosen <= set(popular) - heard[user]
        hits += len(chosen & later[user])
        plain += len(set([s for s in popular if s not in heard[user]][:10]) & later[user])
    assert 2 * hits >= plain


def test_later_plays_do_not_matter(spark, small):
    activity = spark.read.parquet(f"{small}/activity_log.parquet")
    tracks = spark.read.parquet(f"{small}/track_files.parquet")
    cut = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000
    rows = [Counter(tuple(r) for r in recommend.recommend_songs(log, tracks, DAY).collect())
            for log in (activity, activity.where(F.col("ts") < cut))]
    assert rows[0] == rows[1]


def test_scores_equal_a_direct_computation(spark, monkeypatch):
    """Few songs and small blocks, so that some users have heard most of the popular ones, and one all."""
    monkeypatch.setattr(recommend, "BLOCK", 6)
    monkeypatch.setattr(recommend, "PRIOR", 3.0)
    draw, songs = random.Random(4), [f"S{i:02}" for i in range(30)]
    log = [(1, i, 1, s) for i, s in enumerate(songs)] + [(2, i, 2, s) for i, s in enumerate(songs[:27])]
    log += [(10 + u, i * 2, u, songs[min(29, int(draw.expovariate(0.2)))]) for u in range(3, 20) for i in range(u)]
    frame = spark.createDataFrame(log, "session long, place long, user_id long, song_id string")
    monkeypatch.setattr(recommend, "learning_plays", lambda *_: frame)
    got = recommend.recommend_songs(frame, frame, DAY, wanted=3).collect()

    near, heard = Counter(), defaultdict(set)
    for s, p, u, song in log:
        heard[u].add(song)
        near.update((song, other) for t, q, _, other in log if s == t and 0 < abs(p - q) <= 4 and song != other)
    total, listeners = Counter(), Counter(song for known in heard.values() for song in known)
    for (song, _), n in near.items():
        total[song] += n
    want = set()
    for user, known in heard.items():
        def score(song):
            own = sum(near[i, song] / (total[i] + 3) for i in known)
            return own + sum(3 / (total[i] + 3) for i in known) * listeners[song] / sum(listeners.values())
        order = sorted(set(listeners) - known, key=lambda s: (-round(score(s), 12), s))
        want |= {(user, i, song) for i, song in enumerate(order[:3], 1)}
    assert {tuple(r) for r in got} == want and 1 not in {u for u, *_ in want}


def test_neighbours_across_the_parts_of_a_session(spark, monkeypatch):
    monkeypatch.setattr(recommend, "SPAN", 5)
    log = [(1, place, place * 7 % 11) for place in range(40) if place % 9] + [(1, 12, 3), (2, 4, 1), (2, 5, 2)]
    want = Counter((a, b) for s, p, a in log for t, q, b in log if s == t and 0 < abs(p - q) <= 4 and a != b)
    near = recommend.neighbours(spark.createDataFrame(log, "session long, place long, song int"))
    assert {(r.song, r.other): r.together for r in near.collect()} == want


def test_suggestions_are_not_dealt_out_one_by_one(spark, small):
    """Each heard song goes to its user as one row with a list; single songs are then not moved again."""
    plan = reports.song_recommendations(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(user_id#\w+, song", plan)
