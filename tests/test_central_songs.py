"""Centrality against the exact solution of its equations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import compare
from starloom.plans.central_songs import centrality
from starloom.queries import reports


def exact(nodes: list, steps: dict) -> dict:
    place = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in steps.items():
        w[place[b], place[a]] = n
    total = w.sum(0)
    w = np.where(total > 0, w / np.maximum(total, 1), 1 / len(nodes))
    score = np.linalg.solve(np.eye(len(nodes)) - 0.85 * w, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, score))


def test_a_small_graph_with_a_dead_end_and_an_island(spark):
    steps = {("a", "b"): 3, ("a", "a"): 1, ("b", "c"): 2, ("c", "a"): 1, ("c", "dead"): 5, ("i", "j"): 1, ("j", "i"): 1}
    nodes = ["a", "b", "c", "dead", "i", "j", "never reached"]
    got = centrality(spark.createDataFrame([(n,) for n in nodes], "song string"),
                     spark.createDataFrame([(*k, n) for k, n in steps.items()],
                                           "from_value string, to_value string, n long"))
    assert {r.song: r.score for r in got.collect()} == pytest.approx(exact(nodes, steps), rel=1e-3)


def test_no_songs(spark):
    nothing = spark.createDataFrame([], "from_value string, to_value string, n long")
    assert centrality(nothing.select("from_value"), nothing).collect() == []


def test_job_equals_the_exact_solution(spark, odd):
    plays = compare.duck_rows(odd, """
        SELECT DISTINCT sessionId, ts, itemInSession, lower(trim(song, ' ')), lower(trim(artist, ' ')) FROM activity_log
        WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL ORDER BY 1, 2, 3""")
    steps = Counter((p[3:], q[3:]) for p, q in zip(plays, plays[1:]) if p[0] == q[0])
    want = exact(sorted({p[3:] for p in plays}), steps)
    got = {(r.song, r.artist): r.score for r in reports.central_songs(spark, odd).collect()}
    assert got == pytest.approx(want, rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)


def test_iterations_do_not_deal_out_the_steps_again(spark, monkeypatch):
    plans = []
    checkpoint = type(spark.range(1)).checkpoint

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, *args)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", noted)
    steps = spark.range(300).select((F.col("id") % 60).alias("from_value"), (F.col("id") % 59).alias("to_value"),
                                    F.lit(1).cast("long").alias("n"))
    centrality(spark.range(60), steps)
    initial = plans[-1]
    side = initial[initial.index("SortMergeJoin [from_value"):]
    assert "InMemoryTableScan" in side[:side.index("Exchange")]
