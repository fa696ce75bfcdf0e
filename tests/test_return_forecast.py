"""The forecast against what listeners did in the following week."""

from __future__ import annotations

import datetime as dt

import pytest

import compare
from starloom.plans.return_forecast import forecast_returns
from starloom.queries import reports
from starloom.sources import tables

CUT = int(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
CAME_SQL = f"""
SELECT CAST(userId AS BIGINT), max(ts >= {CUT} AND ts < {CUT + 7 * 86_400_000}) FROM activity_log
WHERE page = 'NextSong' AND userId <> '' GROUP BY 1 HAVING min(ts) < {CUT}
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_forecast_beats_a_guess_and_ignores_later_plays(spark, request, which):
    root = request.getfixturevalue(which)
    came = dict(compare.duck_rows(root, CAME_SQL))
    got = {r.user_id: r.probability for r in reports.listener_return_forecast(spark, root).collect()}
    assert set(got) == set(came) and all(0 <= p <= 1 for p in got.values())
    share = sum(came.values()) / len(came)
    error = sum((got[u] - came[u]) ** 2 for u in came) / len(came)
    if len(came) >= 50 and 0 < share < 1:
        assert error <= (1 if len(came) >= 500 else 1.2) * share * (1 - share)
    earlier = forecast_returns(tables.activity(spark, root).filter(f"ts < {CUT}"), dt.date(2025, 1, 1))
    assert {r.user_id: r.probability for r in earlier.collect()} == pytest.approx(got)


def test_without_examples_all_are_alike(spark):
    day = dt.date(1970, 1, 8)
    log = spark.createDataFrame([(1, 1, 5, "NextSong", "7"), (1, 2, 6, "NextSong", ""), (2, 1, 7, "Home", "8")],
                                "sessionId long, itemInSession long, ts long, page string, userId string")
    assert [tuple(r) for r in forecast_returns(log, day).collect()] == [(7, 0.5)]
    assert forecast_returns(log.limit(0), day).collect() == []
