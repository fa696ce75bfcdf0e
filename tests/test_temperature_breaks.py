"""Breaks against trying every division of a series into segments."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

import compare
from starloom.plans.temperature_breaks import find_breaks, yearly_departures
from starloom.queries import climate

YEARLY_SQL = """
WITH r AS (SELECT DISTINCT dt, City, Country, Latitude, Longitude, AverageTemperature AS t FROM city_temperatures
           WHERE AverageTemperature IS NOT NULL AND NOT isnan(AverageTemperature)),
     d AS (SELECT City, Country, year(dt) AS y, t - avg(t) OVER (PARTITION BY City, Country, month(dt)) AS d FROM r)
SELECT City, Country, y, avg(d) FROM d GROUP BY ALL ORDER BY ALL
"""


def misfit(year, value) -> float:
    return float(np.sum((value - np.polyval(np.polyfit(year - year[0], value, 1), year - year[0])) ** 2))


def every_division(year, value) -> list[int]:
    n = len(value)
    penalty = 3 * np.log(n) * max(np.mean(np.diff(value) ** 2) / 2, 0.01)
    best = []
    for k in range(n // 10):
        for cuts in combinations(range(10, n - 9), k):
            ends = [0, *cuts, n]
            if all(b - a >= 10 for a, b in zip(ends, ends[1:])):
                cost = sum(misfit(year[a:b], value[a:b]) for a, b in zip(ends, ends[1:])) + k * penalty
                best.append((round(cost, 9), k, cuts))
    return list(min(best)[2])


@pytest.mark.parametrize("seed", range(12))
def test_breaks_equal_every_division(seed):
    rng = np.random.default_rng(seed)
    year = np.sort(rng.choice(np.arange(1900, 1945), 34, replace=False))  # with missing years
    value = 0.02 * (year - 1900) + rng.normal(0, 0.3, 34) + 20
    value[rng.integers(8, 26):] += rng.choice([0, 0.6, 1.5, -2])
    assert find_breaks(year, value) == every_division(year, value)


def test_a_moved_station_is_found_and_a_straight_line_has_no_break():
    year = np.arange(1850, 2010)
    assert find_breaks(year, 0.01 * year) == find_breaks(year, np.full(160, 7.0)) == []
    moved = 0.01 * year + np.where(year >= 1931, 2.0, 0)
    assert find_breaks(year, moved) == find_breaks(year, moved + 1000) == [81]
    assert find_breaks(year[:19], moved[72:91]) == []


@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_covers_every_city(spark, request, which):
    root = request.getfixturevalue(which)
    assert compare.diff(yearly_departures(climate._readings(spark, root)).selectExpr(
        "City", "Country", "year", "round(value, 9) + 0.0"), root,
        f"SELECT City, Country, y, round(d, 9) + 0.0 FROM ({YEARLY_SQL.replace('avg(d)', 'avg(d) AS d')})") == ""
    series = defaultdict(list)
    for city, country, year, value in compare.duck_rows(root, YEARLY_SQL):
        series[city, country].append((year, value))
    want = {}
    for name, rows in series.items():
        year, value = map(np.array, zip(*rows))
        cuts = [0, *find_breaks(year, value), len(year)]
        for a, b, c in zip(cuts, cuts[1:], cuts[2:]):
            old, new = (np.polyval(np.polyfit(year[s] - year[b], value[s], 1), 0) for s in (slice(a, b), slice(b, c)))
            want[*name, int(year[b])] = new - old
    got = {(r.city, r.country, r.break_year): r["shift"] for r in climate.temperature_breaks(spark, root).collect()}
    assert got == pytest.approx(want, abs=1e-6)
