"""Breaks in the yearly temperature of cities: years from which on a series follows another line,
as after a moved station."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_YEARS = 10  # values in a segment
PENALTY = 3.0
LEAST_VARIANCE = 0.01


def yearly_departures(readings: DataFrame) -> DataFrame:
    """Mean departure of each year's readings from the city's usual temperature of their month.

    Readings are summed by month first, so a city with most of the rows is no single task's work."""
    valid = readings.select("dt", "City", "Country", "Latitude", "Longitude", "AverageTemperature").distinct().where(
        F.col("AverageTemperature").isNotNull() & ~F.isnan("AverageTemperature"))
    monthly = valid.groupBy("City", "Country", F.year("dt").alias("year"), F.month("dt").alias("month")).agg(
        F.sum("AverageTemperature").alias("total"), F.count("*").alias("n"))
    usual = monthly.groupBy("City", "Country", "month").agg((F.sum("total") / F.sum("n")).alias("usual"))
    return monthly.join(usual, ["City", "Country", "month"]).groupBy("City", "Country", "year").agg(
        (F.sum(F.col("total") - F.col("n") * F.col("usual")) / F.sum("n")).alias("value"))


def _line(year: np.ndarray, value: np.ndarray) -> tuple[float, float]:
    """Slope and start of the least-squares line through values by year."""
    x = year - year.mean()
    slope = float(x @ value / (x @ x))
    return slope, float(value.mean() - slope * year.mean())


def _misfits(year: np.ndarray, value: np.ndarray, end: int) -> np.ndarray:
    """Squared distance from their own line of the values ``i`` to ``end``, for every start ``i``."""
    x, y = (year[:end] - year[end - 1])[::-1], value[:end][::-1]
    n = np.arange(1, end + 1)
    sx, sy = np.cumsum(x), np.cumsum(y)
    xx, xy, yy = (np.cumsum(a * b) - s * t / n for a, b, s, t in ((x, x, sx, sx), (x, y, sx, sy), (y, y, sy, sy)))
    return np.maximum(yy - xy ** 2 / np.maximum(xx, 0.5), 0)[::-1]


def find_breaks(year: np.ndarray, value: np.ndarray) -> list[int]:
    """Positions at which a new segment begins, so that the squared distances from the segments'
    lines and a penalty for each break are least; of equal solutions the one with fewest, then
    earliest breaks. ``year`` is ascending."""
    n = len(value)
    if n < 2 * LEAST_YEARS:
        return []
    year, value = year.astype(float), value - value.mean()
    penalty = PENALTY * np.log(n) * max(float(np.mean(np.diff(value) ** 2)) / 2, LEAST_VARIANCE)
    best: dict[int, tuple[float, list[int]]] = {}
    for end in range(LEAST_YEARS, n + 1):
        misfit = _misfits(year, value, end)
        options = [(float(misfit[0]), [])]
        options += [(best[i][0] + float(misfit[i]) + penalty, [*best[i][1], i])
                    for i in range(LEAST_YEARS, end - LEAST_YEARS + 1)]
        least = min(cost for cost, _ in options) + 1e-9
        best[end] = min((o for o in options if o[0] <= least), key=lambda o: (len(o[1]), o[1]))
    return best[n][1]


def _breaks_of_city(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("year")
    year, value = series["year"].to_numpy(), series["value"].to_numpy()
    cuts, rows = [0, *find_breaks(year, value), len(year)], []
    for a, b, c in zip(cuts, cuts[1:], cuts[2:]):
        (slope, start), (old_slope, old_start) = _line(year[b:c], value[b:c]), _line(year[a:b], value[a:b])
        rows.append((series["City"].iat[0], series["Country"].iat[0], int(year[b]),
                     (slope - old_slope) * year[b] + start - old_start))
    return pd.DataFrame(rows, columns=["city", "country", "break_year", "shift"])


def temperature_breaks(readings: DataFrame) -> DataFrame:
    """One row per break: the first year of the new line, and how far it lies above the old one then.

    A city has one value a year, so each group is small."""
    return yearly_departures(readings).groupBy("City", "Country").applyInPandas(
        _breaks_of_city, "city string, country string, break_year int, shift double")
