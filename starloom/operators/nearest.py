"""The nearest of many places on a sphere, found in growing grid cells.

Places are points in space on a sphere of radius 1, cut into cubes. If a point has a place within the
length of a cube's side, that place lies in the point's own cube or one next to it; only points that
found none go on to cubes four times as wide. In space, poles and the 180th meridian are places like
all others. Each round is an equi-join on the cube, so no point meets all places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
SIDES = (0.002, 0.008, 0.032, 0.128, 0.512, 2.048)  # from 13 km to the whole sphere
_SAME_KM = 6  # decimals of a kilometre that make distances equal


def _haversine(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The squared sine of half the angle between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    return half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)


def _cube(lat: Column, lon: Column, side: float) -> list[Column]:
    """Which cube a point lies in, along each axis."""
    flat = F.cos(F.radians(lat))
    axes = (flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), F.sin(F.radians(lat)))
    return [F.floor((a + 1) / side).cast("long") for a in axes]


def _number(axes: list[Column]) -> Column:
    """One number for a cube; axes have up to 1,000 cubes and may be one off at both ends."""
    x, y, z = axes
    return ((x + 1) * 2048 + y + 1) * 2048 + z + 1


def nearest_place(points: DataFrame, places: DataFrame, prefer: Sequence[Column], name: str = "nearest") -> DataFrame:
    """Add ``name``: the nearest row of ``places`` as a struct of its columns and ``distance_km``.

    Both tables need ``lat`` and ``lon`` in degrees and within their range. Among equally near places
    the first by ``prefer``, ascending columns of ``places``, wins. Points without coordinates, and
    all points if there are no places, get null. Points are told apart by all their columns, so copies
    of one come back once."""
    # Of places at one spot only the preferred one can win, however many there are.
    rank = F.struct(*[c.alias(f"p{i}") for i, c in enumerate(prefer)])
    spots = places.withColumn("_rank", rank).groupBy("lat", "lon").agg(
        F.min("_rank").alias("_rank"), F.min_by(F.struct(*places.columns), F.col("_rank")).alias("_place"))
    spots = spots.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "_rank", "_place")
    columns = points.columns
    found = points.distinct().withColumn("_best", F.lit(None).cast(
        f"struct<near:double,rank:{spots.schema['_rank'].dataType.simpleString()},distance_km:double,half:double,"
        f"place:{spots.schema['_place'].dataType.simpleString()}>"))
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    for i, side in enumerate(SIDES):
        # Half the chord to the nearest place so far, against that to the edge of the last cubes.
        open_ = located & (F.lit(i == 0) | F.col("_best").isNull()
                           | (F.sqrt(F.col("_best.half")) * 2 > SIDES[i - 1] * (1 - 1e-9)))
        x, y, z = _cube(F.col("lat"), F.col("lon"), side)
        steps = F.array(*[F.lit(d) for d in range(27)])
        cubes = F.transform(steps, lambda d: _number([x + F.floor(d / 9) - 1, y + F.floor(d / 3) % 3 - 1, z + d % 3 - 1]))
        none = F.array(-1 - F.abs(F.xxhash64(*columns) % 1_000_000_000))  # spread, and no cube's number
        asked = found.withColumn("_cube", F.explode(F.when(open_, cubes).otherwise(none)))
        met = asked.join(spots.withColumn("_cube", _number(_cube(F.col("_lat"), F.col("_lon"), side))), "_cube", "left")
        half = F.least(_haversine(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")), F.lit(1.0))
        km = 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(half), F.sqrt(1 - half))
        here = F.when(F.col("_place").isNotNull(), F.struct(
            F.round(km, _SAME_KM).alias("near"), F.col("_rank").alias("rank"), km.alias("distance_km"),
            half.alias("half"), F.col("_place").alias("place")))
        found = met.groupBy(*columns).agg(F.min(here).alias("_new"), F.first("_best", ignorenulls=True).alias("_old")) \
            .select(*columns, F.least("_new", "_old").alias("_best"))
    return found.select(*columns, F.when(F.col("_best").isNotNull(), F.struct(
        "_best.place.*", "_best.distance_km")).alias(name))
