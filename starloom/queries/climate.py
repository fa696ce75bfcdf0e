"""Climate jobs: city keys, staging, the climate star, its checks and temperature reports.

Every function takes ``(spark, source_dir)`` and reads ``city_temperatures``,
``world_cities`` and ``country_codes`` from it. ``*_SQL`` constants state the same results in
plain SQL over the raw tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators.quality import duplicate_keys, fill_counts, table_counts
from starloom.plans import climate
from starloom.plans import temperature_breaks as breaks
from starloom.session import new_workspace
from starloom.sinks.files import write_concatenated_json, write_parquet
from starloom.sources import tables
from starloom.sources.files import read_concatenated_json


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return tables.city_temperatures(spark, root)


def _keys(spark: SparkSession, root: str) -> DataFrame:
    return climate.city_keys(_readings(spark, root))


def city_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense keys 0, 1, 2, ... for the (City, Country) pairs in ascending binary order."""
    return _keys(spark, root)


CITY_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY City, Country) - 1 AS INTEGER) AS city_key,
       City AS city, Country AS country
FROM (SELECT DISTINCT City, Country FROM city_temperatures)
"""


def temperature_staged(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its city key; missing temperatures kept."""
    readings = _readings(spark, root)
    return climate.temperature_staged(readings, climate.city_keys(readings))


TEMPERATURE_STAGED_SQL = f"""
SELECT t.dt, t.AverageTemperature AS average_temperature,
       t.AverageTemperatureUncertainty AS average_temperature_uncertainty, t.City AS city,
       t.Country AS country, t.Latitude AS latitude, t.Longitude AS longitude, k.city_key
FROM city_temperatures t LEFT JOIN ({CITY_KEYS_SQL}) k
  ON k.city = t.City AND k.country = t.Country
"""


def temperature_name_join(spark: SparkSession, root: str) -> DataFrame:
    """The name-only join: same-named cities in other countries pass on their keys."""
    readings = _readings(spark, root)
    return climate.temperature_name_join(readings, climate.city_keys(readings))


TEMPERATURE_NAME_JOIN_SQL = f"""
SELECT t.dt, t.AverageTemperature AS average_temperature,
       t.AverageTemperatureUncertainty AS average_temperature_uncertainty, t.City AS city,
       t.Country AS country, t.Latitude AS latitude, t.Longitude AS longitude, k.city_key
FROM city_temperatures t JOIN ({CITY_KEYS_SQL}) k ON k.city = t.City
"""


def _population(spark: SparkSession, root: str, keys: DataFrame) -> DataFrame:
    return climate.population_staged(tables.world_cities(spark, root),
                                     tables.country_codes(spark, root), keys)


def population_staged(spark: SparkSession, root: str) -> DataFrame:
    """Positive populations with country name and city key."""
    return _population(spark, root, _keys(spark, root))


POPULATION_STAGED_SQL = f"""
SELECT w.Country AS code, w.AccentCity AS city, CAST(trunc(w.Population) AS BIGINT) AS population,
       w.Latitude AS latitude, w.Longitude AS longitude, c.Name AS country, k.city_key
FROM (SELECT DISTINCT Country, AccentCity, Population, Latitude, Longitude FROM world_cities
      WHERE Population > 0 AND NOT isnan(Population)) w
JOIN country_codes c ON lower(c.Code) = w.Country
JOIN ({CITY_KEYS_SQL}) k ON k.city = w.AccentCity AND k.country = c.Name
"""


def city_dim(spark: SparkSession, root: str) -> DataFrame:
    """City dimension: one row per staged population row."""
    return climate.city_dim(population_staged(spark, root))


CITY_DIM_SQL = f"""
SELECT city_key, code, city, latitude, longitude, country FROM ({POPULATION_STAGED_SQL})
"""


def date_dim(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct reading date with day, month and year."""
    return climate.date_dim(_readings(spark, root))


DATE_DIM_SQL = """
SELECT dt AS date, CAST(day(dt) AS INTEGER) AS day, CAST(month(dt) AS INTEGER) AS month,
       CAST(year(dt) AS INTEGER) AS year
FROM (SELECT DISTINCT dt FROM city_temperatures)
"""

MAIN_TABLE_SQL = f"""
SELECT t.dt AS date, t.city_key, t.average_temperature AS temperature, p.population
FROM ({TEMPERATURE_STAGED_SQL}) t JOIN ({POPULATION_STAGED_SQL}) p ON p.city_key = t.city_key
"""

STAR_TABLES = ("pop_staging", "temp_staging", "city_table", "time_table", "main_table")


def build_climate_star(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Stage temperatures and populations, write city, time and main tables under ``out`` and
    return all five tables (read back) by name."""
    readings = _readings(spark, root)
    keys = climate.city_keys(readings)
    write_parquet(climate.temperature_staged(readings, keys), f"{out}/temp_staging")
    write_parquet(_population(spark, root, keys), f"{out}/pop_staging")
    temp = spark.read.parquet(f"{out}/temp_staging")
    pop = spark.read.parquet(f"{out}/pop_staging")
    write_parquet(climate.city_table(pop), f"{out}/city_table")
    write_parquet(climate.date_dim(temp), f"{out}/time_table")
    write_parquet(climate.main_table(temp, pop), f"{out}/main_table")
    return {name: spark.read.parquet(f"{out}/{name}") for name in STAR_TABLES}


def duplicate_report(star: dict[str, DataFrame]) -> DataFrame:
    """Repeated city keys, dates and (city_key, date) pairs of the climate star."""
    city = duplicate_keys(star["city_table"], ["city_key"],
                          F.col("city_key").cast("string"), "city_table")
    time = duplicate_keys(star["time_table"], ["date"],
                          F.date_format("date", "yyyy-MM-dd"), "time_table")
    main = duplicate_keys(star["main_table"], ["city_key", "date"],
                          F.concat_ws("|", F.col("city_key").cast("string"),
                                      F.date_format("date", "yyyy-MM-dd")), "main_table")
    return city.unionByName(time).unionByName(main)


def climate_star_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build and write the climate star, write its row counts and duplicate-key reports next
    to it, and return ``main_table``."""
    out = target or new_workspace(spark, "climate_star")
    star = build_climate_star(spark, root, out)
    write_parquet(table_counts(star), f"{out}/report_counts")
    write_parquet(duplicate_report(star), f"{out}/report_duplicates")
    return star["main_table"]


CLIMATE_STAR_BUILD_SQL = MAIN_TABLE_SQL


def climate_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five climate tables after a load."""
    star = build_climate_star(spark, root, new_workspace(spark, "climate_star"))
    return table_counts(star)


CLIMATE_TABLE_COUNTS_SQL = f"""
SELECT 'pop_staging' AS table_name, count(*) AS rows FROM ({POPULATION_STAGED_SQL})
UNION ALL SELECT 'temp_staging', count(*) FROM city_temperatures
UNION ALL SELECT 'city_table', count(*) FROM ({POPULATION_STAGED_SQL})
UNION ALL SELECT 'time_table', count(DISTINCT dt) FROM city_temperatures
UNION ALL SELECT 'main_table', count(*) FROM ({MAIN_TABLE_SQL})
"""


def climate_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys that repeat in the climate star's city, time and main tables."""
    star = build_climate_star(spark, root, new_workspace(spark, "climate_star"))
    return duplicate_report(star)


CLIMATE_DUPLICATE_REPORT_SQL = f"""
SELECT 'city_table' AS table_name, CAST(city_key AS VARCHAR) AS key_value, count(*) AS copies
FROM ({POPULATION_STAGED_SQL}) GROUP BY city_key HAVING count(*) > 1
UNION ALL
SELECT 'main_table', CAST(city_key AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d'), count(*)
FROM ({MAIN_TABLE_SQL}) GROUP BY city_key, date HAVING count(*) > 1
"""


def _fact(spark: SparkSession, root: str, star: str | None) -> DataFrame:
    """The climate fact of a built ``star``, or else its plan over the raw tables: a filter on it
    reaches the scans, and nothing is written."""
    if star is not None:
        return spark.read.parquet(f"{star}/main_table")
    readings = _readings(spark, root)
    keys = climate.city_keys(readings)
    return climate.main_table(climate.temperature_staged(readings, keys), _population(spark, root, keys))


def climate_at(spark: SparkSession, root: str, city_key: int | None = None,
               date: _dt.date | None = None, star: str | None = None) -> DataFrame:
    """The climate fact for one city on one date, at most ten rows; without arguments, the
    least city key on its first date. ``star`` names the folder of a built climate star."""
    main = _fact(spark, root, star)
    if city_key is None or date is None:
        # A value that is given holds; only the missing one is chosen.
        known = main if city_key is None else main.filter(F.col("city_key") == F.lit(city_key))
        known = known if date is None else known.filter(F.col("date") == F.lit(date))
        first = known.select("city_key", "date").orderBy("city_key", "date").first()
        if first is None:
            return main.limit(0)
        city_key, date = first["city_key"], first["date"]
    return main.filter((F.col("city_key") == F.lit(city_key)) & (F.col("date") == F.lit(date))) \
        .limit(10)


CLIMATE_AT_SQL = f"""
WITH m AS ({MAIN_TABLE_SQL}), k AS (SELECT city_key, date FROM m ORDER BY 1, 2 LIMIT 1)
SELECT m.* FROM m JOIN k USING (city_key, date) LIMIT 10
"""


def temperature_series(spark: SparkSession, root: str, city_key: int | None = None,
                       lo: _dt.date = _dt.date(1900, 1, 1),
                       hi: _dt.date = _dt.date(2013, 12, 1),
                       star: str | None = None) -> DataFrame:
    """One city's (date, temperature) rows from the fact with lo <= date <= hi; without a
    key, the least city key of the fact. ``star`` names the folder of a built climate star."""
    main = _fact(spark, root, star)
    if city_key is None:
        city_key = main.agg(F.min("city_key")).first()[0]
    return main.filter((F.col("city_key") == F.lit(city_key))
                       & F.col("date").between(F.lit(lo), F.lit(hi))).select("date", "temperature")


TEMPERATURE_SERIES_SQL = f"""
WITH m AS ({MAIN_TABLE_SQL})
SELECT date, temperature FROM m
WHERE city_key = (SELECT min(city_key) FROM m)
  AND date BETWEEN DATE '1900-01-01' AND DATE '2013-12-01'
"""


def population_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write staged populations as space-separated JSON objects and load them back with the
    staging schema."""
    out = f"{new_workspace(spark, 'population_json')}/pop_staging"
    write_concatenated_json(population_staged(spark, root), out)
    return read_concatenated_json(spark, out, schemas.POP_STAGING)


POPULATION_JSON_ROUNDTRIP_SQL = POPULATION_STAGED_SQL


def column_fill_counts(spark: SparkSession, root: str) -> DataFrame:
    """Non-missing values (neither NULL nor NaN) per column of the climate inputs."""
    return fill_counts(_readings(spark, root), "city_temperatures").unionByName(
        fill_counts(tables.world_cities(spark, root), "world_cities"))


def _fill_sql(table: str, cols: list[tuple[str, bool]]) -> str:
    parts = []
    for c, is_double in cols:
        cond = f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if is_double else "")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                     f"count(*) FILTER (WHERE {cond}) AS non_missing, count(*) AS rows "
                     f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_FILL_COUNTS_SQL = (
    _fill_sql("city_temperatures", [("dt", False), ("AverageTemperature", True),
                                    ("AverageTemperatureUncertainty", True), ("City", False),
                                    ("Country", False), ("Latitude", False),
                                    ("Longitude", False)])
    + "\nUNION ALL\n"
    + _fill_sql("world_cities", [("Country", False), ("City", False), ("AccentCity", False),
                                 ("Region", False), ("Population", True), ("Latitude", True),
                                 ("Longitude", True)]))


def city_yearly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean temperature per city, with months reported and a complete-year flag."""
    return climate.yearly_temperature(_readings(spark, root))


_DISTINCT_READINGS_SQL = "(SELECT DISTINCT * FROM city_temperatures)"

CITY_YEARLY_TEMPERATURE_SQL = f"""
SELECT City AS city, Country AS country, CAST(year(dt) AS INTEGER) AS year,
       CAST(count(AverageTemperature) AS INTEGER) AS months,
       avg(AverageTemperature) AS mean_temperature,
       count(AverageTemperature) = 12 AS complete
FROM {_DISTINCT_READINGS_SQL} GROUP BY City, Country, year(dt)
"""


def city_warming_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the least-squares warming rate over complete years, in degrees per century."""
    return climate.warming_trend(climate.yearly_temperature(_readings(spark, root)))


CITY_WARMING_TREND_SQL = f"""
SELECT city, country, CAST(count(*) AS INTEGER) AS years, min(year) AS first_year,
       max(year) AS last_year,
       CASE WHEN count(*) >= 2 THEN regr_slope(mean_temperature, year) * 100 END
         AS slope_per_century
FROM ({CITY_YEARLY_TEMPERATURE_SQL}) WHERE complete GROUP BY city, country
"""


def country_monthly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean, min and max temperature per country, with the cities reporting."""
    return climate.country_monthly(_readings(spark, root))


COUNTRY_MONTHLY_TEMPERATURE_SQL = f"""
SELECT Country AS country, dt, count(DISTINCT (City, Latitude, Longitude)) AS cities,
       avg(AverageTemperature) AS mean_temperature, min(AverageTemperature) AS min_temperature,
       max(AverageTemperature) AS max_temperature
FROM {_DISTINCT_READINGS_SQL} WHERE AverageTemperature IS NOT NULL GROUP BY Country, dt
"""


def temperature_anomalies(spark: SparkSession, root: str, first_year: int = 1951,
                          last_year: int = 1980) -> DataFrame:
    """Each reading's departure from its city's same-month mean over the baseline years."""
    return climate.anomalies(_readings(spark, root), first_year, last_year)


TEMPERATURE_ANOMALIES_SQL = f"""
WITH r AS (SELECT * FROM {_DISTINCT_READINGS_SQL} WHERE AverageTemperature IS NOT NULL),
b AS (SELECT City, Country, month(dt) AS m, avg(AverageTemperature) AS baseline FROM r
      WHERE year(dt) BETWEEN 1951 AND 1980 GROUP BY City, Country, month(dt))
SELECT r.City AS city, r.Country AS country, r.dt, r.AverageTemperature AS temperature,
       b.baseline, r.AverageTemperature - b.baseline AS anomaly
FROM r LEFT JOIN b ON b.City = r.City AND b.Country = r.Country AND b.m = month(r.dt)
"""


def population_weighted_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Per country and year, the population-weighted mean temperature of the climate fact."""
    readings = _readings(spark, root)
    keys = climate.city_keys(readings)
    fact = climate.main_table(climate.temperature_staged(readings, keys),
                              _population(spark, root, keys))
    return climate.weighted_temperature(fact, keys)


POPULATION_WEIGHTED_TEMPERATURE_SQL = f"""
SELECT k.country, CAST(year(m.date) AS INTEGER) AS year,
       sum(m.temperature * m.population) / sum(m.population) AS weighted_temperature,
       count(*) AS rows, CAST(sum(m.population) AS BIGINT) AS population_total
FROM ({MAIN_TABLE_SQL}) m JOIN ({CITY_KEYS_SQL}) k ON k.city_key = m.city_key
WHERE m.temperature IS NOT NULL GROUP BY k.country, year(m.date)
"""


def city_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series: date range, months, months without temperature, gaps and copied rows."""
    return climate.coverage(_readings(spark, root))


CITY_COVERAGE_REPORT_SQL = """
WITH m AS (SELECT City, Country, dt, count(AverageTemperature) AS temps
           FROM city_temperatures GROUP BY City, Country, dt),
s AS (SELECT City, Country, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS months,
             count(*) FILTER (WHERE temps = 0) AS null_months FROM m GROUP BY City, Country),
c AS (SELECT City, Country, count(*) - count(DISTINCT (dt, AverageTemperature,
             AverageTemperatureUncertainty, Latitude, Longitude)) AS copies
      FROM city_temperatures GROUP BY City, Country)
SELECT s.City AS city, s.Country AS country, first_dt, last_dt, months, null_months,
       date_diff('month', first_dt, last_dt) + 1 - months AS gap_months, c.copies
FROM s JOIN c USING (City, Country)
"""


def city_name_clashes(spark: SparkSession, root: str) -> DataFrame:
    """City names used in more than one country."""
    return climate.name_clashes(_readings(spark, root))


CITY_NAME_CLASHES_SQL = """
SELECT City AS city, count(DISTINCT Country) AS countries, count(*) AS readings,
       count(*) * count(DISTINCT Country) AS readings_after_name_join
FROM city_temperatures GROUP BY City HAVING count(DISTINCT Country) > 1
"""


def city_population_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per country of the temperature series: cities, cities that received a population,
    staged population rows and the covered share. Shows where the name-and-country match
    of population places to temperature cities fails."""
    readings = _readings(spark, root)
    keys = climate.city_keys(readings)
    population = _population(spark, root, keys).groupBy("city_key").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_city = keys.join(population, "city_key", "left")
    return per_city.groupBy("country").agg(
        F.count(F.lit(1)).alias("cities"),
        F.count("_rows").alias("cities_with_population"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("population_rows"),
    ).withColumn("covered_share", F.col("cities_with_population") / F.col("cities"))


CITY_POPULATION_COVERAGE_SQL = f"""
WITH k AS ({CITY_KEYS_SQL}),
p AS (SELECT city_key, count(*) AS n FROM ({POPULATION_STAGED_SQL}) GROUP BY city_key)
SELECT k.country, count(*) AS cities, count(p.n) AS cities_with_population,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS population_rows,
       count(p.n) / count(*) AS covered_share
FROM k LEFT JOIN p USING (city_key) GROUP BY k.country
"""


def nearest_populated_place(spark: SparkSession, root: str) -> DataFrame:
    """For every city of the temperature series, the nearest place of any country with a known
    population. Completes cities that no place matches by name."""
    return climate.nearest_populated_place(_readings(spark, root), tables.world_cities(spark, root))


_DEGREES_SQL = """
CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9]+)?[{signs}]') AND CAST({c}[:-2] AS DOUBLE) <= {most}
     THEN CAST({c}[:-2] AS DOUBLE) * CASE WHEN {c}[-1] = '{minus}' THEN -1 ELSE 1 END END
"""

NEAREST_POPULATED_PLACE_SQL = f"""
WITH c AS (SELECT DISTINCT City, Country, Latitude, Longitude,
             {_DEGREES_SQL.format(c='Latitude', signs='NS', minus='S', most=90)} AS lat,
             {_DEGREES_SQL.format(c='Longitude', signs='EW', minus='W', most=180)} AS lon
           FROM city_temperatures),
p AS (SELECT DISTINCT Country AS code, AccentCity AS place, Population AS n, Latitude AS lat, Longitude AS lon
      FROM world_cities WHERE Population > 0 AND NOT isnan(Population)
        AND Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180),
d AS (SELECT c.*, p.code, p.place, p.n,
             pow(sin(radians(c.lat - p.lat) / 2), 2)
             + cos(radians(c.lat)) * cos(radians(p.lat)) * pow(sin(radians(c.lon - p.lon) / 2), 2) AS h
      FROM c LEFT JOIN p ON c.lat IS NOT NULL AND c.lon IS NOT NULL),
r AS (SELECT *, 2 * 6371 * asin(sqrt(least(h, 1))) AS km FROM d)
SELECT City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude, place,
       code AS place_code, CAST(trunc(n) AS BIGINT) AS population, km AS distance_km
FROM r QUALIFY row_number() OVER (PARTITION BY City, Country, Latitude, Longitude
                                  ORDER BY round(km, 6), n DESC, code, place) = 1
"""


def temperature_breaks(spark: SparkSession, root: str) -> DataFrame:
    """The years in which a city's temperature leaves its steady trend."""
    return breaks.temperature_breaks(_readings(spark, root))
