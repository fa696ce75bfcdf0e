"""The climate star: monthly city temperatures joined to city populations.

* ``city_keys``        dense integer key per (City, Country) of the temperature series.
* ``temperature_staged`` every reading with its city key (missing temperatures kept).
* ``population_staged`` positive populations matched to a country name and a city key.
* ``city_table``, ``time_table``, ``main_table`` the star itself.

Readings join cities on name *and* country; ``temperature_name_join`` keeps the name-only join
for comparison, where same-named cities receive each other's keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import time as tf
from starloom.functions.conform import truncate_to_bigint
from starloom.operators.keys import dense_key
from starloom.operators.nearest import nearest_place


def city_keys(readings: DataFrame) -> DataFrame:
    """``city_key, city, country``: keys 0, 1, 2, ... in ascending binary (City, Country)."""
    keyed = dense_key(readings, ["City", "Country"], "city_key", start=0, dtype="int")
    return keyed.select("city_key", F.col("City").alias("city"), F.col("Country").alias("country"))


def _staged_columns(readings: DataFrame) -> list:
    return [
        F.col("dt"),
        F.col("AverageTemperature").alias("average_temperature"),
        F.col("AverageTemperatureUncertainty").alias("average_temperature_uncertainty"),
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
    ]


def temperature_staged(readings: DataFrame, keys: DataFrame) -> DataFrame:
    """Every reading, copies included, with the key of its (City, Country)."""
    joined = readings.join(
        keys.select("city_key", F.col("city").alias("City"), F.col("country").alias("Country")),
        ["City", "Country"], "left")
    return joined.select(*_staged_columns(joined), "city_key")


def temperature_name_join(readings: DataFrame, keys: DataFrame) -> DataFrame:
    """Readings joined to city keys on the city name alone: a name used in k countries gives
    k rows per reading, one per key, each keeping the reading's own country."""
    joined = readings.join(keys.select("city_key", F.col("city").alias("City")), "City")
    return joined.select(*_staged_columns(joined), "city_key")


def population_staged(places: DataFrame, codes: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct positive populations with the country name and the city key.

    Places match a country code by lower-cased code and a city key by (AccentCity, country
    name), exactly.
    """
    positive = places.filter((F.col("Population") > 0) & ~F.isnan("Population")).select(
        "Country", "AccentCity", "Population", "Latitude", "Longitude").distinct()
    country_list = codes.select(F.lower("Code").alias("Country"), F.col("Name"))
    named = positive.join(country_list, "Country")
    keyed = named.join(
        keys.select("city_key", F.col("city").alias("AccentCity"), F.col("country").alias("Name")),
        ["AccentCity", "Name"])
    return keyed.select(
        F.col("Country").alias("code"),
        F.col("AccentCity").alias("city"),
        truncate_to_bigint("Population").alias("population"),
        F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"),
        F.col("Name").alias("country"),
        "city_key",
    )


def places_with_country(places: DataFrame, codes: DataFrame) -> DataFrame:
    """Every place, copies included, with the name of its country: one row per matching code, NULL
    if there is none. A NaN population becomes NULL."""
    names = codes.select(F.lower("Code").alias("Country"), F.col("Name").alias("country_name"))
    return places.join(names, "Country", "left").select(
        F.col("Country").alias("code"), F.col("AccentCity").alias("city"),
        F.when(~F.isnan("Population"), F.col("Population")).alias("population"),
        F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"),
        F.col("country_name").alias("country"))


def city_dim(population: DataFrame) -> DataFrame:
    """One row per staged population row; coordinates as numbers."""
    return population.select("city_key", "code", "city", "latitude", "longitude", "country")


def city_table(population: DataFrame) -> DataFrame:
    """The star's city table: coordinates stored as text."""
    return population.select(
        "city_key", "code", "city",
        F.col("latitude").cast("string").alias("latitude"),
        F.col("longitude").cast("string").alias("longitude"),
        "country")


def date_dim(readings: DataFrame, column: str = "dt") -> DataFrame:
    """Every distinct reading date with day, month and year."""
    return readings.select(F.col(column).alias("date")).distinct().select(
        "date", *tf.date_parts("date"))


def main_table(staged: DataFrame, population: DataFrame) -> DataFrame:
    """One row per (reading, population row) of the same city; copies multiply."""
    joined = staged.join(population.select("city_key", "population"), "city_key")
    return joined.select(
        F.col("dt").alias("date"), "city_key",
        F.col("average_temperature").alias("temperature"), "population")


def fact_by_city_date(staged: DataFrame, monthly_population: DataFrame) -> DataFrame:
    """Readings joined to populations that carry their own month, on (city_key, date)."""
    joined = staged.select("dt", "city_key", "average_temperature").join(
        monthly_population.select("city_key", F.col("date").alias("dt"), "population"),
        ["city_key", "dt"])
    return joined.select(F.col("dt").alias("date"), "city_key",
                         F.col("average_temperature").alias("temperature"), "population")


# --- reports -----------------------------------------------------------------------------

def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings once per (dt, City, Country, Latitude, Longitude). Rows equal in these are
    copies, so the distinct rows are the readings; a key-only hash aggregate finds them."""
    return readings.distinct()


def yearly_temperature(readings: DataFrame) -> DataFrame:
    """Per (city, country, year): months with a temperature, their mean, complete flag."""
    yearly = distinct_readings(readings).groupBy(
        F.col("City").alias("city"), F.col("Country").alias("country"),
        F.year("dt").alias("year")).agg(
        F.count("AverageTemperature").cast("int").alias("months"),
        F.avg("AverageTemperature").alias("mean_temperature"))
    return yearly.withColumn("complete", F.col("months") == F.lit(12))


def warming_trend(yearly: DataFrame) -> DataFrame:
    """Least-squares slope of yearly mean temperature on year over complete years, per
    century; NULL with fewer than two years. Uses the built-in ``regr_slope`` aggregate."""
    complete = yearly.filter("complete")
    return complete.groupBy("city", "country").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.regr_slope("mean_temperature", F.col("year").cast("double")) * F.lit(100.0))
        .alias("slope_per_century"),
    ).withColumn("slope_per_century",
                 F.when(F.col("years") >= 2, F.col("slope_per_century")))


def country_monthly(readings: DataFrame) -> DataFrame:
    """Per (country, month): reporting cities, mean, min and max temperature."""
    valid = distinct_readings(readings).filter(F.col("AverageTemperature").isNotNull())
    return valid.groupBy(F.col("Country").alias("country"), "dt").agg(
        F.countDistinct("City", "Latitude", "Longitude").alias("cities"),
        F.avg("AverageTemperature").alias("mean_temperature"),
        F.min("AverageTemperature").alias("min_temperature"),
        F.max("AverageTemperature").alias("max_temperature"),
    )


def anomalies(readings: DataFrame, first_year: int = 1951, last_year: int = 1980) -> DataFrame:
    """Each reading minus the mean of the same city and calendar month over the baseline
    years. The baseline is a grouped aggregate joined back, not a window over whole series."""
    valid = distinct_readings(readings).filter(F.col("AverageTemperature").isNotNull()) \
        .withColumn("_m", F.month("dt"))
    base = valid.filter(F.year("dt").between(first_year, last_year)).groupBy(
        "City", "Country", "_m").agg(F.avg("AverageTemperature").alias("baseline"))
    joined = valid.join(base, ["City", "Country", "_m"], "left")
    return joined.select(
        F.col("City").alias("city"), F.col("Country").alias("country"), "dt",
        F.col("AverageTemperature").alias("temperature"), "baseline",
        (F.col("AverageTemperature") - F.col("baseline")).alias("anomaly"))


def weighted_temperature(fact: DataFrame, keys: DataFrame) -> DataFrame:
    """Per (country, year): population-weighted mean temperature of the fact rows."""
    rows = fact.filter(F.col("temperature").isNotNull()).join(
        keys.select("city_key", "country"), "city_key")
    return rows.groupBy("country", F.year("date").alias("year")).agg(
        (F.sum(F.col("temperature") * F.col("population")) / F.sum("population"))
        .alias("weighted_temperature"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("population").alias("population_total"),
    )


def coverage(readings: DataFrame) -> DataFrame:
    """Per series: date range, distinct months, months with no temperature, gap months inside
    the range, and copied rows."""
    per_month = readings.groupBy("City", "Country", "dt").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("AverageTemperature").alias("_temps"))
    copies = distinct_copies(readings)
    series = per_month.groupBy("City", "Country").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).alias("months"),
        F.count_if(F.col("_temps") == 0).alias("null_months"))
    span = (F.months_between("last_dt", "first_dt").cast("bigint") + F.lit(1))
    out = series.join(copies, ["City", "Country"], "left").select(
        F.col("City").alias("city"), F.col("Country").alias("country"), "first_dt", "last_dt",
        "months", "null_months", (span - F.col("months")).alias("gap_months"),
        F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"))
    return out


def distinct_copies(readings: DataFrame) -> DataFrame:
    """Per (City, Country): rows minus distinct rows."""
    per_row = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("City", "Country").agg(
        (F.sum("_n") - F.count(F.lit(1))).alias("copies"))


def name_clashes(readings: DataFrame) -> DataFrame:
    """City names used in two or more countries, with readings before and after a name-only
    join."""
    per_name = readings.groupBy(F.col("City").alias("city")).agg(
        F.countDistinct("Country").alias("countries"),
        F.count(F.lit(1)).alias("readings"))
    return per_name.filter("countries > 1").withColumn(
        "readings_after_name_join", F.col("readings") * F.col("countries"))


def _degrees(text: str, positive: str, negative: str, most: int) -> Column:
    """``57.05N`` as a signed number; NULL in any other form or beyond ``most``."""
    number = F.when(F.col(text).rlike(rf"^[0-9]+(\.[0-9]+)?[{positive}{negative}]\z"),
                    F.col(text).substr(F.lit(1), F.length(text) - 1).cast("double"))
    return F.when(number <= most, F.when(F.endswith(F.col(text), F.lit(negative)), -number).otherwise(number))


def nearest_populated_place(readings: DataFrame, places: DataFrame) -> DataFrame:
    """Each (City, Country, Latitude, Longitude) of the readings with the nearest place that has a
    population, by great-circle distance; the largest one of equally near places. Cities without
    valid coordinates stay, without a place."""
    cities = readings.select("City", "Country", "Latitude", "Longitude").distinct().select(
        "*", _degrees("Latitude", "N", "S", 90).alias("lat"), _degrees("Longitude", "E", "W", 180).alias("lon"))
    populated = places.where((F.col("Population") > 0) & ~F.isnan("Population") & F.col("Latitude").between(-90, 90)
                             & F.col("Longitude").between(-180, 180)).select(
        F.col("AccentCity").alias("place"), F.col("Country").alias("place_code"), F.col("Population").alias("exact"),
        F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon"))
    found = nearest_place(cities, populated, [-F.col("exact"), F.col("place_code"), F.col("place")])
    return found.select(
        F.col("City").alias("city"), F.col("Country").alias("country"), F.col("Latitude").alias("latitude"),
        F.col("Longitude").alias("longitude"), "nearest.place", "nearest.place_code",
        truncate_to_bigint("nearest.exact").alias("population"), "nearest.distance_km")
