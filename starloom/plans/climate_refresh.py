"""Folding deliveries of temperature readings into a stored climate star.

The star keeps its city keys, so a known city has the same key for good. Staged readings and the fact
are laid out by year, and a delivery rewrites only the years in which it brings something new. The
staged readings are written last: a run that was cut off finds the delivery still new and does all of
it again, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import dense_key
from starloom.plans import climate
from starloom.session import new_workspace
from starloom.sinks.files import replace_partitions, write_parquet
from starloom.streaming.source import read_or_empty

KEYS = "city_key int, city string, country string"
READINGS = ("dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string, "
            "Country string, Latitude string, Longitude string")
POPULATION = ("code string, city string, population bigint, latitude double, longitude double, country string, "
              "city_key int")
TIMES = "date date, day int, month int, year int"
FACT = ["date", "city_key", "temperature", "population"]
_BY = "reading_year"


def main_table(spark: SparkSession, star: str) -> DataFrame:
    """The fact of the stored star."""
    return spark.read.parquet(f"{star}/main_table").select(*FACT)


def _continue_keys(known: DataFrame, readings: DataFrame) -> DataFrame:
    """Keys of the pairs that ``known`` lacks: numbered on from its greatest key, in binary order."""
    pairs = readings.select("City", "Country").distinct()
    new = pairs.join(known, pairs["City"].eqNullSafe(known["city"])
                     & pairs["Country"].eqNullSafe(known["country"]), "left_anti")
    top = known.agg(F.max("city_key")).first()[0]
    keys = dense_key(new, ["City", "Country"], "city_key", start=0 if top is None else top + 1)
    return keys.select("city_key", F.col("City").alias("city"), F.col("Country").alias("country"))


def _counted(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_n"))


def refresh_climate_star(star: str, readings: DataFrame, places: DataFrame, codes: DataFrame) -> list[int | None]:
    """Add a delivery of ``readings`` to the star in the folder ``star``, or begin one there.

    A row delivered again is known by its values: the star holds as many copies of it as the delivery
    with most of them, so repeating a delivery changes no table and writes no file. Populations are
    matched for all cities known so far; where they changed, the years of those cities are renewed
    too. Returns the years whose facts were written."""
    spark = readings.sparkSession
    read = lambda name, schema: read_or_empty(spark, f"{star}/{name}", _schema(spark, schema))
    readings = readings.select(*_schema(spark, READINGS).names)
    staged = read("readings", f"{READINGS}, {_BY} int")

    # Rows of which the delivery has more copies than the star.
    delivered = _counted(readings.withColumn(_BY, F.year("dt")))
    years = _values(delivered.select(_BY))
    stored = _counted(staged.where(_is_one_of(_BY, years)))
    both = delivered.unionByName(stored.withColumn("_n", -F.col("_n"))).groupBy(*staged.columns).agg(
        F.greatest(F.max("_n"), F.lit(0)).alias("_new"), F.greatest(-F.min("_n"), F.lit(0)).alias("_old"))
    years = _values(both.where("_new > _old").select(_BY))

    known = read("city_keys", KEYS)
    fresh = _continue_keys(known, readings)
    if not fresh.isEmpty():
        write_parquet(fresh, f"{star}/city_keys", mode="append")
    keys = read("city_keys", KEYS)
    work = new_workspace(spark, "climate_refresh")
    write_parquet(climate.population_staged(places, codes, keys), f"{work}/population")
    population = spark.read.parquet(f"{work}/population")
    before = read("pop_staging", POPULATION)
    changed = population.exceptAll(before).unionByName(before.exceptAll(population)).select("city_key").distinct()
    moved = keys.join(changed, "city_key").select(F.col("city").alias("City"), F.col("country").alias("Country"))
    renewed = _values(staged.join(moved, ["City", "Country"], "left_semi").select(_BY))
    written = sorted({*years, *renewed}, key=lambda y: (y is not None, y))
    if not written and changed.isEmpty():
        return []

    rest = staged.where(_is_one_of(_BY, sorted(set(renewed) - set(years), key=str)))
    copies = F.explode(F.array_repeat(F.lit(0), F.greatest("_new", "_old").cast("int"))).alias("_copy")
    write_parquet(both.where(_is_one_of(_BY, years)).select(*staged.columns, copies).drop("_copy")
                  .unionByName(rest), f"{work}/readings")
    rows = spark.read.parquet(f"{work}/readings")
    fact = climate.main_table(climate.temperature_staged(rows, keys), population)
    replace_partitions(fact.withColumn(_BY, F.year("date")), f"{star}/main_table", [_BY], [(y,) for y in renewed])
    known_dates = read("time_table", TIMES).select(F.col("date").alias("_known"))
    dates = climate.date_dim(rows)
    write_parquet(dates.join(known_dates, dates["date"].eqNullSafe(known_dates["_known"]), "left_anti"),
                  f"{star}/time_table", mode="append")
    write_parquet(climate.city_table(population), f"{star}/city_table")
    write_parquet(population, f"{star}/pop_staging")
    replace_partitions(rows, f"{star}/readings", [_BY])
    return written


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _values(column: DataFrame) -> list[int | None]:
    """The distinct years of a column: few, whatever the size of the table."""
    return sorted((r[0] for r in column.distinct().collect()), key=str)


def _is_one_of(column: str, years: list[int | None]):
    some = F.col(column).isin([y for y in years if y is not None])
    return some | F.col(column).isNull() if None in years else some
