"""Readers for the raw input tables kept as Parquet, one file or folder per table.

Every reader declares the table's schema, so Spark never samples files to infer types and
projections and filters push down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root`` with its declared schema."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def activity(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "activity_log")


def tracks(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "track_files")


def export(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "event_export")


def city_temperatures(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "city_temperatures")


def world_cities(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "world_cities")


def country_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "country_codes")
