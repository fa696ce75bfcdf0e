"""Namespaces and empty tables with declared schemas.

``reset_tables`` drops and recreates a set of tables as empty Parquet folders, the first step
of the load profiles that rebuild from scratch. ``reset_namespace`` does the same through the
session catalog, so the tables can be queried by name with Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import TableSpec


def reset_tables(spark: SparkSession, root: str, specs: Sequence[TableSpec]) -> None:
    """Replace each table under ``root`` with an empty table of its declared schema."""
    for spec in specs:
        empty = spark.createDataFrame([], spec.schema)
        empty.write.mode("overwrite").parquet(f"{root}/{spec.name}")


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def reset_namespace(spark: SparkSession, namespace: str, location: str,
                    specs: Sequence[TableSpec]) -> DataFrame:
    """Create ``namespace`` at ``location`` if needed, then drop and recreate its tables empty.

    Returns one row per table with its column count, read back from the catalog.
    """
    ns = _ident(namespace)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{location}'")
    for spec in specs:
        table = f"{ns}.{_ident(spec.name)}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        cols = ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}"
                         for f in spec.schema.fields)
        spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet "
                  f"LOCATION '{location}/{spec.name}'")
        # A table with its own location keeps its files when dropped: overwrite it empty.
        spark.createDataFrame([], spec.schema).write.insertInto(table, overwrite=True)
    rows = []
    for spec in specs:
        t = spark.table(f"{ns}.{_ident(spec.name)}")
        rows.append((namespace, spec.name, len(t.columns), ", ".join(t.columns)))
    return spark.createDataFrame(
        rows, "namespace string, table_name string, columns int, column_names string")
