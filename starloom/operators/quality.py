"""Data-quality checks as DataFrames, with raising wrappers for run gates.

Each check returns a small report DataFrame (one row per table, column or repeated key) so it
can be written, joined or inspected; only the final gate brings a handful of counts to the
Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DataQualityError(ValueError):
    """A quality gate failed; the message names the table."""


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_counts(tables: Mapping[str, DataFrame], name_col: str = "table_name",
                 count_col: str = "rows") -> DataFrame:
    """One row per table with its row count, copies included, in the given order."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count_col)).select(
            F.lit(i).alias("_i"), F.lit(name).alias(name_col), count_col)
        for i, (name, df) in enumerate(tables.items())
    ]
    return _union_all(parts).orderBy("_i").drop("_i")


def non_empty_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, rows, passed`` with ``passed = rows > 0``."""
    return table_counts(tables).withColumn("passed", F.col("rows") > 0)


def require_rows(tables: Mapping[str, DataFrame]) -> None:
    """Fail at the first table, in the given order, that cannot be read or has no rows.

    Each table is probed with ``isEmpty`` (a ``LIMIT 1`` job); none is counted.
    """
    for name, df in tables.items():
        try:
            empty = df.isEmpty()
        except Exception as exc:
            raise DataQualityError(f"data quality check failed: {name} cannot be read: {exc}") \
                from exc
        if empty:
            raise DataQualityError(f"data quality check failed: {name} returned no rows")


def check_non_empty(tables: Mapping[str, DataFrame]) -> list[tuple[str, int]]:
    """``require_rows``, then the name and row count of every table."""
    require_rows(tables)
    return [(r["table_name"], r["rows"]) for r in table_counts(tables).collect()]


def duplicate_keys(df: DataFrame, key: Sequence[str], key_text: Column | None = None,
                   table_name: str | None = None) -> DataFrame:
    """Keys that occur in more than one row, with ``copies`` = their row count.

    NULL keys group together. ``key_text`` renders the key as ``key_value`` text.
    """
    grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    if key_text is None:
        return grouped
    out = grouped.select(key_text.alias("key_value"), "copies")
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "key_value", "copies")
    return out


def is_missing(c: str, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating-point columns."""
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def fill_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per column, the rows whose value is neither NULL nor NaN, and the table's row count.

    One aggregation pass over the table computes every column's count at once.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~is_missing(f.name, f.dataType)).alias(f"_c{i}")
             for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{f.name}', _c{i}" for i, f in enumerate(fields))
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(fields)}, {stack}) AS (column_name, non_missing)",
        "_rows AS rows",
    )


def constraint_report(df: DataFrame, table_name: str,
                      max_bytes: Mapping[str, int] | None = None,
                      int_range: Mapping[str, tuple[int, int]] | None = None,
                      numeric_text: Sequence[str] = (),
                      not_null: Sequence[str] = ()) -> DataFrame:
    """Violations per rule and column: NULLs in required columns, text longer than a byte
    limit, numbers out of range.

    Columns in ``numeric_text`` hold numbers as text; their empty strings are skipped. NULLs
    never violate the length and range rules. One aggregation pass computes every rule.
    """
    rules: list[tuple[str, str, Column]] = []
    for c in not_null:
        rules.append((c, "not_null", F.col(c).isNull()))
    for c, limit in (max_bytes or {}).items():
        rules.append((c, f"max_bytes_{limit}", F.octet_length(F.col(c)) > F.lit(limit)))
    for c, (lo, hi) in (int_range or {}).items():
        value = F.col(c)
        if c in numeric_text:
            value = F.nullif(value, F.lit("")).try_cast(T.DecimalType(38, 0))
        rules.append((c, "int4_range" if (lo, hi) == (-2**31, 2**31 - 1) else f"range_{lo}_{hi}",
                      (value < F.lit(lo)) | (value > F.lit(hi))))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_v{i}")
             for i, (_, _, cond) in enumerate(rules)]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', '{rule}', _v{i}" for i, (c, rule, _) in enumerate(rules))
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(rules)}, {stack}) AS (column_name, rule, violations)",
        "_rows AS rows",
    )


def spec_report(df: DataFrame, spec) -> DataFrame:
    """Constraint report of a table against its ``TableSpec``: required columns and text
    byte limits."""
    return constraint_report(df, spec.name, max_bytes=spec.max_bytes, not_null=spec.not_null)


def reference_report(tables: Mapping[str, DataFrame],
                     references: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per (fact table, key column, dimension table): the fact's rows, those with a NULL key and
    those whose key the dimension lacks.

    Fact rows are counted per key before they meet the dimension, so a hot key is one row there.
    """
    reports = []
    for fact, column, dimension in references:
        used = tables[fact].groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        known = tables[dimension].select(column, F.lit(True).alias("_known")).distinct()
        null, lost = F.col(column).isNull(), F.col(column).isNotNull() & F.col("_known").isNull()
        counts = [F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in (
            ("fact_rows", F.col("_n")), ("null_keys", F.when(null, F.col("_n"))),
            ("missing_keys", F.when(lost, F.col("_n"))))]
        reports.append(used.join(known, column, "left").agg(*counts).select(
            F.lit(fact).alias("fact_table"), F.lit(column).alias("fact_column"),
            F.lit(dimension).alias("dimension_table"), "fact_rows", "null_keys", "missing_keys"))
    return reduce(DataFrame.unionAll, reports)


def check_references(report: DataFrame) -> DataFrame:
    """The rows of a reference report; fails naming the first fact column with a missing key."""
    rows = report.collect()  # one row per reference
    for r in rows:
        if r["missing_keys"]:
            raise DataQualityError(f"data quality check failed: {r['missing_keys']} rows of {r['fact_table']} "
                                   f"have a {r['fact_column']} that {r['dimension_table']} lacks")
    return report.sparkSession.createDataFrame(rows, report.schema)
