"""Compare a Spark DataFrame with the rows a DuckDB query returns over the same Parquet files.

Rows are compared as multisets: order is ignored, floating-point values are compared to 9
significant digits, NaN and NULL are treated alike, and timestamps and dates by their ISO
text.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("activity_log", "track_files", "event_export", "city_temperatures", "world_cities",
          "country_codes")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v * (1 + 1e-13):.9g}")  # exact decimal ties round alike on both sides
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(root: str, sql: str):
    return duck(root).execute(sql).fetchall()


def diff(df, root: str, sql: str, columns: list[str] | None = None) -> str:
    """Empty string when equal, otherwise a short description of the difference."""
    if columns is not None:
        df = df.select(*columns)
    got = normalise(spark_rows(df))
    want = normalise(duck_rows(root, sql))
    if got == want:
        return ""
    missing = want - got
    extra = got - want
    lines = [f"rows: spark={sum(got.values())} sql={sum(want.values())}",
             f"missing from spark ({sum(missing.values())}):"]
    lines += [f"  {r}" for r in sorted(missing, key=_key)[:5]]
    lines += [f"extra in spark ({sum(extra.values())}):"]
    lines += [f"  {r}" for r in sorted(extra, key=_key)[:5]]
    return "\n".join(lines)
