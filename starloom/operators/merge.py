"""Keyed merges on immutable files.

Parquet has no MERGE, so each merge is a set-based rewrite: reduce the new rows to one per
key, combine with the target and write the result to a new location. Every reducer here is a
grouped aggregate (``min``/``max`` of a struct, ``min_by``/``max_by``), which Spark evaluates
partially on the map side, so a key owning a large share of the rows is pre-reduced before
the shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ordered_struct(order: Sequence[str], rest: Sequence[str]) -> Column:
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in rest if c not in order]
    return F.struct(*fields)


def pick_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], keep: str = "first",
) -> DataFrame:
    """One row per ``key``: the least (``keep="first"``) or greatest (``"last"``) row by
    ``order``, compared column by column with NULL lowest. All columns come from that row."""
    rest = [c for c in df.columns if c not in key]
    packed = _ordered_struct(order, rest)
    agg = F.min(packed) if keep == "first" else F.max(packed)
    picked = df.groupBy(*key).agg(agg.alias("_row"))
    out = [F.col(k) for k in key]
    for i, c in enumerate(order):
        if c not in key:
            out.append(F.col(f"_row._o{i}").alias(c))
    out += [F.col(f"_row.{c}").alias(c) for c in rest if c not in order]
    return picked.select(*out).select(*df.columns)


def insert_ignore(
    target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str] | None = None,
) -> DataFrame:
    """Insert rows whose key is not in ``target``; existing rows stay unchanged.

    Within ``rows`` the first row per key by ``order`` wins (all columns when ``order`` is
    None). Running the same insert twice changes nothing.
    """
    rows = rows.select(*target.columns)
    fresh = pick_per_key(rows, key, order or [c for c in rows.columns if c not in key], "first")
    new = fresh.join(target.select(*key), list(key), "left_anti")
    return target.unionByName(new)


def upsert_columns(
    target: DataFrame, rows: DataFrame, key: Sequence[str], update: Sequence[str],
) -> DataFrame:
    """Upsert ``rows`` (at most one per key) into ``target``: new keys are inserted whole;
    for a key already stored only the ``update`` columns take the new values and every other
    column keeps the stored value. A full outer join on the key, no per-row work."""
    rest = [c for c in target.columns if c not in key]
    t = target.select(*key, F.lit(True).alias("_in_t"),
                      *[F.col(c).alias(f"_t_{c}") for c in rest])
    r = rows.select(*key, F.lit(True).alias("_in_r"),
                    *[F.col(c).alias(f"_r_{c}") for c in rest])
    joined = t.join(r, list(key), "full_outer")
    cols = [F.col(k) for k in key]
    for c in rest:
        if c in update:
            value = F.when(F.col("_in_r"), F.col(f"_r_{c}")).otherwise(F.col(f"_t_{c}"))
        else:
            value = F.when(F.col("_in_t"), F.col(f"_t_{c}")).otherwise(F.col(f"_r_{c}"))
        cols.append(value.alias(c))
    return joined.select(*cols)


def upsert_first_last(
    target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str],
    first_cols: Sequence[str], last_cols: Sequence[str],
) -> DataFrame:
    """Merge rows into a table that keeps, per key, ``first_cols`` from the earliest row and
    ``last_cols`` from the latest row by ``order``.

    Both inputs carry the order columns twice, as ``_first_<c>`` and ``_last_<c>``, so a
    merged table remembers which rows its values came from and a late batch holding older
    rows cannot revert the latest values. Merging the same rows again changes nothing.
    """
    def prepare(df: DataFrame) -> DataFrame:
        cols = set(df.columns)
        first_order = [f"_first_{c}" if f"_first_{c}" in cols else c for c in order]
        last_order = [f"_last_{c}" if f"_last_{c}" in cols else c for c in order]
        return df.select(
            *[F.col(k) for k in key],
            F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(first_order)],
                     *[F.col(c) for c in first_cols]).alias("_first"),
            F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(last_order)],
                     *[F.col(c) for c in last_cols]).alias("_last"),
        )

    both = prepare(target).unionByName(prepare(rows))
    merged = both.groupBy(*key).agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    return merged.select(
        *[F.col(k) for k in key],
        *[F.col(f"_first.{c}").alias(c) for c in first_cols],
        *[F.col(f"_last.{c}").alias(c) for c in last_cols],
        *[F.col(f"_first._o{i}").alias(f"_first_{c}") for i, c in enumerate(order)],
        *[F.col(f"_last._o{i}").alias(f"_last_{c}") for i, c in enumerate(order)],
    )


def upsert_rows(
    target: DataFrame, rows: DataFrame, key: Sequence[str], order: Sequence[str],
) -> DataFrame:
    """Last write wins per key: the greatest row by ``order`` over target and new rows."""
    return pick_per_key(target.unionByName(rows.select(*target.columns)), key, order, "last")
