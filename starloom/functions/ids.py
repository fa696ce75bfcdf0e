"""Row identifiers computed from column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.util import as_col


def play_hash_id(session_id, start_time) -> Column:
    """Lower-case hex MD5 of the session id's decimal text followed directly by the start time
    as ``yyyy-MM-dd HH:mm:ss``; NULL when either input is NULL."""
    text = F.concat(
        as_col(session_id).cast("string"),
        F.date_format(as_col(start_time), "yyyy-MM-dd HH:mm:ss"),
    )
    return F.md5(text)


def bucket_of(n: int, *key) -> Column:
    """Stable bucket number ``0..n-1`` of a key, the same on every run and machine."""
    return F.pmod(F.xxhash64(*[as_col(k) for k in key]), F.lit(n)).cast("int")
