"""Typing raw fields into staging columns.

ANSI casts raise on bad text, so every conversion here is explicit about empty strings and
uses ``try_cast`` where a bad value should become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.util import as_col, snake_case
from starloom.schemas import EXPORT_FIELDS

_DIGITS = r"\A[0-9]+\z"  # to the very end: $ would allow a line break


def empty_to_null(c) -> Column:
    return F.nullif(as_col(c), F.lit(""))


def digits_to_bigint(c) -> Column:
    """A text of ASCII decimal digits as bigint; anything else (including '') is NULL."""
    col = as_col(c)
    return F.when(col.rlike(_DIGITS), col.try_cast("bigint"))


def user_id(c="userId") -> Column:
    """Raw ``userId`` as bigint: the empty string of logged-out events becomes NULL."""
    return digits_to_bigint(c).alias("user_id")


def integer_text(c, to: str = "bigint") -> Column:
    """Integer text as ``to``; empty, NULL or unparsable text gives NULL."""
    return empty_to_null(c).try_cast(to)


def decimal_text_rounded(c) -> Column:
    """Decimal text, scientific notation allowed, rounded half up to a whole bigint.

    ``'1.73082E+12'`` becomes ``1730820000000``. The value keeps the precision of the text.
    """
    dec = empty_to_null(c).try_cast(T.DecimalType(38, 6))
    return F.round(dec, 0).try_cast("bigint")


def double_text(c) -> Column:
    return empty_to_null(c).try_cast("double")


def truncate_to_bigint(c) -> Column:
    """A double truncated toward zero; NULL, NaN and out-of-range values give NULL."""
    col = as_col(c)
    return F.when(~F.isnan(col), col.try_cast("bigint"))


def type_activity(raw: DataFrame) -> DataFrame:
    """Raw activity rows to the typed staging columns, in staging order."""
    return raw.select(
        F.col("artist"),
        F.col("auth"),
        F.col("firstName").alias("first_name"),
        F.col("gender"),
        F.col("itemInSession").cast("bigint").alias("item_in_session"),
        F.col("lastName").alias("last_name"),
        F.col("length").cast("double").alias("length"),
        F.col("level"),
        F.col("location"),
        F.col("method"),
        F.col("page"),
        truncate_to_bigint("registration").alias("registration"),
        F.col("sessionId").cast("bigint").alias("session_id"),
        F.col("song"),
        F.col("status").try_cast("int").alias("status"),
        F.col("ts").cast("bigint").alias("ts"),
        F.col("userAgent").alias("user_agent"),
        user_id("userId"),
        F.col("source_file"),
    )


def activity_violation(raw: DataFrame) -> Column:
    """Why a raw activity row breaks the staging rules, or NULL when it is valid."""
    plays = F.col("page") == F.lit("NextSong")
    return (
        F.when(F.col("ts").isNull(), F.lit("ts is null"))
        .when(F.col("sessionId").isNull(), F.lit("sessionId is null"))
        .when(F.col("itemInSession").isNull(), F.lit("itemInSession is null"))
        .when(F.col("page").isNull(), F.lit("page is null"))
        .when(F.col("auth").isNull(), F.lit("auth is null"))
        .when(
            (F.col("userId") != F.lit("")) & ~F.col("userId").rlike(_DIGITS),
            F.lit("userId is not a decimal number"),
        )
        .when(plays & F.col("song").isNull(), F.lit("play without song"))
        .when(plays & F.col("artist").isNull(), F.lit("play without artist"))
        .when(plays & F.col("length").isNull(), F.lit("play without length"))
    )


def type_catalogue(raw: DataFrame) -> DataFrame:
    """Raw track rows to the declared catalogue schema; values are not altered."""
    return raw.select(
        F.col("song_id"),
        F.col("num_songs").try_cast("int").alias("num_songs"),
        F.col("artist_id"),
        F.col("artist_latitude").cast("double").alias("artist_latitude"),
        F.col("artist_longitude").cast("double").alias("artist_longitude"),
        F.col("artist_location"),
        F.col("artist_name"),
        F.col("title"),
        F.col("duration").cast("double").alias("duration"),
        F.col("year").try_cast("int").alias("year"),
    )


_EXPORT_INTEGERS = {"itemInSession": "bigint", "sessionId": "bigint", "userId": "bigint",
                    "status": "int"}
_EXPORT_COARSE = ("ts", "registration")


def type_export(raw: DataFrame) -> DataFrame:
    """The all-text event export to typed columns in export order.

    Empty and NULL fields give NULL for non-text columns; integers and the decimal ``length``
    parse from text; ``ts`` and ``registration`` parse scientific notation and round half up.
    Text columns pass through unchanged.
    """
    cols = []
    for name in EXPORT_FIELDS:
        out = snake_case(name)
        if name in _EXPORT_INTEGERS:
            cols.append(integer_text(name, _EXPORT_INTEGERS[name]).alias(out))
        elif name in _EXPORT_COARSE:
            cols.append(decimal_text_rounded(name).alias(out))
        elif name == "length":
            cols.append(double_text(name).alias(out))
        else:
            cols.append(F.col(name).alias(out))
    return raw.select(*cols)
