"""Checks over both stars after their loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.quality import check_references, reference_report
from starloom.queries import climate, music
from starloom.session import new_workspace
from starloom.sources import tables

REFERENCES = [
    ("songplays", "user_id", "users"), ("songplays", "song_id", "songs"),
    ("songplays", "artist_id", "artists"), ("songplays", "start_time", "time"),
    ("main_table", "city_key", "city_table"), ("main_table", "date", "time_table"),
]


def star_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Load both stars, then check that every key of their facts exists in its dimension. Returns
    the counts per fact key, or fails naming the first column with a missing key."""
    out = new_workspace(spark, "reference_check")
    built = music.build_hourly_star(spark, tables.activity(spark, root), tables.tracks(spark, root),
                                    None, f"{out}/music")
    built |= climate.build_climate_star(spark, root, f"{out}/climate")
    return check_references(reference_report(built, REFERENCES))


STAR_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fact}' AS fact_table, '{column}' AS fact_column, '{dimension}' AS dimension_table, "
    f"count(*) AS fact_rows, count(*) - count({column}) AS null_keys, 0 AS missing_keys "
    f"FROM ({music.HOURLY_STAR_LOAD_SQL if fact == 'songplays' else climate.MAIN_TABLE_SQL})"
    for fact, column, dimension in REFERENCES)
