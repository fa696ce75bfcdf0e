"""Every job with a SQL statement of its result is compared with DuckDB over the same files,
on the smallest scale and on the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

import compare
from expected_schemas import SCHEMAS
from starloom.queries import admin, checks, climate, lookups, music, reports

# (module, job name, columns whose values are arbitrary and not compared)
JOBS = [
    (music, "activity_typed", ()), (music, "catalogue_typed", ()), (music, "log_day_slice", ()),
    (music, "songs_distinct", ()), (music, "songs_first", ()), (music, "artists_distinct", ()),
    (music, "artists_first", ()), (music, "song_with_artist", ()),
    (music, "users_distinct", ()), (music, "users_current", ()), (music, "time_dim", ()),
    (music, "weekday_numbering", ()), (music, "play_local_time", ()),
    (music, "lake_star_build", ("songplay_id",)), (music, "warehouse_star_build", ("songplay_id",)),
    (music, "row_star_build", ()), (music, "hourly_star_load", ()),
    (music, "songplays_rounded_match", ()), (music, "songplay_id_collisions", ()),
    (music, "first_plays_by_song", ()), (music, "star_non_empty_check", ()),
    (music, "star_key_uniqueness", ()), (music, "staging_constraint_report", ()),
    (music, "star_append_rerun", ()),
    (lookups, "export_typed", ()), (lookups, "lookup_tables_build", ()),
    (lookups, "extract_csv_roundtrip", ()), (lookups, "song_play_history_table", ()),
    (lookups, "song_playlist_session_table", ()), (lookups, "songplay_username_table", ()),
    (lookups, "play_at_position", ()), (lookups, "session_playlist", ()),
    (lookups, "song_listeners", ()), (lookups, "session_song_counts", ()),
    (climate, "city_keys", ()), (climate, "temperature_staged", ()),
    (climate, "temperature_name_join", ()), (climate, "population_staged", ()),
    (climate, "city_dim", ()), (climate, "date_dim", ()), (climate, "climate_star_build", ()),
    (climate, "climate_table_counts", ()), (climate, "climate_duplicate_report", ()),
    (climate, "climate_at", ()), (climate, "temperature_series", ()),
    (climate, "population_json_roundtrip", ()), (climate, "column_fill_counts", ()),
    (climate, "city_yearly_temperature", ()), (climate, "city_warming_trend", ()),
    (climate, "country_monthly_temperature", ()), (climate, "temperature_anomalies", ()),
    (climate, "population_weighted_temperature", ()), (climate, "city_coverage_report", ()),
    (climate, "city_name_clashes", ()),
    (reports, "song_monthly_ranking", ()), (reports, "artist_play_counts", ()),
    (reports, "daily_active_users", ()), (reports, "plays_by_hour_level", ()),
    (reports, "session_summary", ()), (reports, "user_level_changes", ()),
    (reports, "unmatched_play_report", ()), (reports, "catalogue_conflicts", ()),
    (reports, "page_daily_counts", ()), (reports, "late_arrival_report", ()),
    (reports, "catalogue_match_rate", ()), (climate, "city_population_coverage", ()),
    (reports, "user_retention_by_first_week", ()), (reports, "song_transitions", ()),
    (reports, "listening_dashboard", ()), (reports, "peak_concurrent_plays", ()),
    (checks, "star_reference_check", ()), (climate, "nearest_populated_place", ()),
    (reports, "user_history_build", ()),
]


def _sql(module, name):
    return getattr(module, f"{name.upper()}_SQL")


@pytest.mark.parametrize("module,name,ignore", JOBS, ids=[j[1] for j in JOBS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, module, name, ignore, which):
    root = request.getfixturevalue(which)
    df = getattr(module, name)(spark, root)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert schema == SCHEMAS[name]
    if ignore:
        df = df.drop(*ignore)
    problem = compare.diff(df, root, _sql(module, name))
    assert problem == "", f"{name} differs from its SQL:\n{problem}"


def test_custom_select_load_binds_columns_by_position(spark, small):
    df = admin.custom_select_load(spark, small)
    assert compare.diff(df, small, admin.LEVEL_USE_SQL) == ""
    target = admin.struct_of("low string, high bigint")
    loaded = admin.load_from_select(spark, "SELECT 1 AS x, 2 AS x", target)
    assert [tuple(r) for r in loaded.collect()] == [("1", 2)]


def test_sql_results_are_not_empty(small):
    """Each statement returns rows on the smallest scale, so the comparisons mean something."""
    empty = []
    for module, name, _ in JOBS:
        if name in ("songplay_id_collisions", "star_key_uniqueness",
                    "climate_duplicate_report"):
            continue
        if not compare.duck_rows(small, _sql(module, name)):
            empty.append(name)
    assert empty == []


@pytest.mark.parametrize("module,name,ignore", [
    (music, "lake_star_build", ("songplay_id",)), (music, "row_star_build", ()),
    (music, "hourly_star_load", ()), (reports, "song_monthly_ranking", ()),
    (reports, "unmatched_play_report", ()), (climate, "climate_star_build", ()),
    (climate, "temperature_name_join", ()),
], ids=lambda x: x if isinstance(x, str) else "")
@pytest.mark.parametrize("setting,value", [("spark.sql.autoBroadcastJoinThreshold", "-1"),
                                           ("spark.sql.shuffle.partitions", "1")])
def test_results_do_not_depend_on_join_strategy_or_partitioning(
        spark, small, module, name, ignore, setting, value):
    """Sort-merge joins (as on data too big to broadcast) and a single shuffle partition give
    the same rows."""
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        df = getattr(module, name)(spark, small)
        if ignore:
            df = df.drop(*ignore)
        assert compare.diff(df, small, _sql(module, name)) == ""
    finally:
        spark.conf.set(setting, before)
