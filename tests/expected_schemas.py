"""Output columns and types of every job compared with SQL, as users read them."""

SCHEMAS = {
    "activity_typed": (
        "artist string, auth string, first_name string, gender string, item_in_session "
        "bigint, last_name string, length double, level string, location string, method "
        "string, page string, registration bigint, session_id bigint, song string, status"
        " int, ts bigint, user_agent string, user_id bigint, source_file string"
    ),
    "catalogue_typed": (
        "song_id string, num_songs int, artist_id string, artist_latitude double, "
        "artist_longitude double, artist_location string, artist_name string, title "
        "string, duration double, year int"
    ),
    "log_day_slice": (
        "artist string, auth string, first_name string, gender string, item_in_session "
        "bigint, last_name string, length double, level string, location string, method "
        "string, page string, registration bigint, session_id bigint, song string, status"
        " int, ts bigint, user_agent string, user_id bigint, source_file string"
    ),
    "songs_distinct": "song_id string, title string, artist_id string, year int, duration double",
    "songs_first": "song_id string, title string, artist_id string, year int, duration double",
    "artists_distinct": (
        "artist_id string, name string, location string, latitude double, longitude "
        "double"
    ),
    "artists_first": (
        "artist_id string, name string, location string, latitude double, longitude "
        "double"
    ),
    "song_with_artist": (
        "song_id string, title string, artist_id string, name string, duration double, "
        "year int"
    ),
    "users_distinct": "user_id bigint, first_name string, last_name string, gender string, level string",
    "users_current": "user_id bigint, first_name string, last_name string, gender string, level string",
    "time_dim": (
        "start_time timestamp_ntz, hour int, day int, week int, month int, year int, "
        "weekday int"
    ),
    "weekday_numbering": "play_date date, monday0 int, sunday1 int, sunday0 int, play_count bigint",
    "play_local_time": "session_id bigint, item_in_session bigint, ts bigint, local_time string",
    "lake_star_build": (
        "songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, "
        "song_id string, artist_id string, session_id bigint, location string, user_agent"
        " string, year int, month int"
    ),
    "warehouse_star_build": (
        "songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, "
        "song_id string, artist_id string, session_id bigint, location string, user_agent"
        " string"
    ),
    "row_star_build": (
        "songplay_id bigint, start_time bigint, user_id bigint, level string, song_id "
        "string, artist_id string, session_id bigint, location string, user_agent string"
    ),
    "hourly_star_load": (
        "songplay_id string, start_time timestamp_ntz, user_id bigint, level string, "
        "song_id string, artist_id string, session_id bigint, location string, user_agent"
        " string"
    ),
    "songplays_rounded_match": (
        "start_time timestamp_ntz, user_id bigint, level string, song_id string, "
        "artist_id string, session_id bigint, item_in_session bigint, location string, "
        "user_agent string"
    ),
    "songplay_id_collisions": "songplay_id string, copies bigint, distinct_plays bigint, distinct_songs bigint",
    "first_plays_by_song": (
        "position int, songplay_id bigint, start_time bigint, user_id bigint, level "
        "string, song_id string, artist_id string, session_id bigint, location string, "
        "user_agent string"
    ),
    "star_non_empty_check": "table_name string, rows bigint, passed boolean",
    "star_key_uniqueness": "table_name string, key_value string, copies bigint",
    "staging_constraint_report": (
        "table_name string, column_name string, rule string, violations bigint, rows "
        "bigint"
    ),
    "star_append_rerun": (
        "user_id bigint, first_name string, last_name string, gender string, level "
        "string, copies bigint"
    ),
    "export_typed": (
        "artist string, auth string, first_name string, gender string, item_in_session "
        "bigint, last_name string, length double, level string, location string, method "
        "string, page string, registration bigint, session_id bigint, song string, status"
        " int, ts bigint, user_id bigint"
    ),
    "lookup_tables_build": (
        "artist string, first_name string, gender string, item_in_session bigint, "
        "last_name string, length double, level string, location string, session_id "
        "bigint, song string, user_id bigint"
    ),
    "extract_csv_roundtrip": (
        "artist string, first_name string, gender string, item_in_session string, "
        "last_name string, length string, level string, location string, session_id "
        "string, song string, user_id string"
    ),
    "song_play_history_table": (
        "session_id bigint, item_in_session bigint, artist string, song string, length "
        "double"
    ),
    "song_playlist_session_table": (
        "session_id bigint, user_id bigint, item_in_session bigint, artist string, song "
        "string, first_name string, last_name string"
    ),
    "songplay_username_table": "user_id bigint, song string, first_name string, last_name string",
    "play_at_position": "artist string, song string, length double",
    "session_playlist": (
        "position int, item_in_session bigint, artist string, song string, first_name "
        "string, last_name string"
    ),
    "song_listeners": "user_id bigint, first_name string, last_name string",
    "session_song_counts": (
        "session_id bigint, user_id bigint, plays bigint, distinct_songs bigint, "
        "first_item bigint, last_item bigint"
    ),
    "city_keys": "city_key int, city string, country string",
    "temperature_staged": (
        "dt date, average_temperature double, average_temperature_uncertainty double, "
        "city string, country string, latitude string, longitude string, city_key int"
    ),
    "temperature_name_join": (
        "dt date, average_temperature double, average_temperature_uncertainty double, "
        "city string, country string, latitude string, longitude string, city_key int"
    ),
    "population_staged": (
        "code string, city string, population bigint, latitude double, longitude double, "
        "country string, city_key int"
    ),
    "city_dim": (
        "city_key int, code string, city string, latitude double, longitude double, "
        "country string"
    ),
    "date_dim": "date date, day int, month int, year int",
    "climate_star_build": "date date, city_key int, temperature double, population bigint",
    "climate_table_counts": "table_name string, rows bigint",
    "climate_duplicate_report": "table_name string, key_value string, copies bigint",
    "climate_at": "date date, city_key int, temperature double, population bigint",
    "temperature_series": "date date, temperature double",
    "population_json_roundtrip": (
        "code string, city string, population bigint, latitude double, longitude double, "
        "country string, city_key int"
    ),
    "column_fill_counts": "table_name string, column_name string, non_missing bigint, rows bigint",
    "city_yearly_temperature": (
        "city string, country string, year int, months int, mean_temperature double, "
        "complete boolean"
    ),
    "city_warming_trend": (
        "city string, country string, years int, first_year int, last_year int, "
        "slope_per_century double"
    ),
    "country_monthly_temperature": (
        "country string, dt date, cities bigint, mean_temperature double, min_temperature"
        " double, max_temperature double"
    ),
    "temperature_anomalies": (
        "city string, country string, dt date, temperature double, baseline double, "
        "anomaly double"
    ),
    "population_weighted_temperature": (
        "country string, year int, weighted_temperature double, rows bigint, "
        "population_total bigint"
    ),
    "city_coverage_report": (
        "city string, country string, first_dt date, last_dt date, months bigint, "
        "null_months bigint, gap_months bigint, copies bigint"
    ),
    "city_name_clashes": "city string, countries bigint, readings bigint, readings_after_name_join bigint",
    "song_monthly_ranking": "year int, month int, song_id string, plays bigint, listeners bigint, rank int",
    "artist_play_counts": (
        "artist_id string, plays bigint, listeners bigint, songs bigint, first_play "
        "bigint, last_play bigint"
    ),
    "daily_active_users": "activity_date date, level string, active_users bigint, plays bigint",
    "plays_by_hour_level": "hour int, level string, plays bigint, share double",
    "session_summary": (
        "session_id bigint, user_id bigint, start_ts bigint, end_ts bigint, duration_ms "
        "bigint, events bigint, plays bigint, max_item bigint"
    ),
    "user_level_changes": (
        "user_id bigint, changed_at bigint, session_id bigint, item_in_session bigint, "
        "from_level string, to_level string"
    ),
    "unmatched_play_report": (
        "song string, artist string, plays bigint, whole_second boolean, loose_text "
        "boolean"
    ),
    "catalogue_conflicts": "kind string, id string, versions bigint, files bigint",
    "page_daily_counts": "event_date date, page string, events bigint, users bigint, logged_out bigint",
    "late_arrival_report": (
        "source_file string, file_date date, rows bigint, copies bigint, late_rows "
        "bigint, max_days_late int"
    ),
    "catalogue_match_rate": (
        "year int, month int, plays bigint, exact bigint, whole_second_only bigint, "
        "unmatched bigint, exact_share double"
    ),
    "city_population_coverage": (
        "country string, cities bigint, cities_with_population bigint, population_rows "
        "bigint, covered_share double"
    ),
    "user_retention_by_first_week": (
        "cohort_week date, week_offset int, active_users bigint, cohort_users bigint, "
        "retention double"
    ),
    "listening_dashboard": (
        "grouped_by string, month date, region string, level string, plays bigint, listeners "
        "bigint, hours double"
    ),
    "peak_concurrent_plays": "activity_date date, peak_plays bigint, peak_at bigint",
    "star_reference_check": (
        "fact_table string, fact_column string, dimension_table string, fact_rows bigint, "
        "null_keys bigint, missing_keys bigint"
    ),
    "song_transitions": "from_song_id string, to_song_id string, transitions bigint, sessions bigint",
    "nearest_populated_place": (
        "city string, country string, latitude string, longitude string, place string, "
        "place_code string, population bigint, distance_km double"
    ),
    "user_history_build": (
        "session_id bigint, item_in_session bigint, ts bigint, user_id bigint, version int, "
        "valid_from bigint, valid_to bigint, level string"
    ),
}
