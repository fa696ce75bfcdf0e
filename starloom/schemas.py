"""Declared schemas of the raw inputs and of every table the jobs write.

Raw schemas use the source spelling of each field (``userId``, ``sessionId``); typed staging
and star tables use snake_case. Declaring schemas up front means no job pays for inference
and a source file with an unexpected type fails loudly instead of drifting.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "double": T.DoubleType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def struct_of(spec: str) -> T.StructType:
    """``"name type, name type"`` with the flat column types the tables use."""
    fields = []
    for item in spec.split(","):
        name, dtype = item.split()
        fields.append(T.StructField(name, _TYPES[dtype]))
    return T.StructType(fields)


# Activity log as it arrives: one JSON object per page hit.
ACTIVITY_RAW = struct_of(
    "artist string, auth string, firstName string, gender string, itemInSession bigint, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId bigint, song string, status bigint, "
    "ts bigint, userAgent string, userId string, source_file string"
)

# Track catalogue as it arrives: one JSON object per song file.
TRACKS_RAW = struct_of(
    "song_id string, num_songs bigint, artist_id string, artist_latitude double, "
    "artist_longitude double, artist_location string, artist_name string, title string, "
    "duration double, year bigint"
)

# Event export: every field is text, as a CSV reader without inference returns it.
EXPORT_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]
EXPORT_RAW = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_FIELDS])

CITY_TEMPERATURES_RAW = struct_of(
    "dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string, "
    "Country string, Latitude string, Longitude string"
)

WORLD_CITIES_RAW = struct_of(
    "Country string, City string, AccentCity string, Region string, Population double, "
    "Latitude double, Longitude double"
)

COUNTRY_CODES_RAW = struct_of("Code string, Name string")

RAW_SCHEMAS = {
    "activity_log": ACTIVITY_RAW,
    "track_files": TRACKS_RAW,
    "event_export": EXPORT_RAW,
    "city_temperatures": CITY_TEMPERATURES_RAW,
    "world_cities": WORLD_CITIES_RAW,
    "country_codes": COUNTRY_CODES_RAW,
}

# Typed staging of the activity log (the warehouse staging table).
STAGING_EVENTS = struct_of(
    "artist string, auth string, first_name string, gender string, item_in_session bigint, "
    "last_name string, length double, level string, location string, method string, "
    "page string, registration bigint, session_id bigint, song string, status int, ts bigint, "
    "user_agent string, user_id bigint, source_file string"
)

# Typed track catalogue (the lake job's declared song schema).
STAGING_SONGS = struct_of(
    "song_id string, num_songs int, artist_id string, artist_latitude double, "
    "artist_longitude double, artist_location string, artist_name string, title string, "
    "duration double, year int"
)

# Typed event export.
EXPORT_TYPED = struct_of(
    "artist string, auth string, first_name string, gender string, item_in_session bigint, "
    "last_name string, length double, level string, location string, method string, "
    "page string, registration bigint, session_id bigint, song string, status int, ts bigint, "
    "user_id bigint"
)

SONGPLAYS = struct_of(
    "songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, "
    "song_id string, artist_id string, session_id bigint, location string, user_agent string"
)
USERS = struct_of(
    "user_id bigint, first_name string, last_name string, gender string, level string"
)
SONGS = struct_of("song_id string, title string, artist_id string, year int, duration double")
ARTISTS = struct_of(
    "artist_id string, name string, location string, latitude double, longitude double"
)
TIME = struct_of(
    "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int"
)

SONG_PLAY_HISTORY = struct_of(
    "session_id bigint, item_in_session bigint, artist string, song string, length double"
)
SONG_PLAYLIST_SESSION = struct_of(
    "session_id bigint, user_id bigint, item_in_session bigint, artist string, song string, "
    "first_name string, last_name string"
)
SONGPLAY_USERNAME = struct_of(
    "user_id bigint, song string, first_name string, last_name string"
)

TEMP_STAGING = struct_of(
    "dt date, average_temperature double, average_temperature_uncertainty double, "
    "city string, country string, latitude string, longitude string, city_key int"
)
POP_STAGING = struct_of(
    "code string, city string, population bigint, latitude double, longitude double, "
    "country string, city_key int"
)
CITY_TABLE = struct_of(
    "city_key int, code string, city string, latitude string, longitude string, country string"
)
TIME_TABLE = struct_of("date date, day int, month int, year int")
MAIN_TABLE = struct_of("date date, city_key int, temperature double, population bigint")


@dataclass(frozen=True)
class TableSpec:
    """A table's declared shape: columns, key and constraints used by checks and DDL."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_bytes: dict[str, int] = field(default_factory=dict)


MUSIC_TABLES = (
    TableSpec("staging_events", STAGING_EVENTS),
    TableSpec("staging_songs", STAGING_SONGS),
    TableSpec("songplays", SONGPLAYS, key=("songplay_id",), not_null=("songplay_id", "start_time")),
    TableSpec("users", USERS, key=("user_id",), not_null=("user_id",)),
    TableSpec("songs", SONGS, key=("song_id",), not_null=("song_id",)),
    TableSpec("artists", ARTISTS, key=("artist_id",), not_null=("artist_id",)),
    TableSpec("time", TIME, key=("start_time",), not_null=("start_time",)),
)

# The row-wise load keeps play times as epoch milliseconds and numbers plays serially.
ROW_SONGPLAYS = struct_of(
    "songplay_id bigint, start_time bigint, user_id bigint, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string"
)
ROW_TIME = struct_of(
    "start_time bigint, hour int, day int, week int, month int, year int, weekday int"
)
ROW_TABLES = (
    TableSpec("songplays", ROW_SONGPLAYS, key=("songplay_id",)),
    TableSpec("users", USERS, key=("user_id",)),
    TableSpec("songs", SONGS, key=("song_id",)),
    TableSpec("artists", ARTISTS, key=("artist_id",)),
    TableSpec("time", ROW_TIME, key=("start_time",)),
)

CLIMATE_TABLES = (
    TableSpec("temp_staging", TEMP_STAGING),
    TableSpec("pop_staging", POP_STAGING),
    TableSpec("city_table", CITY_TABLE, key=("city_key",)),
    TableSpec("time_table", TIME_TABLE, key=("date",)),
    TableSpec("main_table", MAIN_TABLE, key=("city_key", "date")),
)
