"""Readers and writers: exact round trips of awkward values, staging by position and by
JSONPath, key-laid-out tables and versioned tables."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas
from starloom.queries.lookups import read_extract_csv, write_extract_csv
from starloom.sinks.files import (
    write_concatenated_json, write_delimited, write_lookup_table, write_partitioned,
    write_small_partitions,
)
from starloom.sinks.versioned import current_version, read_current, write_next
from starloom.sources.files import (
    read_concatenated_json, read_json_paths_file, read_lookup, render_slice_path, stage_csv,
    stage_json_paths,
)

# Made-up population rows with values that break naive splitting: braces and commas inside
# text, quotes, backslashes, non-ASCII letters and NULLs.
AWKWARD = [
    ("ab", 'Town "},{" End', 1200, 1.5, -2.25, "Name, With Comma", 3),
    ("cd", "Ærø \\ back", 7, None, 0.0, "Côte d'Ivoire", 0),
    ("ef", None, None, 10.125, None, "{x}", None),
]


def test_concatenated_json_round_trip(spark, scratch):
    df = spark.createDataFrame(AWKWARD, schemas.POP_STAGING)
    write_concatenated_json(df, f"{scratch}/pop", records_per_file=2)
    text = spark.read.text(f"{scratch}/pop").collect()
    assert all("\n" not in r[0] for r in text)
    back = read_concatenated_json(spark, f"{scratch}/pop", schemas.POP_STAGING)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(AWKWARD, key=str)


def test_extract_csv_round_trip_keeps_spaces_quotes_and_nulls(spark, scratch):
    from starloom.plans.lookups import EXTRACT_COLUMNS
    # Made-up extract rows.
    data = [(' Band "X", Y ', "", "F", 1, "Lee ", 200.5, "free", "Town, ST", 9, "Song", 7),
            ("B", None, None, None, None, None, None, None, None, None, None)]
    schema = ("artist string, first_name string, gender string, item_in_session bigint, "
              "last_name string, length double, level string, location string, "
              "session_id bigint, song string, user_id bigint")
    df = spark.createDataFrame(data, schema)
    write_extract_csv(df, f"{scratch}/extract")
    back = read_extract_csv(spark, f"{scratch}/extract")
    assert back.columns == EXTRACT_COLUMNS
    got = sorted(map(tuple, back.collect()), key=str)
    want = sorted([tuple(None if v is None else str(v) for v in r) for r in data], key=str)
    assert got == want


def test_stage_csv_binds_by_position_and_rejects_headers(spark, scratch):
    rows = [("2000-01-01", 1.5, None, "Åbo; Town", 'Fin "land"', "60.27N", "22.27E", 4)]
    df = spark.createDataFrame(rows, "a string, b double, c double, d string, e string, "
                                     "f string, g string, h int")
    for header in (0, 1):
        write_delimited(df, f"{scratch}/t{header}", sep=";", header_rows=header)
        got = stage_csv(spark, f"{scratch}/t{header}", schemas.TEMP_STAGING, sep=";",
                        header_rows=header).collect()
        assert len(got) == 1 and got[0]["city"] == "Åbo; Town"
        assert got[0]["country"] == 'Fin "land"' and got[0]["city_key"] == 4
        assert got[0]["average_temperature_uncertainty"] is None
    with pytest.raises(ValueError):
        stage_csv(spark, f"{scratch}/t1", schemas.TEMP_STAGING, header_rows=2)


def test_stage_json_paths(spark, scratch):
    lines = ['{"b": "7", "a": {"x": 1.5E+3}, "c": ""}', '{"b": "", "a": {"x": null}}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/j")
    spark.createDataFrame([(["$.a.x", "$.b", "$.c"],)], "jsonpaths array<string>") \
        .coalesce(1).write.json(f"{scratch}/paths")
    paths = read_json_paths_file(spark, f"{scratch}/paths")
    target = T.StructType.fromDDL("x bigint, b bigint, c string")
    got = sorted(map(tuple, stage_json_paths(spark, f"{scratch}/j", target, paths).collect()),
                 key=str)
    assert got == sorted([(1500, 7, ""), (None, None, None)], key=str)
    with pytest.raises(ValueError):
        stage_json_paths(spark, f"{scratch}/j", target, paths[:2])


def test_lookup_table_prunes_to_one_bucket(spark, scratch):
    df = spark.createDataFrame([(s, i, f"a{s}-{i}") for s in range(50) for i in range(3)],
                               "session_id long, item long, artist string")
    write_lookup_table(df, f"{scratch}/t", ["session_id"], ["item"], buckets=8, tasks=4)
    hit = read_lookup(spark, f"{scratch}/t", {"session_id": 17}, buckets=8)
    assert sorted(r["item"] for r in hit.collect()) == [0, 1, 2]
    plan = hit._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*\(bucket#\d+ = \d+\)", plan), plan


def test_one_large_csv_file_is_read_in_several_tasks(spark, scratch):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("a"), F.lit("x" * 40).alias("b"))
    write_delimited(rows.coalesce(1), f"{scratch}/csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        table = stage_csv(spark, f"{scratch}/csv", schemas.struct_of("a bigint, b string"), multi_line=False)
        parts = table.select(F.spark_partition_id()).distinct().count()
        assert (table.count(), table.agg(F.sum("a")).first()[0]) == (20_000, 199_990_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert parts > 4


def test_versioned_table(spark, scratch):
    root = f"{scratch}/v"
    assert current_version(spark, root) is None
    write_next(spark.range(3), root)
    write_next(read_current(spark, root).union(spark.range(10, 12)), root)
    assert current_version(spark, root) == 2
    assert read_current(spark, root).count() == 5


def test_unfinished_versions_are_not_read(spark, scratch):
    root = f"{scratch}/v"
    spark.range(9).write.parquet(f"{root}/version=1")  # written, but never recorded as finished
    assert current_version(spark, root) is None
    write_next(spark.range(3), root)
    spark.range(9).write.parquet(f"{root}/version=2")
    assert read_current(spark, root).count() == 3


def test_render_slice_path():
    import datetime as dt
    assert render_slice_path("log_data/{year}/{month:02d}/{date}-events.json",
                             dt.date(2024, 3, 7)) == "log_data/2024/03/2024-03-07-events.json"


def test_stage_json_auto_matches_keys_ignoring_case(spark, scratch):
    lines = ['{"userId": "7", "firstName": "Ann", "registration": 1.5E+12, "extra": 1}',
             '{"userid": "", "FIRSTNAME": null}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/j")
    from starloom.sources.files import stage_json_auto
    target = T.StructType([T.StructField("userid", T.LongType()),
                           T.StructField("firstname", T.StringType()),
                           T.StructField("registration", T.LongType()),
                           T.StructField("missing", T.StringType())])
    got = sorted(map(tuple, stage_json_auto(spark, f"{scratch}/j", target).collect()), key=str)
    assert got == sorted([(7, "Ann", 1500000000000, None), (None, None, None, None)], key=str)


def test_schema_report_of_inferred_json(spark, scratch):
    from starloom.sources.files import read_json_inferred, schema_report
    lines = ['{"userId": "7", "ts": 1730000000000, "length": 1.5, "page": "NextSong"}']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/j")
    got = [tuple(r) for r in schema_report(read_json_inferred(spark, f"{scratch}/j")).collect()]
    assert got == [(0, "length", "double", True), (1, "page", "string", True),
                   (2, "ts", "bigint", True), (3, "userId", "string", True)]


def test_reset_namespace_recreates_empty_tables(spark, scratch):
    from starloom.sinks.catalog import reset_namespace
    report = reset_namespace(spark, "music_test", f"{scratch}/music", schemas.MUSIC_TABLES)
    spark.createDataFrame([("x", "y", "z", 1, 2.0)], schemas.SONGS).write.mode("append") \
        .insertInto("music_test.songs")
    assert spark.table("music_test.songs").count() == 1
    report = reset_namespace(spark, "music_test", f"{scratch}/music", schemas.MUSIC_TABLES)
    got = {r["table_name"]: r["columns"] for r in report.collect()}
    assert got == {t.name: len(t.schema.fields) for t in schemas.MUSIC_TABLES}
    assert spark.table("music_test.songs").count() == 0
    assert spark.table("music_test.time").schema == schemas.TIME


def test_rebuild_replaces_partitions_backfill_keeps_others(spark, scratch):
    from starloom.session import apply_recommended_conf
    from starloom.sinks.files import write_partitioned
    apply_recommended_conf(spark)
    first = spark.createDataFrame([(1, 2024, 10), (2, 2024, 11)], "v int, year int, month int")
    write_partitioned(first, f"{scratch}/t", ["year", "month"])
    rebuilt = spark.createDataFrame([(3, 2024, 11)], "v int, year int, month int")
    write_partitioned(rebuilt, f"{scratch}/t", ["year", "month"])
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()] == [(3, 2024, 11)]
    write_partitioned(first, f"{scratch}/u", ["year", "month"])
    write_partitioned(rebuilt, f"{scratch}/u", ["year", "month"], dynamic=True)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/u").collect()) == \
        [(1, 2024, 10), (3, 2024, 11)]


def test_json_readers_and_writer(spark, scratch):
    from starloom.sinks.files import write_json_lines
    from starloom.sources.files import (
        read_csv_inferred, read_json_document, read_json_tree, read_json_typed,
    )
    rows = [("a", None, 1.5), ("b", "x", None)]
    df = spark.createDataFrame(rows, "k string, v string, d double")
    # Files at different depths, as daily log folders are laid out.
    write_json_lines(df.filter("k = 'a'"), f"{scratch}/tree/2024/10")
    write_json_lines(df.filter("k = 'b'"), f"{scratch}/tree/2024/11/deeper")
    text = spark.read.text(f"{scratch}/tree/2024/10").collect()[0][0]
    assert '"v":null' in text  # NULL fields are written, not dropped
    schema = T.StructType.fromDDL("k string, v string, d double")
    got = sorted(map(tuple, read_json_tree(spark, f"{scratch}/tree", schema).collect()))
    assert got == rows
    typed = read_json_typed(spark, f"{scratch}/tree/2024/10/*.json", schema).collect()
    assert [tuple(r) for r in typed] == [rows[0]]
    import json
    doc = json.dumps([{"Code": "FR", "Name": "France"}, {"Code": "CI", "Name": "Côte d'Ivoire"}],
                     ensure_ascii=False)
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.text(f"{scratch}/doc")
    codes = read_json_document(spark, f"{scratch}/doc")
    assert sorted(tuple(r) for r in codes.select("Code", "Name").collect()) == [
        ("CI", "Côte d'Ivoire"), ("FR", "France")]
    csv = ['dt,AverageTemperature,City', '1900-01-01,1.5,"Town, ST"', '1900-02-01,,X']
    spark.createDataFrame([(x,) for x in csv], "value string").coalesce(1) \
        .write.text(f"{scratch}/csv")
    inferred = read_csv_inferred(spark, f"{scratch}/csv")
    assert dict(inferred.dtypes) == {"dt": "date", "AverageTemperature": "double",
                                     "City": "string"}
    assert inferred.filter("City = 'Town, ST'").count() == 1


def test_small_partitions_equal_those_that_spark_writes(spark, scratch):
    # Made-up artist ids with characters that folder names can't hold as they are.
    ids = ["AR1", "a/b=c%", "it's: [x] ^", "", None, "two words"]
    rows = [(i, f"song {i}", i % 2 or None, ids[i % 6], i / 4) for i in range(60)]
    df = spark.createDataFrame(rows, "song_id long, title string, year int, artist_id string, duration double")
    write_partitioned(df, f"{scratch}/spark", ["year", "artist_id"])
    write_small_partitions(df.limit(5), f"file:{scratch}/own", ["year", "artist_id"])
    write_small_partitions(df, f"file:{scratch}/own", ["year", "artist_id"])  # replaces the first

    def folders(name):
        return {p.parent.relative_to(f"{scratch}/{name}") for p in Path(scratch, name).rglob("part-*.parquet")}

    assert folders("own") == folders("spark")
    own, expected = (spark.read.parquet(f"{scratch}/{name}") for name in ("own", "spark"))
    assert own.schema == expected.schema
    assert sorted(own.collect(), key=str) == sorted(expected.collect(), key=str)
    assert Path(scratch, "own", "_SUCCESS").exists()


def test_small_partitions_are_written_without_starting_processes(spark, scratch):
    """500 folders; Spark's own writer takes three processes and 25 ms for each where it has no native code."""
    df = spark.range(500).select("id", (F.col("id") % 7).alias("year"), F.col("id").cast("string").alias("artist_id"))
    write_small_partitions(df, f"file:{scratch}/t", ["year", "artist_id"])
    files = list(Path(scratch, "t").rglob("part-*.parquet"))
    assert len(files) == 500
    assert not list(Path(scratch, "t").rglob(".part-*.crc"))  # Hadoop's local file system adds these
