"""Readers for raw files: JSON lines, whole JSON documents, concatenated JSON, CSV, and
staging loaders that bind fields to a typed table by name, by JSONPath or by position."""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sinks.files import BUCKET_COLUMN
from starloom.functions.ids import bucket_of


def read_json_tree(spark: SparkSession, root: str, schema: T.StructType | None = None,
                   glob: str = "*.json") -> DataFrame:
    """Every file matching ``glob`` at any depth under ``root``, as JSON lines."""
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(root)


def read_json_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines at a path or glob with a declared schema: no inference pass."""
    return spark.read.schema(schema).json(path)


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with types inferred from the data (a full extra pass over the files)."""
    return spark.read.json(path)


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: position, name, type and nullability, e.g. to report
    what an inferring reader decided."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, field string, data_type string, nullable boolean")


def read_json_document(spark: SparkSession, path: str,
                       schema: T.StructType | None = None) -> DataFrame:
    """Files that each hold one JSON document (an array of records or one object)."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",",
                      multi_line: bool = True) -> DataFrame:
    """CSV with a header line and inferred column types; ``multi_line`` as in ``read_csv_text``."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", multi_line).csv(path))


def conform_inferred(df: DataFrame, target: T.StructType) -> DataFrame:
    """Columns of an inferring CSV reader with the types of ``target``, found by name. Empty text
    is NULL, as a CSV file with every field quoted writes both alike."""
    return df.select(*[
        (F.nullif(F.col(f.name).cast("string"), F.lit("")) if isinstance(f.dataType, T.StringType)
         else F.col(f.name).cast(f.dataType)).alias(f.name) for f in target.fields])


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType | None = None,
                  header: bool = True, sep: str = ",", multi_line: bool = True) -> DataFrame:
    """CSV fields as text, exactly as written: spaces kept, doubled quotes undone.

    Fields may hold line breaks; where they never do, ``multi_line=False`` lets Spark read one
    large file in several tasks.

    Without a schema the column names come from the header line and every column is text.
    """
    reader = (spark.read.option("header", header).option("sep", sep)
              .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("inferSchema", False))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


# A flat JSON object: anything but braces and quotes, or a quoted string with escapes.
_FLAT_OBJECT = r'\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}'


def read_concatenated_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Files of flat JSON objects written one after another with no newline between them.

    Spark's JSON reader returns only the first object of such a line, so each file is read
    whole and split with a quote-aware pattern: braces inside string values never split an
    object. Files are read in parallel, one task per file.
    """
    whole = spark.read.option("wholetext", True).text(path)
    objects = whole.select(F.explode(F.regexp_extract_all("value", F.lit(_FLAT_OBJECT), 0))
                           .alias("obj"))
    return objects.select(F.from_json("obj", schema).alias("r")).select("r.*")


_TOP_LEVEL = re.compile(r"\$\.\w+")


def stage_json_paths(spark: SparkSession, path: str, target: T.StructType,
                     json_paths: Sequence[str], file_glob: str | None = None) -> DataFrame:
    """JSON lines where the n-th JSONPath feeds the n-th column of ``target``.

    All paths to top-level keys are extracted in one parse of the line, deeper ones singly; the
    values are then cast to the target types (empty text gives NULL, bad text gives NULL).
    """
    if len(json_paths) != len(target.fields):
        raise ValueError(
            f"{len(json_paths)} JSONPaths for {len(target.fields)} columns; they must match")
    reader = spark.read
    if file_glob:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", file_glob)
    lines = reader.text(path)
    keys = {jp: f"_key{i}" for i, jp in enumerate(dict.fromkeys(json_paths)) if _TOP_LEVEL.fullmatch(jp)}
    if keys:
        lines = lines.select("value", F.json_tuple("value", *[jp[2:] for jp in keys]).alias(*keys.values()))
    cols = []
    for field, jp in zip(target.fields, json_paths):
        raw = F.col(keys[jp]) if jp in keys else F.get_json_object("value", jp)
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
        else:
            cols.append(_text_to(raw, field.dataType).alias(field.name))
    return lines.select(*cols)


def stage_json_auto(spark: SparkSession, path: str, target: T.StructType,
                    file_glob: str | None = None) -> DataFrame:
    """JSON lines loaded into ``target`` by matching each column to the object key of the same
    name, ignoring case (``userid`` takes ``userId``). Values are read as text and cast to the
    target types; keys without a column are ignored, columns without a key are NULL."""
    reader = spark.read
    if file_glob:
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", file_glob)
    fields = F.from_json("value", T.MapType(T.StringType(), T.StringType()))
    lines = reader.text(path).select(
        F.transform_keys(fields, lambda k, v: F.lower(k)).alias("_m"))
    cols = []
    for field in target.fields:
        raw = F.col("_m")[field.name.lower()]
        cols.append((raw if isinstance(field.dataType, T.StringType)
                     else _text_to(raw, field.dataType)).alias(field.name))
    return lines.select(*cols)


def read_json_paths_file(spark: SparkSession, path: str) -> list[str]:
    """The ``jsonpaths`` array of a JSONPath mapping file (a small JSON document)."""
    doc = spark.read.option("multiLine", True).json(path).select("jsonpaths").first()
    if doc is None:
        raise ValueError(f"no jsonpaths in {path}")
    return list(doc["jsonpaths"])


def _text_to(c, dtype: T.DataType):
    text = F.nullif(c, F.lit(""))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        # Integer columns also accept decimal text such as '1.5E+12' or '7.0'.
        return F.coalesce(text.try_cast(dtype),
                          F.when(text.try_cast("double").isNotNull(),
                                 F.floor(text.try_cast("double")).try_cast(dtype)))
    return text.try_cast(dtype)


def check_csv_settings(sep: str, header_rows: int) -> None:
    """Reject settings a positional CSV load cannot honour, before anything is touched."""
    if header_rows not in (0, 1):
        raise ValueError(f"header_rows must be 0 or 1, got {header_rows}")
    if len(sep) != 1:
        raise ValueError("the delimiter must be one character")


def stage_csv(spark: SparkSession, path: str, target: T.StructType, sep: str = ",",
              header_rows: int = 1, multi_line: bool = True) -> DataFrame:
    """Delimited text bound by position to ``target``: the n-th field feeds the n-th column.

    ``header_rows`` may be 0 or 1; anything else is rejected before any file is read.
    Empty fields give NULL. ``multi_line`` as in ``read_csv_text``.
    """
    check_csv_settings(sep, header_rows)
    as_text = T.StructType([T.StructField(f"_c{i}", T.StringType())
                            for i in range(len(target.fields))])
    raw = read_csv_text(spark, path, schema=as_text, header=header_rows == 1, sep=sep,
                        multi_line=multi_line)
    cols = []
    for i, field in enumerate(target.fields):
        c = F.col(f"_c{i}")
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        else:
            cols.append(_text_to(c, field.dataType).alias(field.name))
    return raw.select(*cols)


def render_slice_path(template: str, run_date: _dt.date) -> str:
    """Fill a run date into a path template such as
    ``log_data/{year}/{month:02d}/{date}-events.json``."""
    return template.format(year=run_date.year, month=run_date.month, day=run_date.day,
                           date=run_date.isoformat(), ds=run_date.isoformat())


DAILY_LOG_TEMPLATE = "log_data/{year}/{month:02d}/{date}-events.json"


def read_lookup(spark: SparkSession, path: str, key: dict, buckets: int = 64) -> DataFrame:
    """Rows of a table written by ``write_lookup_table`` whose key equals ``key``.

    The bucket of the key is a constant, so the filter prunes to a single partition
    directory; key equality then uses Parquet statistics inside it.
    """
    table = spark.read.parquet(path)
    types = dict((f.name, f.dataType) for f in table.schema.fields)
    lits = [F.lit(v).cast(types[k]) for k, v in key.items()]
    cond = F.col(BUCKET_COLUMN) == bucket_of(buckets, *lits)
    for (k, _), lit in zip(key.items(), lits):
        cond = cond & (F.col(k) == lit)
    return table.filter(cond).drop(BUCKET_COLUMN)
