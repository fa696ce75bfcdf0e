"""Writers for the tables the jobs produce.

Partitioned writes go through a ``rebalance`` hint: adaptive execution then splits a hot
partition value (a busy month, a prolific artist) over several tasks instead of one, while
still writing few files per partition directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.ids import bucket_of
from starloom.session import shuffle_tasks

BUCKET_COLUMN = "bucket"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows whose partition column is null


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace (or append to) a Parquet table."""
    df.write.mode(mode).parquet(path)


def reload_staging(df: DataFrame, path: str) -> DataFrame:
    """Empty a staging table and load ``df`` into it; return the table as loaded."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite",
                      dynamic: bool = False, tasks: int | None = None,
                      unique_id: str | None = None, first_id: int = 0) -> None:
    """Write a table partitioned by ``by``.

    By default rows are rebalanced by the partition columns, which lets adaptive execution
    split a hot partition value over several tasks. For partition columns with very many
    values and a small bounded share each (songs by artist), ``tasks`` instead hash-partitions
    into that many tasks, so thousands of directories are written in parallel rather than by
    the one task a small input would be coalesced to.

    With ``dynamic=True`` an overwrite replaces only the partitions present in ``df`` and
    leaves all others untouched.

    ``unique_id`` names a column that gets sparse unique ids from ``first_id`` on. They are made
    in the writing stage, after the last shuffle, so a repeated task cannot repeat another's ids.
    """
    laid = df.repartition(tasks, *by) if tasks else df.hint("rebalance", *by)
    if unique_id:
        laid = laid.withColumn(unique_id, F.monotonically_increasing_id() + F.lit(first_id))
    writer = laid.write.mode(mode).partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_small_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace a table whose partition columns have very many values with a few rows each.

    Spark's local file system may start a process for each folder and file to set its permissions, which
    takes far longer than writing a few rows. In a shared folder (``file:``), tasks therefore write the
    files themselves. Each takes its final name when it is complete, and a repeated task replaces
    what it had written. Other stores are written by Spark.
    """
    spark = df.sparkSession
    tasks = shuffle_tasks(spark)
    if not path.startswith("file:"):
        write_partitioned(df, path, by, tasks=tasks)
        return
    marker = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    none = spark.createDataFrame([], df.schema)
    none.write.mode("overwrite").option(marker, "false").partitionBy(*by).parquet(path)
    values = [F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit(NO_VALUE)) for c in by]
    laid = df.repartition(tasks, *by).select(F.array(*values).alias("_values"), *df.drop(*by).columns)
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    write = _folder_writer("/" + path.removeprefix("file:").lstrip("/"), list(by), codec, uuid.uuid4().hex)
    laid.sortWithinPartitions("_values").mapInArrow(write, "folders long").write.format("noop").mode("overwrite").save()
    none.write.mode("append").partitionBy(*by).parquet(path)  # marks the table as complete


def _folder_writer(root: str, by: list[str], codec: str, run: str):
    """A function for ``mapInArrow`` that writes rows, sorted by ``_values``, to one file for each folder."""

    def write(batches: Iterator) -> Iterator:
        import os
        import re
        from itertools import groupby

        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{run}.parquet"
        current, writer, folder, folders = None, None, "", 0
        unfinished = f".{task.taskAttemptId()}-{name}"

        def finish() -> None:
            writer.close()
            os.replace(f"{folder}/{unfinished}", f"{folder}/{name}")

        for batch in batches:
            rows, start = batch.drop_columns(["_values"]), 0
            for values, same in groupby(batch.column("_values").to_pylist()):
                if values != current:
                    if writer:
                        finish()
                    escaped = [re.sub(r"""["#%'*/:=?\\{\[\]^\x01-\x1f\x7f]""", lambda m: f"%{ord(m[0]):02X}", v)
                               for v in values]
                    folder = "/".join([root, *(f"{c}={v}" for c, v in zip(by, escaped))])
                    os.makedirs(folder, exist_ok=True)
                    writer = pq.ParquetWriter(f"{folder}/{unfinished}", rows.schema, compression=codec)
                    current, folders = values, folders + 1
                length = sum(1 for _ in same)
                writer.write_batch(rows.slice(start, length))
                start += length
        if writer:
            finish()
        yield pa.RecordBatch.from_pydict({"folders": pa.array([folders], pa.int64())})

    return write


def replace_partitions(df: DataFrame, path: str, by: Sequence[str], chosen: Sequence[tuple] = ()) -> None:
    """Write ``df`` over its own partitions of a stored table, and empty the ``chosen`` ones, given as
    tuples of ``by`` values, for which it has no rows. All others keep their files. ``df`` may read the
    same table, as partitions are replaced after the whole job."""
    spark = df.sparkSession
    filled = {tuple(r) for r in df.select(*by).distinct().collect()}
    if filled:
        write_partitioned(df, path, by, dynamic=True)
    empty = spark.createDataFrame([], df.drop(*by).schema)
    for values in set(chosen) - filled:
        folder = "/".join(f"{c}={NO_VALUE if v is None else v}" for c, v in zip(by, values))
        write_parquet(empty, f"{path}/{folder}")


def write_csv_quoted(df: DataFrame, path: str, header: bool = True, sep: str = ",",
                     quote_all: bool = True) -> None:
    """CSV with a header line, every field quoted and inner quotes doubled.

    Leading and trailing spaces are kept. With every field quoted, NULL and the empty string
    are both written as ``""``; callers that must tell them apart write a NULL marker.
    """
    (df.write.mode("overwrite")
     .option("header", header).option("sep", sep)
     .option("quote", '"').option("escape", '"').option("quoteAll", quote_all)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", None).option("emptyValue", '""')
     .csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = ",", header_rows: int = 1) -> None:
    """Delimited text with 0 or 1 header lines; fields holding the delimiter, quotes or line
    breaks are quoted with inner quotes doubled."""
    if header_rows not in (0, 1):
        raise ValueError("header_rows must be 0 or 1")
    (df.write.mode("overwrite")
     .option("header", header_rows == 1).option("sep", sep)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""')
     .csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; NULL fields are written as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_concatenated_json(df: DataFrame, path: str, records_per_file: int = 200_000) -> None:
    """JSON objects separated by a single space instead of newlines, the form bulk loaders of
    the warehouse accept. Files hold at most ``records_per_file`` objects so a reader can take
    each file whole."""
    text = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
                     .alias("value"))
    (text.write.mode("overwrite").option("lineSep", " ")
     .option("maxRecordsPerFile", records_per_file).text(path))


def write_lookup_table(df: DataFrame, path: str, key: Sequence[str],
                       cluster_by: Sequence[str] = (), buckets: int = 64,
                       tasks: int | None = None) -> None:
    """Lay a table out for lookups by ``key``: rows are grouped into ``buckets`` directories by
    a stable hash of the key and sorted by key and clustering columns inside each file.

    A reader that knows the key computes its bucket and scans one directory, and Parquet
    row-group statistics skip most of that. Range partitioning on (bucket, key, clustering)
    spreads a bucket holding a hot key over several tasks and files.
    """
    order = [BUCKET_COLUMN, *key, *cluster_by]
    laid = df.withColumn(BUCKET_COLUMN, bucket_of(buckets, *key))
    if tasks is None:
        tasks = shuffle_tasks(df.sparkSession)
    laid = laid.repartitionByRange(max(1, tasks), *order).sortWithinPartitions(*order)
    laid.write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               batch_size: int = 10_000, properties: dict | None = None,
               partitions: int | None = None) -> None:
    """Load a table into a relational database in batches of ``batch_size`` rows, with at
    most ``partitions`` concurrent connections."""
    if partitions is not None:
        df = df.coalesce(partitions)
    writer = df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
