"""Operators that join on row numbers give whole results when the number of cores, and with it the way
files are cut into tasks, changes between planning and running, and whatever the columns are called."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm import disclosure, mixing, near_duplicates, queries

CLASHING = ("row", "_row", "_at", "spans", "pass", "doc")
SPLITS = "spark.sql.files.minPartitionNum"


@pytest.fixture(scope="module")
def docs(spark, small):
    """The small documents in several files, with columns named like those that operators add."""
    path = spark.sparkContext.getCheckpointDir() + "/clashing-documents"
    spark.read.parquet(f"{small}/documents.parquet").withColumns({c: F.lit("x") for c in CLASHING}).repartition(3).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


OPERATORS = {
    "drop_near_duplicates": near_duplicates.drop_near_duplicates,
    "sanitise": disclosure.sanitise,
    "mix_documents": lambda docs: mixing.mix_documents(docs, queries.source_weights, 1.5),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_do_not_depend_on_how_files_are_cut(spark, docs, name):
    results = []
    for last in ("2", "9"):
        spark.conf.set(SPLITS, "2")
        try:
            found = OPERATORS[name](docs)
            spark.conf.set(SPLITS, last)
            assert found.columns == docs.columns
            results.append(Counter(r["text"] for r in found.collect()))
        finally:
            spark.conf.unset(SPLITS)
    assert results[0] == results[1] and results[0]
