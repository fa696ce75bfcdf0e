"""A corpus from raw documents to tokens, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; it is written as Parquet and read
again as the next stage's ``docs``, so that a lost executor costs no more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe_automaton, disclosure, mixing, near_duplicates, quality_rules, queries
from starloom.session import new_workspace


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality_rules.judge(docs).where("kept").select(*docs.columns)


def near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and terms that give it away, by their kind."""
    return disclosure.sanitise(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take words from each source by its weight; sources in demand come twice."""
    return mixing.mix_documents(docs, queries.source_weights, queries.MIXTURE_SHARE)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text; the token ids take the place of the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)
    return bpe_automaton.encode_documents(docs, path).withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES = [
    ("quality_rules", quality),
    ("near_duplicates", near_duplicate),
    ("personal_data", personal_data),
    ("source_mixture", mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
