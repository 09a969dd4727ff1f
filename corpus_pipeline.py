"""Prepare a document corpus for training: five stages, each on what the one before kept.

``STAGES`` lists the stages by name. Each takes the session, the documents and the folder of
the tables, and returns the documents that go on; the last returns token ids
and the text decoded from them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.llm.language_id import known_language_documents
from probelens.llm.line_dedup import drop_repeated_lines
from probelens.llm.mixing import sampled_mix
from probelens.llm.near_duplicates import first_of_each_group
from probelens.llm.sentencepiece_bpe import default_model, with_tokens
from probelens.llm.storage import set_aside, shared_folder


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or mostly in none of the labelled languages."""
    return known_language_documents(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete later copies of passages; documents that keep no word go. ``n_chars`` follows the text."""
    docs, restore = set_aside(docs, ("n_lines", "n_removed"))
    cleaned = drop_repeated_lines(docs)
    shorter = F.col("n_removed") > 0
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(shorter, length).otherwise(F.col("n_chars")))
    return restore(cleaned.where(~shorter | F.col("text").rlike(r"\S")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return first_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their weights."""
    return sampled_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text that they decode to."""
    return with_tokens(docs, default_model()).drop("text")


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("token ids", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
