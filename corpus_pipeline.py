"""From raw documents to a weighted training mix.

``run(spark, tables_dir)`` applies the stages in turn. Each gets the documents its predecessor kept and
returns the same columns, but for the last, which tells how much of each document the mix takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulstream.llm import decontamination, language, longmatches, mixing, nearcopies
from haulstream.llm.tables import read_corpus
from haulstream.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents in none of the corpus's languages: letter junk, other languages and texts without a letter."""
    return language.keep_known_languages(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each class of near copies."""
    return nearcopies.drop_near_copies(docs)


def cut_long_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that other places of the corpus have, too."""
    return longmatches.without_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark."""
    return decontamination.drop_leaks(docs, read_corpus(spark, tables_dir, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix what is left by the weights of its sources."""
    return mixing.mix_totals(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("long_repeats", cut_long_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_by_weight),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is kept as a Parquet table in the shared work folder."""
    docs, folder = read_corpus(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
