"""Prepares ``documents`` for training: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewatch.llm.decontamination import remove_benchmark_text
from ridewatch.llm.jaccard_join import keep_one_of_each
from ridewatch.llm.language_id import keep_identified, language_dictionaries
from ridewatch.llm.packing import pack_documents
from ridewatch.llm.quality import keep_good, train_quality_model
from ridewatch.llm.tables import read_corpus, saved

#: A language must be told by a margin of about one byte over the next best.
MIN_LANGUAGE_SCORE = 0.6
MIN_QUALITY_SCORE = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return keep_identified(docs, language_dictionaries(docs), MIN_LANGUAGE_SCORE)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read like those labelled as bad."""
    return keep_good(docs, train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), MIN_QUALITY_SCORE)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that are mostly benchmark text."""
    return remove_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into training sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("language", identify_languages),
    ("quality", keep_quality),
    ("near_duplicates", drop_duplicates),
    ("decontamination", remove_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each one's result stored before the next reads it."""
    docs = read_corpus(spark, sf_dir, "documents", ["*"])
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
