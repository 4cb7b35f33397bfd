"""Corpus jobs: each takes ``(spark, data_dir)`` and runs one operator over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.llm.decontamination import contamination_report
from ridewatch.llm.embedding_dedup import near_duplicate_vectors
from ridewatch.llm.jaccard_join import near_duplicate_texts
from ridewatch.llm.language_id import identify_language, language_dictionaries
from ridewatch.llm.language_model import score_texts
from ridewatch.llm.licenses import scan_licences
from ridewatch.llm.packing import pack_documents
from ridewatch.llm.quality import score_quality, train_quality_model
from ridewatch.llm.sentence_pieces import decode_texts, encode_texts
from ridewatch.llm.sharding import assign_shards
from ridewatch.llm.tables import crc_remainder, read_corpus


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document: four fifths of their five-word shingles are shared."""
    return near_duplicate_texts(read_corpus(spark, data_dir, "documents", ["doc_id", "text"]))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words found in each document."""
    return contamination_report(read_corpus(spark, data_dir, "documents", ["doc_id", "text"]), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most 2048 tokens."""
    return pack_documents(read_corpus(spark, data_dir, "documents", ["doc_id", "text"]))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents", ["doc_id", "text"])
    labelled = read_corpus(spark, data_dir, "documents", ["doc_id", "text", "lang"]).where(crc_remainder("doc_id", 4) != 2)
    return identify_language(docs, language_dictionaries(labelled)).select(
        "doc_id", (crc_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from labels outside the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents", ["doc_id", "text"])
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(crc_remainder("doc_id", 5) != 0)
    return score_quality(docs, train_quality_model(docs, labels)).select(
        "doc_id",
        (crc_remainder("doc_id", 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model learned outside the held-out fold."""
    held_out = crc_remainder("doc_id", 7) == 2
    scored = score_texts(read_corpus(spark, data_dir, "documents", ["doc_id", "text"]), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and kept representative of every embedding at a cosine of 0.9."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings", ["vec_id", "embedding"]))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices quoted in each document."""
    scanned = scan_licences(read_corpus(spark, data_dir, "documents", ["doc_id", "text"]))
    labels = F.array_sort(F.array_union("base_labels", F.map_keys("notices")))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.size("base_labels") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.map_values("notices")), F.lit(0.0))).alias("score"),
    )


SHARD_BYTES = 64 << 20


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, in shards of at most 64 MB of text."""
    docs = read_corpus(spark, data_dir, "documents", ["doc_id", "text"])
    return assign_shards(docs, "doc_id", F.octet_length("text"), SHARD_BYTES).drop("text")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in SentencePiece ids and back: how many ids, and hashes of the ids and of the text that they give."""
    encoded = encode_texts(read_corpus(spark, data_dir, "documents", ["doc_id", "text"])).drop("text")
    return decode_texts(encoded).select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
