"""Ready-to-run corpus jobs over a folder of tables (``<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockaudit.llm import (
    alignment,
    bpe,
    language,
    lexical,
    mixing,
    near_copies,
    passages,
    pii,
    range_join,
    repetition,
    topk,
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = read(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.filter("vec_id % 100 = 0"))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and the verdict for every document."""
    return repetition.quality_report(read(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, a quarter of them held out."""
    return language.held_out_report(read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.mix_report(read(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return bpe.round_trip_digests(read(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = read(spark, folder, "documents")
    return pii.find_personal_data(docs, pii.train(docs))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return near_copies.similar_documents(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return passages.shared_passages(read(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return lexical.ranked(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links with near duplicates and the one that stands for them."""
    return range_join.near_duplicates(read(spark, folder, "embeddings"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.aligned(read(spark, folder, "documents"))
