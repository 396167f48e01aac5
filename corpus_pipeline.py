"""Prepare documents for training: drop repetitive texts, keep one of each group
of near copies, redact personal data, mix the sources, and encode.

Each stage takes the whole output of the one before it, which is stored in the
session's checkpoint folder, so a lost executor never costs an earlier stage. The
stages' tables stay there; removing them is up to the owner of that folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockaudit.functions.joins import checkpoint_folder
from stockaudit.llm import bpe, mixing, near_copies, pii, repetition
from stockaudit.llm.jobs import read


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that repeat themselves, are very short or full of symbols go."""
    return repetition.keep_varied(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return near_copies.keep_one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data in the texts becomes the name of its kind."""
    redacted = pii.redact(docs, pii.train(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources come near their target weights, in training order."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts become token ids, checked by decoding. ``position`` keeps the training
    order, in which the mix was written: by file, then by row."""
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    position = F.shiftleft(file, 40) + F.col("_metadata.row_index")
    return bpe.encode_documents(docs.withColumn("position", position), keep=("position",))


STAGES = [
    ("quality rules", quality),
    ("n-gram Jaccard join", one_of_each),
    ("personal data", without_personal_data),
    ("source mix", mixed),
    ("BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``. Order the result by
    ``position`` to train on it."""
    docs = read(spark, sf_dir, "documents")
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
