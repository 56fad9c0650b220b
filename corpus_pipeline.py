"""Prepare a raw document table for training: drop, clean and pack documents in stages.

Each stage takes (spark, docs, data_dir) and returns a table that is written as Parquet and read
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifetable.llm import decontamination, quality_classifier, secret_linking, sequence_packing, simhash_dedup
from lifetable.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learned from the folder's ``labels``, rejects go."""
    return quality_classifier.keep_good(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays, the one of the smallest doc_id."""
    return simhash_dedup.keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that benchmark passages cover to a twentieth or more go; others stay as they are."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Credentials in the texts are masked; every document stays."""
    return secret_linking.hide_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, one row per piece."""
    return sequence_packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table; the last stage's table is returned."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
