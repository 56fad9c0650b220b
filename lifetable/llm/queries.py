"""Corpus preparation analyses over the tables of one data folder; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifetable.llm import (
    decontamination,
    license_scan,
    line_dedup,
    perspective_chat,
    quality_classifier,
    scaled_sketch,
    secret_linking,
    sequence_packing,
    simhash_dedup,
    site_style_tree,
    suffix_dedup,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that benchmark items cover, and whether that makes it contaminated."""
    return decontamination.contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    return simhash_dedup.near_duplicate_groups(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    return sequence_packing.pack_documents(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones."""
    return quality_classifier.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, weak ones only where the other parts of the credential are near."""
    return secret_linking.secret_report(_table(spark, data_dir, "documents"))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how alike it is to an edited text's and the next document's."""
    return scaled_sketch.fingerprint_edits(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or whose notices it holds."""
    return license_scan.license_report(_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page, without what its markup or its site's style tree gives away as boilerplate."""
    return site_style_tree.extract_main_text(_table(spark, data_dir, "pages"))


def speaker_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation rendered as training text from the view of everyone who speaks in it."""
    return perspective_chat.rotate_perspectives(_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that the corpus holds more than once."""
    return suffix_dedup.repeat_report(_table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the long lines that at least five documents hold, which stay only in the newest."""
    return line_dedup.line_report(_table(spark, data_dir, "documents"))
