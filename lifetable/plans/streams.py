"""Streaming analyses as query functions: each runs its stream to completion, then reads the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lifetable.session import scratch_path
from lifetable.sources.tables import Tables, table_pattern
from lifetable.streaming import jobs


def followup_stream_upsert(spark: SparkSession, data_dir: str, state_folder: str | None = None) -> DataFrame:
    """Cohort kept current from the follow-up feed read as a stream."""
    state = state_folder or scratch_path(spark, "followup_stream")
    return jobs.run_followup_stream(spark, Tables(spark, data_dir).patients(), table_pattern(data_dir, "followups"), state)


def tile_feature_stream(spark: SparkSession, data_dir: str, state_folder: str | None = None) -> DataFrame:
    """Per-subject tile statistics maintained while tiles arrive as a stream."""
    state = state_folder or scratch_path(spark, "tile_stream")
    jobs.run_tile_stream(spark, table_pattern(data_dir, "tiles"), state)
    return jobs.tile_stats_from_state(spark, state)
