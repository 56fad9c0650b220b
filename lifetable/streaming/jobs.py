"""Incremental jobs on Structured Streaming.

Both jobs keep their progress under a checkpoint location, so a stopped query restarts where it left
off. Follow-ups are merged into the cohort table, where a repeated batch changes nothing. Tile
statistics keep their state in Spark's state store and write one folder per micro-batch id, which a
batch delivered again overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetable.operators.followups import current_table, has_table, refresh_table
from lifetable.sources.tables import FOLLOWUPS_SCHEMA, TILES_SCHEMA

MEASURES = ["TILs", "sTILs", "necro"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run_available(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _reader(spark: SparkSession, schema, file_glob: str | None, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def run_followup_stream(
    spark: SparkSession, patients: DataFrame, source: str, target: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge follow-up Parquet files in folder ``source`` (optionally only names matching ``file_glob``)
    into the cohort table at ``target`` as they arrive, and return the cohort.

    Each micro-batch is one merge of ``refresh_table``, which a repeated batch does not change, so the
    stream needs no state of its own besides its list of files.
    """
    stream = _reader(spark, FOLLOWUPS_SCHEMA, file_glob, max_files_per_trigger).parquet(source)
    base = target.rstrip("/")
    if not has_table(spark, base):
        refresh_table(spark, patients, spark.createDataFrame([], FOLLOWUPS_SCHEMA), base)

    def merge(batch: DataFrame, batch_id: int) -> None:
        refresh_table(batch.sparkSession, patients, batch, base)

    _run_available(stream.writeStream.foreachBatch(merge), f"{base}/_checkpoint")
    return current_table(spark, base)


def tile_statistics(stream: DataFrame) -> DataFrame:
    """Running per-subject statistics over distinct tiles (state keeps seen tile ids)."""
    t = stream.dropDuplicates(["tile_id"]).select(
        "SAMPLE_ID", *[F.nanvl(F.col(m), F.lit(None).cast("double")).alias(m) for m in MEASURES]
    )
    aggs = [F.count(F.lit(1)).alias("tiles")]
    for m in MEASURES:
        aggs += [F.avg(m).alias(f"avg_{m}"), F.stddev_samp(m).alias(f"std_{m}")]
    return t.groupBy("SAMPLE_ID").agg(*aggs)


def run_tile_stream(
    spark: SparkSession, source: str, state_folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> None:
    """Consume tile Parquet files in folder ``source``; changed statistics go to state_folder/stats.

    The state holds every tile id seen, so it is kept on executors' disks rather than in their heaps.
    """
    reader = _reader(spark, TILES_SCHEMA, file_glob, max_files_per_trigger)
    stats = tile_statistics(reader.parquet(source))
    base = state_folder.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/stats/batch={batch_id}")

    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        _run_available(stats.writeStream.outputMode("update").foreachBatch(sink), f"{base}/_checkpoint")
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def tile_stats_from_state(spark: SparkSession, state_folder: str) -> DataFrame:
    """Latest emitted statistics per subject (update mode emits a key whenever it changes)."""
    s = spark.read.parquet(f"{state_folder.rstrip('/')}/stats")
    cols = ["tiles", *[f"{a}_{m}" for m in MEASURES for a in ("avg", "std")]]
    latest = s.groupBy("SAMPLE_ID").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("s"))
    return latest.select("SAMPLE_ID", F.col("s.tiles").cast("bigint").alias("tiles"), *[F.col(f"s.{c}").alias(c) for c in cols[1:]])
