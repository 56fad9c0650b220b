import shutil
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from lifetable.operators.followups import current_table, refresh_table
from lifetable.plans import cohort_data, streams
from lifetable.sources.tables import Tables
from lifetable.streaming import jobs


def _stage_feed(spark, sf_dir, folder, parts):
    """Split the feed into ``parts`` Parquet files in loaded_at order, one file per arrival."""
    order = Window.orderBy("loaded_at", "SAMPLE_ID", "recorded_at")
    feed = Tables(spark, sf_dir).followups().withColumn("_part", F.ntile(parts).over(order))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/stage_{i}"
        feed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(next(Path(path).glob("*.parquet")))
    return paths


def test_stream_with_stop_restart_and_redelivery(spark, sf001, tmp_path):
    staged = _stage_feed(spark, sf001, str(tmp_path), 5)
    source = tmp_path / "source"
    source.mkdir()
    for p in staged[:3]:
        shutil.copy(p, source / f"{p.parent.name}.parquet")
    state = str(tmp_path / "state")
    t = Tables(spark, sf001)
    jobs.run_followup_stream(spark, t.patients(), str(source), state, max_files_per_trigger=1)
    for p in staged[3:]:
        shutil.copy(p, source / f"{p.parent.name}.parquet")
    shutil.copy(staged[1], source / "redelivered.parquet")
    streamed = jobs.run_followup_stream(spark, t.patients(), str(source), state, max_files_per_trigger=2)
    batch = refresh_table(spark, t.patients(), t.followups(), str(tmp_path / "batch"))
    assert streamed.orderBy("SAMPLE_ID").collect() == batch.orderBy("SAMPLE_ID").collect()
    unknown = t.followups().join(t.patients(), "SAMPLE_ID", "left_anti").distinct().count()
    kept = current_table(spark, state, "quarantine")
    assert kept.filter("reason = 'unknown_subject'").count() == unknown


def test_partial_feeds_in_any_order_equal_one_feed(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    feed = t.followups().withColumn("half", F.pmod(F.xxhash64("SAMPLE_ID", "recorded_at"), F.lit(2))).cache()
    halves = [feed.filter(F.col("half") == k).drop("half") for k in (0, 1)]
    whole = refresh_table(spark, t.patients(), t.followups(), str(tmp_path / "whole")).orderBy("SAMPLE_ID").collect()
    for name, order in (("ab", [0, 1]), ("bab", [1, 0, 1])):
        for k in order:
            last = refresh_table(spark, t.patients(), halves[k], str(tmp_path / name))
        assert last.orderBy("SAMPLE_ID").collect() == whole


def test_tile_stream_restart_counts_repeats_once(spark, sf001, tmp_path):
    tiles = Tables(spark, sf001).tiles()
    source = tmp_path / "tiles"
    halves = tiles.randomSplit([0.5, 0.5], seed=4)
    halves[0].write.parquet(str(tmp_path / "a"))
    halves[1].unionByName(halves[0].limit(50)).write.parquet(str(tmp_path / "b"))
    source.mkdir()
    for i, p in enumerate((tmp_path / "a").glob("*.parquet")):
        shutil.copy(p, source / f"a{i}.parquet")
    state = str(tmp_path / "state")
    jobs.run_tile_stream(spark, str(source), state)
    for i, p in enumerate((tmp_path / "b").glob("*.parquet")):
        shutil.copy(p, source / f"b{i}.parquet")
    jobs.run_tile_stream(spark, str(source), state)
    got = {r["SAMPLE_ID"]: r["tiles"] for r in jobs.tile_stats_from_state(spark, state).collect()}
    want = {r["SAMPLE_ID"]: r["n"] for r in tiles.groupBy("SAMPLE_ID").agg(F.count_distinct("tile_id").alias("n")).collect()}
    assert got == want


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    for name in ("tiles", "followups", "patients"):
        getattr(t, name)().repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {r["SAMPLE_ID"]: r["tiles"] for r in streams.tile_feature_stream(spark, str(tmp_path)).collect()}
    assert got == {r["SAMPLE_ID"]: r["count"] for r in t.tiles().select("SAMPLE_ID", "tile_id").distinct().groupBy("SAMPLE_ID").count().collect()}
    streamed = streams.followup_stream_upsert(spark, str(tmp_path))
    assert streamed.orderBy("SAMPLE_ID").collect() == cohort_data.followup_refresh(spark, sf001).orderBy("SAMPLE_ID").collect()
