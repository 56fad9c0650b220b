"""Fold manifests: long form, selection of fold members, stratified folds and outcome shuffles.

Ordered numbering (stratified folds, positional export, permutations) never sends a whole key
to one task: rows are range-partitioned by the sort order, numbered inside each partition by
``monotonically_increasing_id``, frozen by a checkpoint so every later read sees the same
numbering, and shifted by the counts of earlier partitions (a table of partitions x keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifetable.operators.frames import attach
from lifetable.session import checkpoint_dir

ROLES = ["train", "val"]
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def manifest_long(manifest: DataFrame) -> DataFrame:
    """(fold, role, SAMPLE_ID) from the wide (fold, train, val) manifest; padding nulls dropped,
    ids kept as written, one row per repeated id."""
    long = manifest.select(
        "fold",
        F.inline(F.array(F.struct(F.lit("train").alias("role"), F.col("train").alias("SAMPLE_ID")),
                         F.struct(F.lit("val").alias("role"), F.col("val").alias("SAMPLE_ID")))),
    )
    return long.filter(F.col("SAMPLE_ID").isNotNull()).distinct()


def apply_splits(cohort: DataFrame, long_manifest: DataFrame) -> DataFrame:
    """Cohort rows per fold and role; unlisted subjects and stale ids drop out."""
    return long_manifest.select("fold", "role", "SAMPLE_ID").distinct().join(cohort, "SAMPLE_ID", "inner").select(
        "fold", "role", "SAMPLE_ID", *[c for c in cohort.columns if c != "SAMPLE_ID"]
    )


def positions(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Add ``pos``, the 0-based position of each row within ``keys`` in ``order``.

    ``order`` must make rows unique within a key for the numbering to be reproducible.
    """
    checkpoint_dir(df.sparkSession)
    s = df.orderBy(*[F.col(k) for k in keys], *order).withColumn("_mid", F.monotonically_increasing_id())
    s = s.checkpoint(eager=True)
    s = s.withColumns({"_pid": F.shiftright("_mid", _LOCAL_BITS), "_loc": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))})
    parts = s.groupBy("_pid", *keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_loc").alias("_first"))
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    out = s.join(parts.select("_pid", *keys, "_offset", "_first"), ["_pid", *keys])
    out = out.withColumn("pos", (F.col("_offset") + F.col("_loc") - F.col("_first")).cast("bigint"))
    return out.drop("_mid", "_pid", "_loc", "_offset", "_first")


def seeded_hash(seed: int, *cols) -> F.Column:
    """A 64-bit hash of the seed and columns; the same everywhere, whatever the partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def stratified_kfold(cohort: DataFrame, k: int | list[int] = 2, seed: int = 0, stratum: str = "event") -> DataFrame:
    """(k, SAMPLE_ID, fold): shuffled folds stratified on ``stratum``.

    Subjects are numbered in the order (stratum, seeded hash, id) and dealt round-robin, so fold
    sizes differ by at most one within each stratum and overall.
    """
    ks = [k] if isinstance(k, int) else list(k)
    x = cohort.select("SAMPLE_ID", stratum).withColumn("k", F.explode(F.array(*[F.lit(int(v)) for v in ks])))
    x = x.withColumn("_h", seeded_hash(seed, "SAMPLE_ID"))
    ranked = positions(x, ["k"], [F.col(stratum), F.col("_h"), F.col("SAMPLE_ID")])
    return ranked.select("k", "SAMPLE_ID", (F.col("pos") % F.col("k")).cast("int").alias("fold"))


def folds_to_manifest(assignment: DataFrame) -> DataFrame:
    """Long manifest from a fold assignment: a subject is val in its fold and train in the others."""
    ks = assignment.select(F.max("fold").alias("m")).first()["m"]
    n_folds = 0 if ks is None else int(ks) + 1
    x = assignment.withColumn("f", F.explode(F.sequence(F.lit(0), F.lit(max(n_folds - 1, 0)))))
    return x.select(
        F.col("f").cast("int").alias("fold"),
        F.when(F.col("f") == F.col("fold"), "val").otherwise("train").alias("role"),
        "SAMPLE_ID",
    )


def manifest_export(long_manifest: DataFrame) -> DataFrame:
    """Two-column (train, val) layout per fold: each role's ids sorted by code point and zipped
    by position, the shorter list padded with null. Columns: fold, position, train, val."""
    lm = long_manifest.select("fold", "role", "SAMPLE_ID").distinct()
    ranked = positions(lm, ["fold", "role"], [F.col("SAMPLE_ID")])
    tr = ranked.filter(F.col("role") == "train").select("fold", F.col("pos").alias("position"), F.col("SAMPLE_ID").alias("train"))
    va = ranked.filter(F.col("role") == "val").select("fold", F.col("pos").alias("position"), F.col("SAMPLE_ID").alias("val"))
    return tr.join(va, ["fold", "position"], "full_outer").select("fold", "position", "train", "val")


def fold_balance(cohort: DataFrame, long_manifest: DataFrame) -> DataFrame:
    """Per fold and role: subjects found in the cohort, their events, and the fold's overlap."""
    m = apply_splits(cohort.select("SAMPLE_ID", "event"), long_manifest)
    per = m.groupBy("fold", "role").agg(
        F.count(F.lit(1)).alias("subjects"), F.sum(F.when(F.col("event") == 1, 1).otherwise(0)).cast("bigint").alias("events")
    )
    both = m.groupBy("fold", "SAMPLE_ID").agg(F.count_distinct("role").alias("r")).filter("r = 2")
    overlap = both.groupBy("fold").agg(F.count(F.lit(1)).alias("overlap"))
    return per.join(overlap, "fold", "left").select("fold", "role", "subjects", "events", F.coalesce("overlap", F.lit(0)).cast("bigint").alias("overlap"))


def manifest_coverage(cohort: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per fold: cohort size, unlisted cohort subjects, stale ids, repeated ids and validated subjects."""
    raw = manifest.select(
        "fold",
        F.inline(F.array(F.struct(F.lit("train").alias("role"), F.col("train").alias("SAMPLE_ID")),
                         F.struct(F.lit("val").alias("role"), F.col("val").alias("SAMPLE_ID")))),
    ).filter(F.col("SAMPLE_ID").isNotNull())
    ids = cohort.select("SAMPLE_ID").distinct().withColumn("_in", F.lit(True))
    per_id = raw.groupBy("fold", "SAMPLE_ID").agg(
        F.max(F.when(F.col("role") == "val", 1).otherwise(0)).alias("is_val"),
        F.max(F.when(F.col("role") == "train", 1).otherwise(0)).alias("is_train"),
    ).join(ids, "SAMPLE_ID", "left")
    repeats = raw.groupBy("fold", "role", "SAMPLE_ID").count().filter("count > 1").select("fold", "SAMPLE_ID").distinct()
    rep = repeats.groupBy("fold").agg(F.count(F.lit(1)).alias("repeated_ids"))
    stats = per_id.groupBy("fold").agg(
        F.sum(F.when(F.col("_in").isNull(), 1).otherwise(0)).cast("bigint").alias("stale_ids"),
        F.sum(F.when(F.col("_in"), 1).otherwise(0)).cast("bigint").alias("listed"),
        F.sum(F.when(F.col("_in") & (F.col("is_val") == 1), 1).otherwise(0)).cast("bigint").alias("validated"),
    )
    size = cohort.groupBy().agg(F.count(F.lit(1)).alias("cohort_subjects"))
    out = attach(stats.join(rep, "fold", "left"), size)
    return out.select(
        "fold",
        F.col("cohort_subjects").cast("bigint").alias("cohort_subjects"),
        (F.col("cohort_subjects") - F.col("listed")).cast("bigint").alias("unlisted"),
        "stale_ids",
        F.coalesce("repeated_ids", F.lit(0)).cast("bigint").alias("repeated_ids"),
        "validated",
    )


def permute_outcomes(members: DataFrame, replicates: int, seed: int, keys: list[str] | None = None) -> DataFrame:
    """Shuffle (time, event) pairs among the subjects of each (rep, keys...) set, afresh per replicate.

    Two seeded hash orders number the subjects of a set; the subject at position p receives the
    outcome of the subject at position p in the other order. Columns: rep, keys..., SAMPLE_ID,
    time, event.
    """
    keys = keys or ["fold", "role"]
    x = members.select(*keys, "SAMPLE_ID", "time", "event").withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(int(replicates) - 1))))
    x = x.withColumns({"_ha": seeded_hash(seed, F.lit("who"), "rep", "SAMPLE_ID"), "_hb": seeded_hash(seed, F.lit("what"), "rep", "SAMPLE_ID")})
    a = positions(x.select("rep", *keys, "SAMPLE_ID", "_ha"), ["rep", *keys], [F.col("_ha"), F.col("SAMPLE_ID")])
    b = positions(x.select("rep", *keys, "SAMPLE_ID", "time", "event", "_hb"), ["rep", *keys], [F.col("_hb"), F.col("SAMPLE_ID")])
    out = a.select("rep", *keys, "pos", "SAMPLE_ID").join(b.select("rep", *keys, "pos", "time", "event"), ["rep", *keys, "pos"])
    return out.select(F.col("rep").cast("int").alias("rep"), *keys, "SAMPLE_ID", "time", "event")


def max_before(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = max of ``value`` over rows of the same key whose ``order`` is strictly smaller.

    Rows are range-partitioned by (keys, order) and frozen by a checkpoint; each partition's
    maximum per key is carried into later partitions through a small (partition x key) table,
    and the rest is a window inside each (partition, key). A key holding a large share of all
    rows spans many partitions, so no task receives it whole.
    """
    checkpoint_dir(df.sparkSession)
    s = df.orderBy(*[F.col(k) for k in keys], F.col(order)).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    blocks = s.groupBy("_pid", *keys).agg(F.max(value).alias("_bmax"))
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_carry", F.max("_bmax").over(w)).drop("_bmax")
    x = s.join(blocks, ["_pid", *keys])
    inner = Window.partitionBy("_pid", *keys).orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    within = F.max(value).over(inner)
    best = F.when(F.col("_carry").isNull(), within).when(within.isNull(), F.col("_carry")).otherwise(F.greatest(F.col("_carry"), within))
    return x.withColumn(name, best).drop("_pid", "_carry")
