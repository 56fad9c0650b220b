"""Fold manifests, tile feature tables and follow-up updates as query functions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetable.operators.depth import depth_correlations, tile_depths
from lifetable.operators import cohort as C
from lifetable.operators import features as FT
from lifetable.operators import followups as FU
from lifetable.operators import splits as S
from lifetable.plans.common import declared_groups, zero_fill
from lifetable.session import scratch_path
from lifetable.sources.publishing import exists, has_files, publish
from lifetable.sources.tables import Tables, read_fold_files, table_path

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- fold manifests

def fold_manifest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fold manifest in long form (fold, role, SAMPLE_ID)."""
    return S.manifest_long(Tables(spark, data_dir).split_manifest())


def apply_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fold's train and val subjects from the CV cohort, with censored outcomes."""
    t = Tables(spark, data_dir)
    return S.apply_splits(C.cv_cohort(t.patients()), S.manifest_long(t.split_manifest()))


def fold_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects and five-year events per fold and role, with train/val overlap."""
    t = Tables(spark, data_dir)
    return S.fold_balance(C.cv_cohort(t.patients()), S.manifest_long(t.split_manifest()))


def manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a reused manifest matches the current cohort."""
    t = Tables(spark, data_dir)
    cohort = C.outcome_cohort(t.patients(), "OS", years=None, drop_zero_followup=True)
    return S.manifest_coverage(cohort, t.split_manifest())


def stratified_kfold(spark: SparkSession, data_dir: str, ks=(2, 5), seed: int = 42) -> DataFrame:
    """Stratified shuffled folds of the CV cohort for each k."""
    return S.stratified_kfold(C.cv_cohort(Tables(spark, data_dir).patients()), list(ks), seed)


def make_fold_manifest_at(spark: SparkSession, cohort: DataFrame, target: str, k: int = 2, seed: int = 42) -> tuple[DataFrame, int | None]:
    """Write a stratified k-fold manifest to ``target`` (partitioned by fold) unless it holds a finished one.

    The manifest appears in ``target`` in one step, so what a stopped run left there is no manifest. Returns
    the manifest read from ``target`` and, when an existing one was reused, the number of cohort subjects it
    misses (None when a new one was written).
    """
    path, missing = f"{target.rstrip('/')}/manifest", None
    if exists(spark, f"{target.rstrip('/')}/_SUCCESS"):  # a manifest that Spark wrote to the folder itself
        path = target
    folds = S.stratified_kfold(cohort, k, seed).select("SAMPLE_ID", "fold") if not exists(spark, path) else None
    written = folds is not None and publish(S.folds_to_manifest(folds), path, "fold")
    manifest = spark.read.parquet(path).select(F.col("fold").cast("int").alias("fold"), "role", "SAMPLE_ID")
    if not written:
        missing = cohort.join(manifest.select("SAMPLE_ID").distinct(), "SAMPLE_ID", "left_anti").count()
    return manifest, missing


def make_fold_manifest(spark: SparkSession, data_dir: str, target: str | None = None, k: int = 2, seed: int = 42) -> DataFrame:
    """A stratified two-fold manifest for the cleaned cohort, written once and reused after."""
    target = target or scratch_path(spark, "fold_manifest")
    p = C.outcome_cohort(Tables(spark, data_dir).patients(), "OS", years=None, drop_zero_followup=True)
    cohort = p.withColumn("event", F.when(F.col("time") > 60.0, F.lit(0)).otherwise(F.col("event")))
    manifest, missing = make_fold_manifest_at(spark, cohort, target, k, seed)
    if missing is not None:
        log.warning("reused the fold manifest at %s; it lacks %d cohort subjects", target, missing)
    return manifest


def write_fold_manifest_to(spark: SparkSession, long_manifest: DataFrame, folder: str) -> tuple[DataFrame, bool]:
    """Export one two-column train,val CSV per fold under ``folder`` unless it holds finished ones.

    All folds appear in one step. Returns the layout that the folder holds (fold, position, train, val) and
    whether it was there before.
    """
    if has_files(spark, folder):
        existing = read_fold_files(spark, folder).withColumn("_line", F.monotonically_increasing_id())
        return S.positions(existing, ["fold"], [F.col("_line")]).select("fold", F.col("pos").alias("position"), "train", "val"), True
    layout = S.manifest_export(long_manifest).persist()
    in_order = layout.repartition("fold").sortWithinPartitions("fold", "position").select("fold", "train", "val")
    publish(in_order, f"{folder.rstrip('/')}/folds", "fold", fmt="csv", header=True)
    return layout, False


def write_fold_manifest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Positional two-column export of the manifest, never overwriting an existing one."""
    folder = folder or scratch_path(spark, "fold_manifest_export")
    layout, reused = write_fold_manifest_to(spark, S.manifest_long(Tables(spark, data_dir).split_manifest()), folder)
    if reused:
        log.warning("reused the fold files in %s", folder)
    return layout


# ---------------------------------------------------------------- tile features

def tile_feature_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The 65-column feature table, one row per subject, written as Parquet and read back."""
    target = target or scratch_path(spark, "tile_features")
    FT.tile_feature_table(Tables(spark, data_dir).tiles()).drop("tiles", "tumour_tiles").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def pattern_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pattern statistics in long form."""
    return FT.pattern_features_long(Tables(spark, data_dir).tiles())


def overall_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics over all of a subject's tiles."""
    return FT.overall_features(Tables(spark, data_dir).tiles())


def pattern_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of tumour tiles per growth pattern."""
    return FT.pattern_shares(Tables(spark, data_dir).tiles())


def tile_quality_audit(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Tile rows needing care before roll-up; flagged tiles written to a quarantine table."""
    t = Tables(spark, data_dir)
    quarantine = quarantine or scratch_path(spark, "tile_quarantine")
    return FT.tile_quality_audit(t.tiles(), t.patients().select("SAMPLE_ID"), quarantine)


# ---------------------------------------------------------------- follow-ups

def current_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current follow-up record per subject and endpoint."""
    return FU.current_followup(Tables(spark, data_dir).followups())


def followup_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Cohort outcomes brought up to date from the feed and upserted into the cohort table."""
    t = Tables(spark, data_dir)
    target = target or scratch_path(spark, "cohort_current")
    return FU.refresh_table(spark, t.patients(), t.followups(), target)


def followup_latency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late, out-of-order and superseded follow-up rows per endpoint and source."""
    return FU.latency_audit(Tables(spark, data_dir).followups())


def followup_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-ups that arrived before their subject or endpoint was registered, and when that was resolved."""
    return FU.kept_aside(Tables(spark, data_dir).followups(), spark.read.parquet(table_path(data_dir, "registrations")))


# ---------------------------------------------------------------- slides

def slide_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well slides of one subject agree on lymphocytes, necrosis and patterns, to tell whether one slide is enough."""
    found = FT.agreement_within(FT.slide_features(Tables(spark, data_dir).tiles()), "SAMPLE_ID")
    every = declared_groups(spark, [*FT.MEASURES, *FT.SHARE_FEATURES], "feature")
    named = every.join(found.withColumnsRenamed({"units": "subjects", "values": "slides"}), "feature", "left")
    return zero_fill(named, ["subjects", "slides"])


def tumour_depth_lymphocytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether lymphocytes thin out from a subject's tumour edge to its core, as correlations with the tiles' depth."""
    measures = {"TILs": "tils_correlation", "sTILs": "stils_correlation"}
    return depth_correlations(tile_depths(Tables(spark, data_dir).tiles(), list(measures)), measures)
