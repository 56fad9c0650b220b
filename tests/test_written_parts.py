"""Tables that the reports and the cross-validated model write beside their result."""

import csv
import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lifetable.operators.features import PATTERN_FEATURES, QUALITY_CHECKS, tile_quality_audit
from lifetable.operators.followups import latency_audit
from lifetable.plans import cohort_data, grading, modeling
from lifetable.plans.permutation import p_values
from lifetable.sources.tables import FOLLOWUPS_SCHEMA, PATIENTS_SCHEMA, TILES_SCHEMA, SchemaMismatch, Tables, read_patients


def test_grade_report_writes_every_part(spark, sf001, tmp_path):
    rows = {r.grade: r for r in grading.grade_survival_report(spark, sf001, str(tmp_path)).collect()}
    part = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    for grade, r in rows.items():
        curve = part("curves").filter(F.col("grp") == grade).orderBy("time").collect()
        assert sum(c.n_event for c in curve) == r.events
        assert curve[-1].survival == pytest.approx(r.survival_60)
    start = {r.grp: r.at_risk for r in part("at_risk").filter("tick = 0").collect()}
    assert start == {g: r.subjects for g, r in rows.items()}
    assert part("pairwise").count() == 3 and part("labels").count() == 1
    two = grading.g1_vs_rest_report(spark, sf001, str(tmp_path / "g1")).collect()
    assert sum(r.subjects for r in two) == sum(r.subjects for r in rows.values())
    assert {p.name for p in (tmp_path / "g1").iterdir()} == {"summary", "curves", "at_risk", "labels"}


def test_threshold_report_writes_curves(spark, sf001, tmp_path):
    rows = modeling.threshold_report(spark, sf001, folder=str(tmp_path)).collect()
    events = {r.risk_group: r.n for r in spark.read.parquet(f"{tmp_path}/curves").groupBy("risk_group").agg(F.sum("n_event").alias("n")).collect()}
    assert events == {r.risk_group: r.events for r in rows}
    assert spark.read.parquet(f"{tmp_path}/at_risk").select("risk_group").distinct().count() == 2


def test_cross_validation_writes_results_and_reports_every_fold(spark, sf001, tmp_path):
    features = PATTERN_FEATURES[:2]
    design = modeling.pattern_design(spark, sf001, features)
    folds = spark.createDataFrame([(0,), (1,), (7,)], "fold int")
    cv = modeling.cross_validate(design, features, folds=folds, ridge=0.1)
    found = {r.fold: r for r in cv.folds.collect()}
    assert set(found) == {0, 1, 7}
    assert (found[7].status, found[7].n_train, found[7].n_val, found[7].c_index) == ("no_events", 0, 0, None)
    path, back = modeling.write_cv_results_to(cv, str(tmp_path))
    assert [p.name for p in tmp_path.iterdir() if p.suffix == ".csv"] == [Path(path).name] and Path(path).is_file()
    with open(path) as f:
        lines = list(csv.reader(f))
    assert lines[0] == [*features, "c_index", "p_value"] and len(lines) == 4 and back.count() == 3
    Path(path).write_text("an older file, made up for this test")
    assert modeling.write_cv_results_to(cv, str(tmp_path))[0] == path
    with open(path) as f:
        assert list(csv.reader(f)) == lines
    ratios = cv.hazard_ratios().filter("fold = 0").collect()
    assert [float(lines[1][features.index(r.feature)]) for r in ratios] == pytest.approx([r.hazard_ratio for r in ratios])


def test_csv_columns_are_bound_by_name(spark, sf001, tmp_path):
    patients = Tables(spark, sf001).patients()
    halves = [patients.filter(F.pmod(F.xxhash64("SAMPLE_ID"), F.lit(2)) == k) for k in (0, 1)]
    halves[0].select(*reversed(patients.columns)).coalesce(1).write.option("header", True).csv(f"{tmp_path}/cohort/a")
    halves[1].drop("solid_per").coalesce(1).write.option("header", True).csv(f"{tmp_path}/cohort/b")
    got = read_patients(spark, f"{tmp_path}/cohort/*", fmt="csv")
    expected = halves[0].unionByName(halves[1].withColumn("solid_per", F.lit(None).cast("double")))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(got.collect(), key=key) == sorted(expected.collect(), key=key)
    halves[0].drop("OS").coalesce(1).write.option("header", True).csv(f"{tmp_path}/broken")
    with pytest.raises(SchemaMismatch):
        read_patients(spark, f"{tmp_path}/broken", fmt="csv")


def test_reused_fold_files_are_returned(spark, tmp_path):
    rows = [(0, "train", "a"), (0, "train", "b"), (0, "val", "c")]
    first = spark.createDataFrame(rows, "fold int, role string, SAMPLE_ID string")
    other = spark.createDataFrame([(0, "train", "x")], first.schema)
    layout, reused = cohort_data.write_fold_manifest_to(spark, first, f"{tmp_path}/folds")
    again, reused_again = cohort_data.write_fold_manifest_to(spark, other, f"{tmp_path}/folds")
    assert (reused, reused_again) == (False, True)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, layout.collect())) == [(0, 0, "a", "c"), (0, 1, "b", None)]


def test_only_one_of_tied_followups_is_current(spark):
    day = datetime.datetime(2020, 1, 1)
    rows = [("s", "OS", 5.0, 1, day, day, "registry", note) for note in ("a", "b", None)]
    got = latency_audit(spark.createDataFrame(rows, FOLLOWUPS_SCHEMA)).first()
    assert (got.rows, got.superseded) == (3, 2)


def test_tile_quarantine_names_repeats_and_empty_tables_count_zero(spark, tmp_path):
    when = datetime.datetime(2020, 1, 1)
    row = lambda k, pattern: (k, "sl", "s", pattern, 1.0, 0.5, 0.0, 1, 1, when)
    tiles = spark.createDataFrame([row(1, "Solid"), row(1, "Solid"), row(2, "Solid"), row(3, None)], TILES_SCHEMA)
    ids = spark.createDataFrame([("s",)], "SAMPLE_ID string")
    tile_quality_audit(tiles, ids, f"{tmp_path}/q").collect()
    assert {r.tile_id: r.checks for r in spark.read.parquet(f"{tmp_path}/q").collect()} == {1: ["repeat"], 3: ["pattern_null"]}
    assert [r.tile_rows for r in tile_quality_audit(tiles.limit(0), ids).collect()] == [0] * len(QUALITY_CHECKS)
    spark.createDataFrame([], PATIENTS_SCHEMA).write.parquet(f"{tmp_path}/patients.parquet")
    assert {r.subjects for r in grading.cohort_quality_audit(spark, str(tmp_path)).collect()} == {0}


@pytest.mark.parametrize("observed, p, adjusted", [(None, None, 1.0), (2.0, 0.25, 0.6)])
def test_permutation_p_values(spark, observed, p, adjusted):
    stats = spark.createDataFrame([(0, 1.0, True), (1, 2.0, True), (2, 3.0, True), (3, 0.5, True), (4, 9.0, False)], "rep int, statistic double, valid boolean")
    row = p_values(spark.createDataFrame([(observed,)], "observed_statistic double"), stats, 5).first()
    assert (row.p_value, row.p_adjusted, row.n_valid) == (p, adjusted, 0 if observed is None else 4)
