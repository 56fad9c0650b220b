import numpy as np
import pytest
from pyspark.sql import functions as F

from lifetable.operators.concordance import concordance_index
from lifetable.operators.cox import fit_cox
from lifetable.plans import grading, modeling

FEATURES = ["Solid_avg_TILs", "Acinar_std_sTILs"]


def test_each_choice_has_a_row_and_matches_a_plain_fit(spark, sf001):
    got = {(r.endpoint, r.years, r.scaling, r.cutoff_mode): r for r in modeling.analysis_choice_comparison(spark, sf001, FEATURES).collect()}
    assert len(got) == 36 and all(r.folds_ok == 2 for r in got.values())
    table = spark.read.parquet(f"{sf001}/marker_features.parquet").distinct().toPandas()
    table = table[table.fold.isin(["A", "B"]) & table.DSSTime.notna() & table.DSS.notna() & ~((table.DSSTime == 0) & (table.DSS == 0))]
    time, event = np.minimum(table.DSSTime, 60.0), np.where(table.DSSTime > 60, 0, table.DSS)
    high = 0
    for fold in "AB":
        train = (table.fold != fold).to_numpy()
        x = table[FEATURES].to_numpy(float)
        low, top = np.nanmin(x[train], axis=0), np.nanmax(x[train], axis=0)
        x = np.nan_to_num((x - low) / (top - low))
        score = np.exp(x @ fit_cox(time[train], event[train], x[train]).coef)
        high += int((score[~train] >= np.quantile(score[train], 0.6)).sum())
    assert got["DSS", 5, "minmax", "q60"].high_subjects == high


def test_options_reach_the_model_and_the_report(spark, sf001):
    ready = spark.read.parquet(f"{sf001}/patients.parquet").select("SAMPLE_ID", F.col("solid_per").alias("share")).distinct()
    cv = modeling.run_cv(spark, sf001, ["share"], endpoint="PFI", years=3, scaling="minmax", features=ready, cutoff=1.0)
    assert cv.scored.agg(F.max("time")).first()[0] <= 36
    assert {r.cutoff for r in cv.cutoffs.collect()} == {1.0}
    five = grading.grade_survival_report(spark, sf001).agg(F.sum("events")).first()[0]
    assert grading.grade_survival_report(spark, sf001, endpoint="PFI", years=2).agg(F.sum("events")).first()[0] != five
    with pytest.raises(ValueError):
        modeling.score_cutoffs(cv.scored, ["fold"], ["mode"])


def test_concordance_where_nearly_all_share_a_risk(spark):
    rng = np.random.default_rng(2)
    risk = np.where(rng.random(300) < 0.95, 0.0, rng.random(300))
    rows = [(float(r), float(t), int(e)) for r, t, e in zip(risk, rng.integers(1, 20, 300), rng.integers(0, 2, 300))]
    comparable = concordant = tied = 0
    for ri, ti, ei in rows:
        for rj, tj, ej in rows:
            if ei == 1 and (ti < tj or ti == tj and ej == 0):
                comparable, concordant, tied = comparable + 1, concordant + (ri > rj), tied + (ri == rj)
    got = concordance_index(spark.createDataFrame(rows, "risk double, time double, event int"), [], "risk").first()
    assert (got.subjects, got.comparable, got.concordant, got.tied_risk) == (300, comparable, concordant, tied)
