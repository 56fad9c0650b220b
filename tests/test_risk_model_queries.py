"""Queries on the cross-validated model, run whole on a made-up cohort whose folds can be fitted."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifetable.functions.stats import c_index_label, p_value_label
from lifetable.operators.cox import fit_cox
from lifetable.operators.logrank import logrank_test
from lifetable.plans import modeling, permutation
from tests.test_modeling import _brute_c, _synthetic_design

NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def model(spark):
    """The model of both folds, and each fold's hazard ratios, C-index and held-out groups by NumPy."""
    design, *_ = _synthetic_design(spark, n=160)
    expected = {}
    for fold, rows in design.toPandas().groupby("fold"):
        train, val = rows[rows.role == "train"], rows[rows.role == "val"]
        coef = fit_cox(train.time.to_numpy(), train.event.to_numpy(), np.vstack(train.x)).coef
        score, cutoff = np.vstack(val.x) @ coef, np.median(np.exp(np.vstack(train.x) @ coef))
        c = _brute_c(val.time.to_numpy(), val.event.to_numpy(), score)
        expected[fold] = np.exp(coef), c, dict(zip(val.SAMPLE_ID, np.where(np.exp(score) >= cutoff, "High", "Low")))
    return modeling.cross_validate(design, NAMES), expected


@pytest.fixture
def fitted(model, monkeypatch):
    monkeypatch.setattr(modeling, "run_cv", lambda *args, **options: model[0])
    return model[1]


def test_fold_results_and_their_file(spark, fitted, tmp_path):
    rows = {r["fold"]: r for r in modeling.fold_results(spark, "").collect()}
    for fold, (ratios, c, _) in fitted.items():
        assert np.allclose([rows[fold][n] for n in NAMES], ratios, rtol=1e-7)
        assert rows[fold]["c_index"] == pytest.approx(c)
    written = {r["fold"]: r for r in modeling.write_cv_results(spark, "", str(tmp_path)).collect()}
    assert written == rows
    name = modeling.result_name(spark, "").first()
    assert [f.name for f in tmp_path.glob("*.csv")] == [name["name"] + ".csv"]
    assert f"_cindex{name['c_index']:.2}_pvalue{name['p_value']:.3}" in name["name"]


def test_summary_over_folds(spark, fitted):
    row, c = modeling.cv_summary(spark, "").first(), [c for _, c, _ in fitted.values()]
    assert row["folds_ok"] == 2
    assert row["mean_c_index"] == pytest.approx(np.mean(c))
    assert row["sd_c_index"] == pytest.approx(np.std(c, ddof=1))


def test_held_out_groups_and_their_pooled_test(spark, fitted, tmp_path):
    rows = modeling.evaluate_fold(spark, "", str(tmp_path / "parts")).collect()
    assert {(r["fold"], r["SAMPLE_ID"]): r["risk_group"] for r in rows} == {(f, i): g for f, (*_, held) in fitted.items() for i, g in held.items()}
    pooled = modeling.pool_folds(spark, "")
    row, expected = modeling.pooled_risk_logrank(spark, "").first(), logrank_test(pooled.withColumn("k", F.lit(0)), ["k"], "risk_group", ["High", "Low"]).first()
    assert (row["subjects"], row["high"]) == (160, sum(g == "High" for *_, held in fitted.values() for g in held.values()))
    assert row["statistic"] == pytest.approx(expected["statistic"])


def test_permutation_test_counts_its_null_distribution(spark, monkeypatch):
    design, *_ = _synthetic_design(spark, n=160)
    monkeypatch.setattr(permutation, "pattern_design", lambda *args: design)
    null = permutation.permutation_null_distribution(spark, "", replicates=19, seed=4).collect()
    row = permutation.permutation_test(spark, "", replicates=19, seed=4).first()
    valid = [r["statistic"] for r in null if r["valid"]]
    assert row["n_valid"] == len(valid) == 19
    assert row["p_value"] == np.mean(np.array(valid) > row["observed_statistic"])
    assert row["p_adjusted"] == pytest.approx((1 + sum(v >= row["observed_statistic"] for v in valid)) / 20)
    assert row["p_value"] < 0.2  # the cohort has a planted effect


def test_no_replicate_is_valid_without_a_fitted_fold(spark, monkeypatch):
    design, *_ = _synthetic_design(spark, n=40)
    monkeypatch.setattr(permutation, "pattern_design", lambda *args: design.withColumn("event", F.lit(0)))
    row = permutation.permutation_test(spark, "", replicates=5).first()
    assert row.asDict() == {"observed_statistic": None, "replicates": 5, "n_valid": 0, "p_value": None, "p_adjusted": 1.0}


def test_labels(spark):
    p = spark.createDataFrame([(0.00009,), (0.0001,), (0.25,), (0.123449,), (None,)], "p double")
    assert [r[0] for r in p.select(p_value_label("p")).collect()] == ["p < 0.0001", "p = 0.0001", "p = 0.25", "p = 0.1234", None]
    assert spark.range(1).select(c_index_label(F.lit(0.59))).first()[0] == "c-index = 0.590"


def test_approximate_cutoffs_keep_their_rank_error(spark, sf001):
    scores = {}
    for r in modeling.scored_members(spark, sf001).filter("role = 'train'").collect():
        scores.setdefault(r["fold"], []).append(r["score"])
    for r in modeling.approx_risk_cutoff(spark, sf001).collect():
        found = np.array(scores[r["fold"]])
        assert r["m"] == len(found)
        middle = (len(found) - 1) / 2
        assert (found < r["cutoff"]).sum() - 0.01 * len(found) - 0.5 <= middle <= (found <= r["cutoff"]).sum() - 1 + 0.01 * len(found) + 0.5
