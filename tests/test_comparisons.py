"""Gradings, yearly data cuts and the locked model against plain Python."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from lifetable.operators import resampling
from lifetable.operators.cox import fit_cox
from lifetable.operators.features import tile_feature_table
from lifetable.operators.logrank import logrank_of_counts
from lifetable.operators.risk_models import RiskModel
from lifetable.plans import comparisons
from lifetable.sources.tables import Tables
from tests.test_modeling import _brute_c

PATIENTS = "SAMPLE_ID string, DSSTime double, DSS int, OSTime double, OS int, PFITime double, PFI int, grade string, lepidic_per double, acinar_per double, papillary_per double, micropapillary_per double, solid_per double"
FOLLOWUPS = "SAMPLE_ID string, endpoint string, time_months double, event int, recorded_at timestamp, loaded_at timestamp, source string, note string"


def test_concordance_of_counts_equals_pairs():
    rng = np.random.default_rng(1)
    t, e, r = rng.integers(6, size=80), rng.integers(2, size=80), rng.integers(3, size=80)
    events, censored = np.zeros((6, 3), int), np.zeros((6, 3), int)
    np.add.at(events, (t, r), e)
    np.add.at(censored, (t, r), 1 - e)
    assert resampling.concordance_of_counts(events, censored) == pytest.approx(_brute_c(t, e, r))
    assert resampling.concordance_of_counts(events * 0, censored) is None


def test_bootstrap_interval_matches_resampled_subjects(spark):
    rng = np.random.default_rng(4)
    a, b = rng.integers(3, size=150), rng.integers(3, size=150)
    t, e = np.ceil(rng.exponential(12 / (1 + a))), rng.integers(2, size=150)
    rows = spark.createDataFrame(pd.DataFrame({"time": t, "event": e, "a": a, "b": b}))
    found = resampling.concordance_difference(rows.repartition(5), "a", "b", 1500, seed=3)
    assert found == resampling.concordance_difference(rows.coalesce(1), "a", "b", 1500, seed=3)
    cells = resampling.RiskCells(rows, "a", "b")
    place = {k: i for i, k in enumerate(zip(np.unique(t)[cells.time], cells.event, cells.levels[0][1], cells.levels[1][1]))}
    at = np.array([place[k] for k in zip(t, e == 1, a, b)])
    drawn = [np.subtract(*cells.concordances(np.bincount(at[rng.integers(150, size=150)], minlength=len(place)))) for _ in range(1500)]
    low, high = np.quantile(drawn, [0.025, 0.975])
    assert abs(found["lower"] - low) < 0.1 * (high - low) and abs(found["upper"] - high) < 0.1 * (high - low)


def _write(spark, folder, patients, followups):
    spark.createDataFrame(patients, PATIENTS).write.mode("overwrite").parquet(f"{folder}/patients.parquet")
    spark.createDataFrame(followups, FOLLOWUPS).write.mode("overwrite").parquet(f"{folder}/followups.parquet")


def _cuts(patients, followups):
    """Year by year, from all rows that had arrived."""
    groups = {"G1": 0, "G1-G2": 1, "G2": 1, "G2-G3": 2, "G3": 2}
    grade = {p[0]: groups.get((p[7] or "").replace(" ", "").upper()) for p in patients}
    out = {}
    for year in range(min(f[5].year for f in followups), max(f[5].year for f in followups) + 1):
        best = {}
        for s, endpoint, time, event, recorded, loaded, *_ in followups:
            if loaded.year <= year and endpoint.strip().upper() == "OS" and time is not None and time == time and event is not None:
                best[s] = max(best.get(s, (recorded, event, time)), (recorded, event, time))
        rows = [(min(t, 60.0), e if t <= 60 else 0, grade[s]) for s, (_, e, t) in best.items() if grade.get(s) is not None]
        times = sorted({r[0] for r in rows})
        dead, leaving = np.zeros((len(times), 3)), np.zeros((len(times), 3))
        for t, e, g in rows:
            dead[times.index(t), g] += e
            leaving[times.index(t), g] += 1
        present = leaving.sum(axis=0) > 0 if rows else np.zeros(3, bool)
        stat = logrank_of_counts(dead[:, present], leaving[:, present]) if present.sum() > 1 else None
        out[year] = (len(rows), int(dead.sum()), stat, None if stat is None else int(present.sum()) - 1)
    return out


def test_yearly_cuts_match_a_plain_replay(spark, tmp_path):
    rng = random.Random(5)
    grades = ["G1", " g1 - G2", "G2", "g2-g3", "G3", "-", None]
    patients = [(f"s{i}", None, None, 1.0, 0, None, None, rng.choice(grades), *[None] * 5) for i in range(60)]
    # Made-up feed with late, tied and repeated records; no usable row arrives in 2012.
    followups = []
    for _ in range(260):
        recorded = dt.datetime(rng.choice([2009, 2010, 2013, 2014]), rng.choice([1, 12]), rng.choice([1, 31]), 23, 30)
        loaded = recorded + dt.timedelta(hours=rng.choice([0, 1, 9000]))
        followups.append((f"s{rng.randrange(70)}", rng.choice(["OS", " os ", "PFI"]), rng.choice([None, float("nan"), 3.0, 12.0, 60.0, 61.0, 100.0]), rng.choice([0, 1, None]), recorded, loaded, "registry", None))
    followups = [f for f in followups if f[5].year != 2012] + followups[:20]
    _write(spark, tmp_path, patients + patients[:5], followups)
    got = {r["year"]: r for r in comparisons.followup_data_cuts(spark, str(tmp_path)).collect()}
    expected = _cuts(patients, followups)
    assert sorted(got) == sorted(expected)
    for year, (subjects, events, stat, df) in expected.items():
        r = got[year]
        assert (r["subjects"], r["events"], r["logrank_df"]) == (subjects, events, df)
        assert r["logrank_statistic"] == (None if stat is None else pytest.approx(stat))
    cut = [f for f in followups if f[5].year <= 2013]
    _write(spark, tmp_path, patients, cut)
    earlier = {r["year"]: r for r in comparisons.followup_data_cuts(spark, str(tmp_path)).collect()}
    assert all(earlier[y] == got[y] for y in earlier)


def test_locked_model_scores_the_other_cohort_unchanged(spark, sf001, tmp_path):
    names = ["Solid_avg_TILs", "Acinar_max_sTILs", "Lepidic_std_necro"]
    rows = {r["risk_group"]: r for r in comparisons.external_validation(spark, sf001, str(tmp_path), names).collect()}
    dev = comparisons.ready_made_cohort(spark, sf001, names).toPandas()
    mean, sd = dev[names].mean(), dev[names].std(ddof=0)
    x = ((dev[names] - mean) / sd).fillna(0).to_numpy()
    coef = fit_cox(dev["time"].to_numpy(), dev["event"].to_numpy(), x).coef
    cutoff = np.median(np.exp(x @ coef))
    model = RiskModel.load(spark, f"{tmp_path}/model")
    assert np.allclose(model.coef, coef) and model.cutoff == pytest.approx(cutoff)
    tiles = tile_feature_table(Tables(spark, sf001).tiles()).select("SAMPLE_ID", *names).toPandas().set_index("SAMPLE_ID")
    score = np.exp(((tiles - mean) / sd).fillna(0).to_numpy() @ coef)
    written = spark.read.parquet(f"{tmp_path}/scores").toPandas().set_index("SAMPLE_ID").loc[tiles.index]
    assert np.allclose(written["score"], score)
    assert (written["risk_group"] == np.where(score >= model.cutoff, "High", "Low")).mean() > 0.99
    target = comparisons.C.cv_cohort(Tables(spark, sf001).patients()).toPandas().set_index("SAMPLE_ID").join(written, how="inner")
    for group in ("High", "Low"):
        part = target[target["risk_group"] == group]
        s = 1.0
        for t in sorted(part.loc[part.event == 1, "time"].unique()):
            s *= 1 - ((part.time == t) & (part.event == 1)).sum() / (part.time >= t).sum()
        assert (rows[group]["subjects"], rows[group]["events"]) == (len(part), part.event.sum())
        assert rows[group]["survival_60"] == pytest.approx(s)


def test_gradings_are_compared_on_the_same_subjects(spark, sf001):
    r = comparisons.grading_scheme_difference(spark, sf001, replicates=50).first()
    assert r["difference"] == pytest.approx(r["c_reported"] - r["c_derived"]) and r["ci_lower"] <= r["ci_upper"] and r["replicates"] == 50
