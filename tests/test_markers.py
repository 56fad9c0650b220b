"""Markers on held-out subjects, slide agreement and early follow-ups against plain Python."""

import math

import numpy as np
import pandas as pd
import pytest

from lifetable.operators.cox import fit_cox
from lifetable.plans import cohort_data, markers
from tests.test_modeling import _brute_c

NAMES = ["Solid_avg_TILs", "Acinar_max_sTILs", "Lepidic_std_necro"]
SCORE = {"G1": 1, "G1-G2": 2, "G2": 2, "G2-G3": 3, "G3": 3}


@pytest.fixture(scope="module")
def held_out(sf001):
    """The cohort of folds A and B with the model's held-out risk and group."""
    rows = pd.read_parquet(f"{sf001}/marker_features.parquet").drop_duplicates("SAMPLE_ID")
    rows = rows[rows.fold.isin(["A", "B"]) & rows.OSTime.notna() & rows.OS.notna()]
    rows = rows[~((rows.OSTime == 0) & (rows.OS == 0))].copy()
    rows["event"] = np.where(rows.OSTime > 60, 0, rows.OS).astype(int)
    rows["time"] = rows.OSTime.clip(upper=60)
    rows["score"] = rows.grade.str.replace(r"\s+", "", regex=True).str.upper().map(SCORE)
    return rows


def split(rows):
    parts = []
    for fold in "AB":
        train, val = rows[rows.fold != fold], rows[rows.fold == fold].copy()
        mean, sd = train[NAMES].mean(), train[NAMES].std(ddof=0)
        x, own = (((part[NAMES] - mean) / sd).fillna(0).to_numpy() for part in (train, val))
        coef = fit_cox(train.time.to_numpy(), train.event.to_numpy(), x).coef
        val["risk"] = own @ coef
        val["high"] = (val.risk >= np.median(x @ coef)).astype(float)
        parts.append(val)
    return pd.concat(parts)


def test_risk_group_beside_grade(spark, sf001, held_out):
    rows = split(held_out)
    rows = rows[rows.score.notna()]
    t, e = rows.time.to_numpy(), rows.event.to_numpy()
    got = {(r.model, r.covariate): r for r in markers.independent_prognostic_value(spark, sf001, NAMES).collect()}
    expected = {("alone", "high_risk"): (["high"], 0), ("alone", "grade_score"): (["score"], 0), ("adjusted", "high_risk"): (["high", "score"], 0), ("adjusted", "grade_score"): (["high", "score"], 1)}
    assert set(got) == set(expected)
    for key, (columns, k) in expected.items():
        fit, r = fit_cox(t, e, rows[columns].to_numpy(float)), got[key]
        assert (r.subjects, r.events) == (len(rows), e.sum())
        assert r.coef == pytest.approx(fit.coef[k], abs=1e-6) and r.hazard_ratio == pytest.approx(math.exp(fit.coef[k]), abs=1e-6)
        assert r.ci_upper == pytest.approx(math.exp(fit.coef[k] + 1.959964 * fit.se[k]), abs=1e-5)
        assert r.p_value == pytest.approx(math.erfc(abs(fit.coef[k] / fit.se[k]) / math.sqrt(2)), abs=1e-7)


def test_markers_share_their_subjects(spark, sf001, held_out):
    shares = [f"{p}_per" for p in ("Lepidic", "Acinar", "Papillary", "Micropapillary", "Solid")]
    rows = split(held_out.dropna(subset=["score", "avg_TILs", "avg_sTILs", *shares]))
    got = {r.marker: r for r in markers.marker_benchmark(spark, sf001, NAMES).collect()}
    assert set(got) == {"model", "TILs", "sTILs", "grade", "who_grade"} and {r.subjects for r in got.values()} == {len(rows)}
    for name, risk in {"model": rows.risk, "TILs": -rows.avg_TILs, "grade": rows.score}.items():
        c = [_brute_c(rows.time[rows.fold == f].to_numpy(), rows.event[rows.fold == f].to_numpy(), risk[rows.fold == f].to_numpy()) for f in "AB"]
        assert got[name].c_index == pytest.approx(np.mean(c), abs=1e-9)
    assert [got[m].logrank_df for m in ("model", "TILs", "sTILs", "grade", "who_grade")] == [1, 1, 1, 2, 2]


def test_slide_agreement_matches_analysis_of_variance(spark, sf001):
    tiles = pd.read_parquet(f"{sf001}/tiles.parquet").drop_duplicates("tile_id")
    tiles["pattern"] = tiles.pattern.str.strip().str.capitalize()
    got = {r.feature: r for r in cohort_data.slide_agreement(spark, sf001).collect()}
    assert len(got) == 8
    tumour = tiles[tiles.pattern.isin(["Lepidic", "Acinar", "Papillary", "Micropapillary", "Solid"])]
    slides = {
        "TILs": tiles.groupby(["SAMPLE_ID", "slide_id"]).TILs.mean().dropna(),
        "Solid_per": (tumour.pattern == "Solid").groupby([tumour.SAMPLE_ID, tumour.slide_id]).mean(),
    }
    for feature, values in slides.items():
        groups = [g.to_numpy() for _, g in values.groupby("SAMPLE_ID") if len(g) > 1]
        n, every = len(groups), np.concatenate(groups)
        between = sum(len(g) * (g.mean() - every.mean()) ** 2 for g in groups) / (n - 1)
        within = sum(((g - g.mean()) ** 2).sum() for g in groups) / (len(every) - n)
        k0 = (len(every) - sum(len(g) ** 2 for g in groups) / len(every)) / (n - 1)
        r = got[feature]
        assert (r.subjects, r.slides) == (n, len(every))
        assert [r.between_ms, r.within_ms, r.icc] == pytest.approx([between, within, (between - within) / (between + (k0 - 1) * within)])


def test_early_followups_are_kept_aside_until_both_are_known(spark, sf001):
    log = pd.read_parquet(f"{sf001}/registrations.parquet")
    subjects = log[log.kind == "subject"].groupby("code").registered_at.min()
    ends = log[log.kind == "endpoint"]
    endpoints = ends.groupby(ends.code.str.strip().str.upper()).registered_at.min()
    expected = set()
    for f in pd.read_parquet(f"{sf001}/followups.parquet").itertuples():
        if pd.isna(f.time_months) or pd.isna(f.event):
            continue
        endpoint = f.endpoint.strip().upper()
        since = subjects.get(f.SAMPLE_ID), endpoints.get(endpoint)
        unknown = [s is None or s > f.loaded_at for s in since]
        if any(unknown):
            reason = "both" if all(unknown) else "subject" if unknown[0] else "endpoint"
            expected.add((f.SAMPLE_ID, endpoint, f.time_months, int(f.event), f.recorded_at.value, f.loaded_at.value, f.source, reason, None if None in since else max(since).value))
    got = cohort_data.followup_quarantine(spark, sf001)
    micros = [markers.F.unix_micros(c).alias(c) if c.endswith("_at") else c for c in got.columns]
    rows = [tuple(v * 1000 if c.endswith("_at") and v is not None else v for c, v in r.asDict().items()) for r in got.select(*micros).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
