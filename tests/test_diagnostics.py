"""Calibration, model assumptions, cutoff search and competing deaths against plain Python."""

import math

import numpy as np
import pandas as pd
import pytest

from lifetable.operators.cox import efron_terms, fit_cox
from lifetable.operators.cutoffs import best_cutoffs
from lifetable.operators.depth import squared_distances, tile_depths
from lifetable.operators.logrank import logrank_of_counts
from lifetable.plans import cohort_data, diagnostics, grading
from tests.test_markers import NAMES, SCORE, held_out


def survival(t, e):
    """Kaplan-Meier survival after the last time."""
    return math.prod(1 - ((t == u) & (e == 1)).sum() / (t >= u).sum() for u in np.unique(t[e == 1]))


def logrank(time, event, high):
    at = np.searchsorted(np.unique(time), time)
    counts = np.zeros((2, at.max() + 1, 2))
    np.add.at(counts[0], (at, high.astype(int)), event)
    np.add.at(counts[1], (at, high.astype(int)), 1)
    return logrank_of_counts(*counts)


def test_calibration_by_tenth(spark, sf001, held_out):
    parts = []
    for fold in "AB":
        train, val = held_out[held_out.fold != fold], held_out[held_out.fold == fold].copy()
        mean, sd = train[NAMES].mean(), train[NAMES].std(ddof=0)
        x, own = (((part[NAMES] - mean) / sd).fillna(0).to_numpy() for part in (train, val))
        t, e = train.time.to_numpy(), train.event.to_numpy()
        coef = fit_cox(t, e, x).coef
        hazard = sum(1 / np.exp(x[t >= u] @ coef).sum() for u in t[e == 1])
        val["predicted"] = 1 - np.exp(-hazard * np.exp(own @ coef))
        parts.append(val)
    rows = pd.concat(parts)
    lower = (rows.predicted.round(12).rank(method="min") - 1).astype(int)
    rows["tenth"] = 1 + 10 * lower // len(rows)
    got = {r.tenth: r for r in diagnostics.risk_calibration(spark, sf001, NAMES).collect()}
    assert set(got) == set(rows.tenth)
    for tenth, part in rows.groupby("tenth"):
        r = got[tenth]
        assert (r.subjects, r.events) == (len(part), part.event.sum())
        assert r.predicted_risk == pytest.approx(part.predicted.mean(), abs=1e-7)
        assert r.observed_risk == pytest.approx(1 - survival(part.time.to_numpy(), part.event.to_numpy()), abs=1e-9)


def test_hazard_ratios_that_change_with_time(spark, sf001):
    rows = diagnostics.whole_cohort(spark, sf001, NAMES).toPandas()
    x = ((rows[NAMES] - rows[NAMES].mean()) / rows[NAMES].std(ddof=0)).fillna(0).to_numpy()
    t, e = rows.time.to_numpy(), rows.event.to_numpy()
    coef, p = fit_cox(t, e, x).coef, len(NAMES)
    w, score, info = np.exp(x @ coef), np.zeros(2 * p), np.zeros((2 * p, 2 * p))
    for u in np.unique(t[e == 1]):
        z, dead = np.hstack([x, u * x]), (t == u) & (e == 1)
        for k in range(dead.sum()):
            weight = w * ((t >= u) - dead * k / dead.sum())
            mean = weight @ z / weight.sum()
            score += z[dead][k] - mean
            info += (z * weight[:, None]).T @ z / weight.sum() - np.outer(mean, mean)
    u, v = score[p:], info[p:, p:] - info[p:, :p] @ np.linalg.inv(info[:p, :p]) @ info[:p, p:]
    got = {r.feature: r for r in diagnostics.proportional_hazards_check(spark, sf001, NAMES).collect()}
    assert set(got) == {*NAMES, "GLOBAL"}
    for k, name in enumerate(NAMES):
        assert got[name].hazard_ratio == pytest.approx(math.exp(coef[k]), abs=1e-7)
        assert got[name].statistic == pytest.approx(u[k] ** 2 / v[k, k], rel=1e-6)
        assert got[name].p_value == pytest.approx(math.erfc(math.sqrt(got[name].statistic / 2)), abs=1e-9)
    assert got["GLOBAL"].statistic == pytest.approx(u @ np.linalg.inv(v) @ u, rel=1e-6) and got["GLOBAL"].df == p
    failed = diagnostics.proportional_hazards_check(spark, sf001, [NAMES[0], NAMES[0]]).collect()
    assert len(failed) == 3 and all(r.statistic is None and r.p_value is None for r in failed)


def best(value, time, event):
    n, found = len(value), {}
    for c in np.unique(value):
        high = value >= c
        if 10 * high.sum() >= n and 10 * (~high).sum() >= n:
            found[c] = logrank(time, event, high) or 0.0
    top = max(found.values())
    return min(c for c, s in found.items() if s >= top * (1 - 1e-9)), top


def test_best_cutoff_in_any_blocks(spark):
    draw = np.random.default_rng(5)
    data = pd.DataFrame({"k": draw.integers(0, 2, 400), "value": draw.integers(0, 40, 400) / 4, "time": draw.integers(1, 30, 400) * 1.5, "event": draw.integers(0, 2, 400)})
    expected = {k: best(*(part[c].to_numpy() for c in ("value", "time", "event"))) for k, part in data.groupby("k")}
    df = spark.createDataFrame(data).unionByName(spark.createDataFrame([(0, None, 1.0, 1), (2, 1.0, 1.0, 1)], "k long, value double, time double, event long"))
    for block in (7, 64, 10_000):
        got = {r.k: (r.cutoff, r.statistic) for r in best_cutoffs(df, ["k"], "value", block=block).collect()}
        assert set(got) == {0, 1}
        for k, (cutoff, statistic) in expected.items():
            assert got[k] == (cutoff, pytest.approx(statistic))


def test_cutoffs_are_judged_on_the_other_fold(spark, sf001, held_out):
    markers = ["avg_TILs", "Solid_per"]
    got = {(r.marker, r.fold): r for r in diagnostics.marker_cutoff_search(spark, sf001, markers).collect()}
    assert set(got) == {(m, f) for m in markers for f in "AB"}
    for (marker, fold), r in got.items():
        rows = held_out[held_out[marker].notna()]
        train, val = rows[rows.fold != fold], rows[rows.fold == fold]
        cutoff, statistic = best(train[marker].to_numpy(), train.time.to_numpy(), train.event.to_numpy())
        high = (val[marker] >= cutoff).to_numpy()
        assert (r.cutoff, r.high_subjects, r.low_subjects) == (cutoff, high.sum(), (~high).sum())
        assert [r.train_statistic, r.statistic] == pytest.approx([statistic, logrank(val.time.to_numpy(), val.event.to_numpy(), high)])


def test_competing_deaths(spark, sf001):
    rows = pd.read_parquet(f"{sf001}/patients.parquet").drop_duplicates("SAMPLE_ID").dropna(subset=["OSTime", "OS", "DSS"])
    rows["grp"] = rows.grade.str.replace(r"\s+", "", regex=True).str.upper().map(SCORE)
    rows["event"] = np.where(rows.OSTime > 60, 0, rows.OS)
    rows["time"] = rows.OSTime.clip(upper=60)
    got = {(r.grp, r.time): r for r in grading.competing_deaths_by_grade(spark, sf001).collect()}
    assert len(got) == len(rows.dropna(subset=["grp"]).groupby(["grp", "time"]))
    for grade, part in rows.groupby("grp"):
        alive, incidence = 1.0, [0.0, 0.0]
        for time in sorted(part.time.unique()):
            at, n = part[(part.time == time) & (part.event == 1)], (part.time >= time).sum()
            deaths = [(at.DSS == 1).sum(), (at.DSS != 1).sum()]
            incidence = [i + alive * d / n for i, d in zip(incidence, deaths)]
            alive *= 1 - sum(deaths) / n
            r = got[f"G{int(grade)}", time]
            assert (r.n_risk, r.disease_deaths, r.other_deaths) == (n, *deaths)
            assert [r.survival, r.disease_incidence, r.other_incidence] == pytest.approx([alive, *incidence])
            assert r.survival + r.disease_incidence + r.other_incidence == pytest.approx(1)


def test_sparse_coefficients_are_optimal(spark, sf001):
    names, penalties = [*NAMES, "Solid_max_TILs", "Acinar_avg_TILs"], [10.0, 0.02, 0.005]
    rows = diagnostics.sparse_risk_signature(spark, sf001, names, penalties).collect()
    got = {p: np.array([next(r.coef for r in rows if (r.penalty, r.feature) == (p, f)) for f in names]) for p in penalties}
    assert len(rows) == 15 and not got[10.0].any() and {r.c_index for r in rows if r.penalty == 10} == {0.5}
    assert 0 < np.count_nonzero(got[0.02]) <= np.count_nonzero(got[0.005])
    cohort = diagnostics.whole_cohort(spark, sf001, names).toPandas()

    def slopes(train, coef):
        x = ((train[names] - train[names].mean()) / train[names].std(ddof=0)).fillna(0).to_numpy()
        return efron_terms(train.time.to_numpy(), train.event.to_numpy(), x, coef)[1] / len(train)

    for p in penalties:  # the conditions that only the best coefficients meet
        slope, coef = slopes(cohort, got[p]), got[p]
        assert slope[coef != 0] == pytest.approx(p * np.sign(coef[coef != 0]), abs=1e-8) and (abs(slope[coef == 0]) <= p + 1e-8).all()


def test_depth_is_the_distance_to_the_nearest_outside_tile(spark, sf001):
    tiles = pd.read_parquet(f"{sf001}/tiles.parquet").drop_duplicates("tile_id")
    tiles["pattern"] = tiles.pattern.str.strip().str.lower()
    parts = []
    for _, slide in tiles.groupby(["SAMPLE_ID", "slide_id"]):
        outside = slide.loc[slide.pattern == "non-tumour", ["x", "y"]].to_numpy()
        inside = slide[slide.pattern.isin(["lepidic", "acinar", "papillary", "micropapillary", "solid"])].copy()
        if len(outside) and len(inside):
            inside["depth"] = np.sqrt(((inside[["x", "y"]].to_numpy()[:, None] - outside) ** 2).sum(axis=2).min(axis=1))
            parts.append(inside)
    expected = pd.concat(parts)
    got = {r.SAMPLE_ID: r for r in cohort_data.tumour_depth_lymphocytes(spark, sf001).collect()}
    assert set(got) == set(expected.SAMPLE_ID)
    for subject, part in expected.groupby("SAMPLE_ID"):
        r = got[subject]
        assert (r.slides, r.tumour_tiles) == (part.slide_id.nunique(), len(part)) and r.mean_depth == pytest.approx(part.depth.mean())
        for measure, correlation in (("TILs", r.tils_correlation), ("sTILs", r.stils_correlation)):
            known = part.dropna(subset=[measure])
            if min(known.depth.nunique(), known[measure].nunique()) < 2:
                assert correlation is None
            else:
                assert correlation == pytest.approx(np.corrcoef(known.depth, known[measure])[0, 1], abs=1e-8)


def test_depth_on_crowded_and_wide_slides(spark):
    rng = np.random.default_rng(5)
    parts = []
    for slide, (size, n) in {"crowded": (40, 6000), "wide": (3000, 400)}.items():
        part = pd.DataFrame(rng.integers(-size, size, (n, 2)), columns=["x", "y"]).assign(slide_id=slide)
        parts.append(part.assign(pattern=np.where((part.x > size // 2) & (rng.random(n) < 0.3), "Non-tumour", "Solid")))
    tiles = pd.concat(parts, ignore_index=True).assign(SAMPLE_ID="S", TILs=1.0)
    tiles["tile_id"] = tiles.index
    expected = {}
    for slide, part in tiles.groupby("slide_id"):
        inside, outside = (part.loc[part.pattern == p, ["x", "y"]].to_numpy() for p in ("Solid", "Non-tumour"))
        squared = ((inside[:, None] - outside) ** 2).sum(axis=2).min(axis=1)
        expected |= {(slide, int(x), int(y)): float(np.sqrt(d)) for (x, y), d in zip(inside, squared)}
    for cell in (100, 512):
        found = tile_depths(spark.createDataFrame(tiles), ["TILs"], cell).collect()
        assert {(r.slide_id, r.x, r.y): r.depth for r in found} == expected and len(found) == len(expected)


def test_nearest_place_of_a_crowd_needs_no_pairs():
    side = 1500  # over a million places against another million
    x, y = (np.ravel(v) for v in np.meshgrid(np.arange(side), np.arange(side)))
    odd = (x + y) % 2 == 1
    assert (squared_distances(x[~odd], y[~odd], x[odd], y[odd]) == 1).all()
