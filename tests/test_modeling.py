import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifetable.operators import concordance
from lifetable.operators.cox import coefficient_table, efron_from_tables, fit_cox, fit_models
from lifetable.operators.cox_distributed import DistributedCox
from lifetable.plans import modeling, permutation
from tests.fixtures import LEUKAEMIA_SCHEMA, leukaemia_rows


def test_textbook_cox_through_spark(spark):
    df = spark.createDataFrame(leukaemia_rows(), LEUKAEMIA_SCHEMA).withColumns({"x": F.col("grp").cast("double"), "k": F.lit(0)})
    r = coefficient_table(fit_models(df, ["k"], ["x"]), ["k"], ["x"]).first()
    assert r["status"] == "ok"
    assert r["coef"] == pytest.approx(1.572125, abs=1e-6)
    assert r["se"] == pytest.approx(0.412397, abs=1e-6)
    assert r["hazard_ratio"] == pytest.approx(4.816874, abs=1e-5)
    assert r["loglik"] == pytest.approx(-85.008425, abs=1e-6)
    assert r["loglik_null"] == pytest.approx(-93.184270, abs=1e-6)


def test_cox_statuses():
    t = np.array([1.0, 2.0, 3.0, 4.0])
    assert fit_cox(t, np.zeros(4), np.ones((4, 1))).status == "no_events"
    assert fit_cox(t, np.array([1, 0, 1, 0]), np.ones((4, 1))).status == "singular"
    x = np.array([[0.1, 0.2], [0.3, 0.6], [0.2, 0.4], [0.9, 1.8]])
    assert fit_cox(t, np.array([1, 1, 0, 1]), x).status == "singular"


def test_score_is_zero_at_the_optimum():
    from lifetable.operators.cox import efron_terms

    rng = np.random.default_rng(3)
    X = rng.normal(size=(80, 3))
    t = rng.integers(1, 15, size=80).astype(float)
    e = (rng.random(80) < 0.6).astype(float)
    res = fit_cox(t, e, X)
    assert res.status == "ok"
    _, u, _ = efron_terms(t, e, X, res.coef)
    assert np.max(np.abs(u)) < 1e-7


def _synthetic_design(spark, n=240, p=3, seed=11):
    """Made-up cohort with a planted effect, split into two folds."""
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p))
    hazard = np.exp(X @ np.array([0.8, -0.5, 0.0][:p]))
    t = np.minimum(np.round(rng.exponential(1 / hazard) * 20), 60.0) + 1
    e = (rng.random(n) < 0.7).astype(int)
    rows = []
    for i in range(n):
        val_fold = i % 2
        for fold in (0, 1):
            role = "val" if fold == val_fold else "train"
            rows.append((fold, role, f"s{i:04d}", float(t[i]), int(e[i]), [float(v) for v in X[i]]))
    return spark.createDataFrame(rows, "fold int, role string, SAMPLE_ID string, time double, event int, x array<double>"), X, t, e


def _brute_c(t, e, r):
    comp = conc = tie = 0
    for i in range(len(t)):
        if e[i] != 1:
            continue
        for j in range(len(t)):
            if t[i] < t[j] or (t[i] == t[j] and e[j] == 0):
                comp += 1
                conc += r[i] > r[j]
                tie += r[i] == r[j]
    return (conc + 0.5 * tie) / comp


def test_cross_validation_matches_numpy(spark):
    design, X, t, e = _synthetic_design(spark)
    cv = modeling.cross_validate(design, ["a", "b", "c"])
    folds = {r["fold"]: r for r in cv.folds.collect()}
    scored = cv.scored.toPandas()
    for fold in (0, 1):
        tr = np.array([i % 2 != fold for i in range(len(t))])
        va = ~tr
        res = fit_cox(t[tr], e[tr], X[tr])
        assert folds[fold]["status"] == "ok"
        mean = X[tr].mean(axis=0)
        score_val = np.exp(X[va] @ res.coef - mean @ res.coef)
        cutoff = np.quantile(np.exp(X[tr] @ res.coef - mean @ res.coef), 0.5)
        got = scored[(scored.fold == fold) & (scored.role == "val")].sort_values("SAMPLE_ID")
        assert np.allclose(got["score"].to_numpy(), score_val, rtol=1e-9)
        assert got["cutoff"].iloc[0] == pytest.approx(cutoff, rel=1e-12)
        assert list(got["risk_group"]) == ["High" if s >= cutoff else "Low" for s in score_val]
        assert folds[fold]["c_index"] == pytest.approx(_brute_c(t[va], e[va], score_val), abs=1e-12)
        train_scores = scored[(scored.fold == fold) & (scored.role == "train")]["score"].to_numpy()
        assert abs(np.mean(np.log(train_scores))) < 1e-9
    pooled = cv.pooled_test().first()
    assert pooled["subjects"] == len(t)
    assert pooled["statistic"] is not None


def test_scaling_ignores_validation_rows(spark, sf001):
    members = modeling._pattern_members(spark, sf001)
    from lifetable.operators.scaling import standard_scale_wide

    a = standard_scale_wide(members, ["Lepidic_avg_TILs"]).filter("role = 'train'").orderBy("fold", "SAMPLE_ID").collect()
    changed = members.withColumn("Lepidic_avg_TILs", F.when(F.col("role") == "val", F.lit(1e6)).otherwise(F.col("Lepidic_avg_TILs")))
    b = standard_scale_wide(changed, ["Lepidic_avg_TILs"]).filter("role = 'train'").orderBy("fold", "SAMPLE_ID").collect()
    assert a == b


def test_replicates_do_not_depend_on_partitioning(spark):
    design, *_ = _synthetic_design(spark, n=120)
    one = permutation.replicate_statistics(design.coalesce(1), [0, 1], replicates=6, seed=9).orderBy("rep").collect()
    many = permutation.replicate_statistics(design.repartition(7), [0, 1], replicates=6, seed=9).orderBy("rep").collect()
    assert [r["valid"] for r in one] == [True] * 6
    assert [round(r["statistic"], 9) for r in one] == [round(r["statistic"], 9) for r in many]


def test_p_values_follow_the_counting_rule(spark):
    observed = spark.createDataFrame([(2.0,)], "observed_statistic double")
    stats = spark.createDataFrame([(0, 1.0, True), (1, 2.0, True), (2, 3.0, True), (3, None, True), (4, 9.0, False)], "rep int, statistic double, valid boolean")
    r = permutation.p_values(observed, stats, 5).first()
    assert r["n_valid"] == 3
    assert r["p_value"] == pytest.approx(1 / 3)
    assert r["p_adjusted"] == pytest.approx(3 / 4)


def test_grade_permutation_is_reproducible(spark, sf001):
    a = permutation.grade_logrank_permutation(spark, sf001, replicates=30, seed=3).first()
    b = permutation.grade_logrank_permutation(spark, sf001, replicates=30, seed=3).first()
    assert a == b
    assert a["n_valid"] == 30


@pytest.mark.parametrize("partitions", [1, 7])
def test_fit_equals_the_array_fit_under_any_partitioning(spark, partitions):
    design, *_ = _synthetic_design(spark, n=300)
    train = design.filter("role = 'train'")
    models = {r["fold"]: r for r in fit_models(train.repartition(partitions), ["fold"], "x").collect()}
    for fold, rows in train.toPandas().groupby("fold"):
        expected, got = fit_cox(rows["time"], rows["event"], np.vstack(rows["x"])), models[fold]
        assert got["status"] == "ok" == expected.status
        assert np.allclose(got["coef"], expected.coef, atol=1e-8)
        assert np.allclose(got["se"], expected.se, atol=1e-8)
        assert got["loglik"] == pytest.approx(expected.loglik, abs=1e-8)
        assert got["offset"] == pytest.approx(np.vstack(rows["x"]).mean(axis=0) @ expected.coef, abs=1e-8)


def test_keys_of_any_width_and_units_are_fitted_together(spark):
    rows = [(0, t, e, [float(g)]) for _, t, e, g in leukaemia_rows()]
    wide = [(1, t, e, [x[0], float(k % 5)]) for k, (_, t, e, x) in enumerate(rows)]
    tiny = [(2, t, e, [1.0 + 1e-6 * x[0]]) for _, t, e, x in rows]
    constant = [(3, t, e, [0.1]) for _, t, e, x in rows]
    censored = [(4, t, 0, x) for _, t, e, x in rows]
    df = spark.createDataFrame(rows + wide + tiny + constant + censored, "k int, time double, event int, x array<double>")
    res = {r["k"]: r for r in fit_models(df, ["k"], "x").collect()}
    assert [res[k]["status"] for k in range(5)] == ["ok", "ok", "ok", "singular", "no_events"]
    assert res[0]["coef"][0] == pytest.approx(1.572125, abs=1e-6)
    assert res[0]["loglik"] == pytest.approx(-85.008425, abs=1e-6)
    assert len(res[1]["coef"]) == 2
    assert res[2]["coef"][0] * 1e-6 == pytest.approx(res[0]["coef"][0], rel=1e-6)


def test_ridge_fits_a_constant_feature():
    t = np.array([1.0, 2.0, 3.0, 4.0, 5.0])
    X = np.column_stack([np.ones(5), [0.1, -0.2, 0.3, 0.0, 0.5]])
    res = fit_cox(t, np.array([1, 1, 0, 1, 1]), X, ridge=0.1)
    assert res.status == "ok"
    assert res.coef[0] == pytest.approx(0.0, abs=1e-12)


def test_validation_rows_change_no_model_or_cutoff(spark):
    design, *_ = _synthetic_design(spark, n=160)
    changed = design.withColumns({
        "time": F.when(F.col("role") == "val", F.lit(1.0)).otherwise(F.col("time")),
        "event": F.when(F.col("role") == "val", F.lit(1)).otherwise(F.col("event")),
    })
    a = modeling.cross_validate(design, ["a", "b", "c"])
    b = modeling.cross_validate(changed, ["a", "b", "c"])
    ma = {r["fold"]: r for r in a.models.collect()}
    mb = {r["fold"]: r for r in b.models.collect()}
    for f in (0, 1):
        assert ma[f]["coef"] == mb[f]["coef"]
    assert sorted(map(tuple, a.cutoffs.collect())) == sorted(map(tuple, b.cutoffs.collect()))


def test_fold_curves_match_product_limit_per_fold_and_group(spark):
    design, *_ = _synthetic_design(spark, n=160)
    cv = modeling.cross_validate(design, ["a", "b", "c"])
    pooled = cv.pooled.toPandas()
    curves = cv.fold_km().toPandas()
    assert len(pooled) > 0
    for (fold, group), sub in pooled.groupby(["fold", "risk_group"]):
        t, e = sub["time"].to_numpy(), sub["event"].to_numpy()
        got = curves[(curves["fold"] == fold) & (curves["risk_group"] == group)].sort_values("time")
        times = np.unique(t)
        s = 1.0
        expected = {}
        for u in times:
            n = int((t >= u).sum())
            d = int(((t == u) & (e == 1)).sum())
            s *= 1.0 - d / n
            expected[float(u)] = s
        for u, v in expected.items():
            row = got[got["time"] == u]
            assert len(row) == 1 and abs(float(row["survival"].iloc[0]) - v) < 1e-12


def test_the_same_rows_give_the_same_last_digit_in_any_order(spark):
    design, *_ = _synthetic_design(spark, n=300)
    train = design.filter("role = 'train'")
    runs = [
        {r["fold"]: (r["coef"], r["se"], r["loglik"]) for r in fit_models(train.orderBy(F.xxhash64(F.lit(k), "SAMPLE_ID")).repartition(3 + k), ["fold"], "x").collect()}
        for k in range(3)
    ]
    assert runs[0] == runs[1] == runs[2]


def test_number_of_partial_sums_follows_the_cores(spark):
    design, *_ = _synthetic_design(spark, n=200)
    packed = design.filter("role = 'train'").selectExpr("fold", "time AS _t", "CAST(event AS double) AS _e", "x AS _x")
    changed = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        assert DistributedCox(packed, ["fold"]).packed.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_few_tasks_sum_the_same_time_of_a_fit(spark):
    """Half of all subjects share the last time, as after censoring at a horizon."""
    rows = spark.range(4000).select(
        F.lit(0).alias("fold"), F.when(F.col("id") % 2 == 0, 60.0).otherwise(F.col("id") % 101 / 2).alias("_t"),
        (F.col("id") % 2).cast("double").alias("_e"), F.array(F.rand(1), F.rand(2)).alias("_x"),
    )
    changed = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        fits = DistributedCox(rows, ["fold"], lasso=[0.1, 0.01])
        places = fits.packed.withColumn("task", F.spark_partition_id()).groupBy("_t").agg(F.count_distinct("task").alias("tasks"), F.count("*").alias("rows")).collect()
        models = {r["penalty"]: r for r in fits.models().collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["rows"] for r in places) == 4000  # once for all penalties
    assert {r["tasks"] for r in places if r["_t"] < 60} == {1}
    assert [r["tasks"] > 4 for r in places if r["_t"] == 60] == [True]
    assert {p: (m["status"], m["subjects"]) for p, m in models.items()} == {0.1: ("ok", 4000), 0.01: ("ok", 4000)}


def test_efron_terms_of_many_deaths_take_little_memory():
    d = np.full(10, 200_000)
    a0, a1 = d * 2.0, np.column_stack([d * 0.5, d * 0.1])
    tracemalloc.start()
    log_phi, c, g, *_ = efron_from_tables(a0, d * 1.0, d, a1, a1 / 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    at_risk = np.cumsum(a0[::-1])[::-1]
    phi = at_risk[:, None] - np.arange(200_000)
    assert peak < 10e6
    assert log_phi == pytest.approx(np.log(phi).sum()) and c == pytest.approx((1 / phi).sum(axis=1))
    assert g == pytest.approx((np.arange(200_000) / 200_000 / phi).sum(axis=1))


def test_concordance_deals_more_rows_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(concordance, "ROWS", 50)
    rows = spark.range(1000).select(F.lit(0).alias("k"), F.rand(3).alias("risk"), (F.col("id") % 40).cast("double").alias("time"))
    dealt = concordance._dealt_ranks(rows, ["k"])
    assert dealt.rdd.getNumPartitions() == 20 and dealt.count() == 1000
