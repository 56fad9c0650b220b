import numpy as np
import pytest
from pyspark.sql import functions as F

from lifetable.operators import splits as S
from lifetable.operators.quantiles import exact_quantiles
from lifetable.plans import cohort_data, reference_sql
from lifetable.sources.tables import Tables
from tests.oracle import assert_same, run_sql

QUERIES = {
    "pattern_shares": cohort_data.pattern_shares,
    "overall_features": cohort_data.overall_features,
    "fold_manifest_load": cohort_data.fold_manifest_load,
    "apply_splits": cohort_data.apply_splits,
    "fold_balance_check": cohort_data.fold_balance_check,
    "followup_latency_audit": cohort_data.followup_latency_audit,
    "manifest_coverage": cohort_data.manifest_coverage,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf01, name):
    assert_same(QUERIES[name](spark, sf01), sf01, reference_sql.ALL[name])


@pytest.mark.parametrize("name", ["risk_cutoff", "assign_risk_group"])
def test_score_cutoffs_match_sql(spark, sf01, name):
    from lifetable.plans import modeling

    assert_same(getattr(modeling, name)(spark, sf01), sf01, reference_sql.ALL[name])


def test_followup_refresh_is_idempotent(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    from lifetable.operators.followups import refresh_table

    first = refresh_table(spark, t.patients(), t.followups(), str(tmp_path / "cohort")).orderBy("SAMPLE_ID").collect()
    again = refresh_table(spark, t.patients(), t.followups(), str(tmp_path / "cohort")).orderBy("SAMPLE_ID").collect()
    assert first == again
    assert len(first) == t.patients().select("SAMPLE_ID").distinct().count()


def test_stream_upsert_equals_batch_refresh(spark, sf001, tmp_path):
    from lifetable.plans import streams

    batch = cohort_data.followup_refresh(spark, sf001, str(tmp_path / "batch")).orderBy("SAMPLE_ID").collect()
    state = str(tmp_path / "stream")
    first = streams.followup_stream_upsert(spark, sf001, state).orderBy("SAMPLE_ID").collect()
    restarted = streams.followup_stream_upsert(spark, sf001, state).orderBy("SAMPLE_ID").collect()
    assert first == batch
    assert restarted == batch


def test_tile_stream_matches_batch(spark, sf001, tmp_path):
    from lifetable.plans import streams

    stream = {r["SAMPLE_ID"]: r for r in streams.tile_feature_stream(spark, sf001, str(tmp_path / "tiles")).collect()}
    batch = {r["SAMPLE_ID"]: r for r in cohort_data.overall_features(spark, sf001).collect()}
    assert set(stream) == set(batch)
    for k, r in batch.items():
        assert stream[k]["avg_TILs"] == pytest.approx(r["avg_TILs"], rel=1e-9, abs=1e-12) if r["avg_TILs"] is not None else stream[k]["avg_TILs"] is None


def test_positions_are_a_dense_numbering(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 3).alias("k"), F.rand(3).alias("v"), F.col("id"))
    got = S.positions(df, ["k"], [F.col("v"), F.col("id")]).toPandas()
    for k, g in got.groupby("k"):
        g = g.sort_values(["v", "id"])
        assert list(g["pos"]) == list(range(len(g)))


def test_exact_quantiles_interpolate_like_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(int(k), float(v)) for k in range(3) for v in rng.normal(size=50 + 7 * k)]
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r["k"]: r for r in exact_quantiles(df, ["k"], "v", {"q50": 0.5, "q60": 0.6}).collect()}
    for k in range(3):
        vals = np.array([v for kk, v in rows if kk == k])
        assert got[k]["q50"] == pytest.approx(np.quantile(vals, 0.5), abs=1e-12)
        assert got[k]["q60"] == pytest.approx(np.quantile(vals, 0.6), abs=1e-12)


def test_stratified_kfold_laws(spark, sf01):
    folds = cohort_data.stratified_kfold(spark, sf01).toPandas()
    from lifetable.operators.cohort import cv_cohort

    cohort = cv_cohort(Tables(spark, sf01).patients()).toPandas()
    merged = folds.merge(cohort, on="SAMPLE_ID")
    for k, g in merged.groupby("k"):
        assert g["SAMPLE_ID"].is_unique and len(g) == len(cohort)
        sizes = g.groupby("fold").size()
        assert sizes.max() - sizes.min() <= 1
        for _, s in g.groupby("event"):
            per = s.groupby("fold").size().reindex(range(k), fill_value=0)
            assert per.max() - per.min() <= 1
    again = cohort_data.stratified_kfold(spark, sf01).toPandas()
    assert folds.sort_values(["k", "SAMPLE_ID"]).reset_index(drop=True).equals(again.sort_values(["k", "SAMPLE_ID"]).reset_index(drop=True))


def test_permute_outcomes_keeps_pairs(spark, sf001):
    from lifetable.plans.permutation import permute_outcomes_query

    perm = permute_outcomes_query(spark, sf001, replicates=3, seed=1).toPandas()
    members = cohort_data.apply_splits(spark, sf001).toPandas()
    for (rep, fold, role), g in perm.groupby(["rep", "fold", "role"]):
        m = members[(members.fold == fold) & (members.role == role)]
        assert sorted(g["SAMPLE_ID"]) == sorted(m["SAMPLE_ID"])
        assert sorted(zip(g.time, g.event)) == sorted(zip(m.time, m.event))


def test_write_fold_manifest_round_trip(spark, sf001, tmp_path):
    folder = str(tmp_path / "export")
    layout = cohort_data.write_fold_manifest(spark, sf001, folder).toPandas()
    back = spark.read.option("header", True).csv(folder).toPandas()
    long = cohort_data.fold_manifest_load(spark, sf001).toPandas()
    pairs = set()
    for _, r in back.iterrows():
        for role in ("train", "val"):
            if isinstance(r[role], str):
                pairs.add((int(r["fold"]), role, r[role]))
    assert pairs == set(zip(long.fold, long.role, long.SAMPLE_ID))
    assert len(layout) == len(back)
    # An existing export is reused, not overwritten.
    before = sorted(p.name for p in (tmp_path / "export").rglob("*.csv"))
    cohort_data.write_fold_manifest(spark, sf001, folder)
    assert sorted(p.name for p in (tmp_path / "export").rglob("*.csv")) == before


def test_tile_audit_has_all_checks(spark, sf001, tmp_path):
    rows = cohort_data.tile_quality_audit(spark, sf001, str(tmp_path / "q")).collect()
    assert len(rows) == 10
    cols, expected = run_sql(sf001, "SELECT count(*) - count(DISTINCT tile_id) FROM tiles")
    assert dict((r["check"], r["tile_rows"]) for r in rows)["repeat"] == expected[0][0]


def test_max_before_handles_a_hot_key(spark):
    import random

    rnd = random.Random(2)
    rows = [("hot" if i % 3 else f"k{i % 11}", i if i % 7 else i - 1, rnd.randint(0, 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o long, v long").repartition(9)
    got = {(r["k"], r["o"], r["v"]): r["m"] for r in S.max_before(df, ["k"], "o", "v", "m").collect()}
    for k, o, v in rows:
        earlier = [vv for kk, oo, vv in rows if kk == k and oo < o]
        assert got[(k, o, v)] == (max(earlier) if earlier else None)
