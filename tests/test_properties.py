"""Properties that hold for any input: monotone curves, partition invariance, symmetry of C."""

import random

import pytest
from pyspark.sql import functions as F

from lifetable.operators import concordance, curves, logrank


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    # Made-up survival rows with heavy ties and a few events at time 0.
    return [(rnd.choice(["a", "b", "c"]), float(rnd.randint(0, 30)), rnd.randint(0, 1), rnd.random()) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_survival_never_rises_and_partitioning_does_not_matter(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, "g string, time double, event int, r double")
    one = curves.kaplan_meier(df.coalesce(1), ["g"], band=True).orderBy("g", "time").collect()
    many = curves.kaplan_meier(df.repartition(11), ["g"], band=True).orderBy("g", "time").collect()
    assert len(one) == len(many)
    for x, y in zip(one, many):
        assert x[:5] == y[:5]
        assert list(x[5:]) == pytest.approx(list(y[5:]), rel=1e-12, abs=1e-15)
    for g in "abc":
        s = [r["survival"] for r in one if r["g"] == g]
        assert all(b <= a + 1e-15 for a, b in zip(s, s[1:]))
        for r in one:
            assert r["ci_lower"] <= r["survival"] + 1e-12 <= r["ci_upper"] + 2e-12


def test_concordance_symmetry_and_invariance(spark):
    rows = _random_rows(3)
    df = spark.createDataFrame(rows, "g string, time double, event int, r double")
    a = {x["g"]: x for x in concordance.concordance_index(df.repartition(7), ["g"], "r").collect()}
    b = {x["g"]: x for x in concordance.concordance_index(df.withColumn("r", -F.col("r")).coalesce(1), ["g"], "r").collect()}
    for g in a:
        assert a[g]["c_index"] + b[g]["c_index"] == pytest.approx(1.0, abs=1e-12)
        assert a[g]["comparable"] == b[g]["comparable"]


def test_two_events_at_one_time_give_no_comparable_pair(spark):
    df = spark.createDataFrame([(5.0, 1, 1.0), (5.0, 1, 2.0)], "time double, event int, r double")
    r = concordance.concordance_index(df, [], "r").first()
    assert r["comparable"] == 0 and r["c_index"] is None


def test_logrank_invariant_to_partitioning(spark):
    rows = _random_rows(4)
    df = spark.createDataFrame(rows, "g string, time double, event int, r double").withColumn("k", F.lit(1))
    one = logrank.logrank_test(df.coalesce(1), ["k"], "g", ["a", "b", "c"]).first()
    many = logrank.logrank_test(df.repartition(9), ["k"], "g", ["a", "b", "c"]).first()
    assert one["statistic"] == pytest.approx(many["statistic"], rel=1e-12)
    assert one["df"] == 2


def test_median_is_the_middle_event_of_every_even_cohort(spark):
    rows = [(n, float(t), 1) for n in range(2, 201, 2) for t in range(1, n + 1)]
    got = curves.median_survival(spark.createDataFrame(rows, "n_subjects int, time double, event int"), ["n_subjects"]).collect()
    assert {r["n_subjects"]: r["median_months"] for r in got} == {n: n / 2 for n in range(2, 201, 2)}
