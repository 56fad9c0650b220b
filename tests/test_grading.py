import pytest
from pyspark.sql import functions as F

from lifetable.operators import concordance, curves, logrank
from lifetable.plans import grading, reference_sql
from tests.fixtures import LEUKAEMIA_SCHEMA, leukaemia_rows
from tests.oracle import assert_same

QUERIES = {
    "kaplan_meier": grading.kaplan_meier_by_grade,
    "survival_at_horizon_by_grade": grading.survival_at_horizon_by_grade,
    "at_risk_table": grading.at_risk_by_grade,
    "grade_concordance": grading.grade_concordance,
    "recode_grade": grading.recode_grade_query,
    "who_grade": grading.who_grade_query,
    "event_counts": grading.event_counts,
    "censor_at_horizon": grading.censor_at_horizon_query,
    "median_survival_by_grade": grading.median_survival_by_grade,
    "logrank_test": grading.logrank_one_vs_rest,
    "pairwise_logrank": grading.pairwise_logrank,
    "multivariate_logrank": grading.multivariate_logrank,
    "who_vs_reported_grade": grading.who_vs_reported_grade,
    "cohort_quality_audit": grading.cohort_quality_audit,
    "grade_concordance_by_endpoint": grading.grade_concordance_by_endpoint,
    "km_by_endpoint_grade": grading.km_by_endpoint_grade,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, sf01, name):
    assert_same(QUERIES[name](spark, sf01), sf01, reference_sql.ALL[name])


@pytest.fixture(scope="module")
def leuk(spark):
    return spark.createDataFrame(leukaemia_rows(), LEUKAEMIA_SCHEMA).withColumn("g", F.col("grp").cast("string"))


def test_textbook_kaplan_meier(leuk):
    rows = {r["time"]: r for r in curves.kaplan_meier(leuk.filter("grp = 0"), ["g"], band=True).collect()}
    assert rows[6.0]["n_risk"] == 21 and rows[6.0]["n_event"] == 3
    assert rows[6.0]["survival"] == pytest.approx(0.857143, abs=1e-6)
    assert rows[6.0]["ci_lower"] == pytest.approx(0.619718, abs=1e-6)
    assert rows[23.0]["survival"] == pytest.approx(0.448179, abs=1e-6)
    assert rows[23.0]["ci_upper"] == pytest.approx(0.680143, abs=1e-6)
    assert rows[0.0]["survival"] == 1.0
    last = curves.kaplan_meier(leuk.filter("grp = 1"), ["g"]).filter("time = 23").first()
    assert last["survival"] == 0.0


def test_textbook_at_risk(leuk):
    rows = {r["tick"]: (r["at_risk"], r["censored"], r["events"]) for r in curves.at_risk_table(leuk.filter("grp = 0"), ["g"], [0, 10, 20, 30]).collect()}
    assert rows == {0.0: (21, 0, 0), 10.0: (13, 3, 5), 20.0: (7, 7, 7), 30.0: (4, 8, 9)}


def test_textbook_logrank(leuk):
    r = logrank.logrank_test(leuk.withColumn("k", F.lit(1)), ["k"], "g", ["0", "1"]).first()
    assert r["O0"] - r["E0"] == pytest.approx(-10.250501, abs=1e-6)
    assert r["V0_0"] == pytest.approx(6.256961, abs=1e-6)
    assert r["statistic"] == pytest.approx(16.792941, abs=1e-6)
    assert r["p_value"] == pytest.approx(4.168809e-05, rel=1e-6)


def test_three_groups_reduce_to_two(leuk):
    """With one declared group empty, the omnibus test equals the two-sample test."""
    two = logrank.logrank_test(leuk.withColumn("k", F.lit(1)), ["k"], "g", ["0", "1"]).first()
    three = logrank.logrank_test(leuk.withColumn("k", F.lit(1)), ["k"], "g", ["0", "x", "1"]).first()
    assert three["groups"] == 2 and three["df"] == 1
    assert three["statistic"] == pytest.approx(two["statistic"], rel=1e-9)


def test_textbook_concordance(leuk):
    r = concordance.concordance_index(leuk, [], "grp").first()
    assert (r["comparable"], r["concordant"], r["tied_risk"]) == (713, 335, 314)
    assert r["c_index"] == pytest.approx(0.690042, abs=1e-6)
    rev = concordance.concordance_index(leuk.withColumn("r", -F.col("grp").cast("double")), [], "r").first()
    assert rev["c_index"] == pytest.approx(1 - r["c_index"], abs=1e-12)


def test_concordance_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [(float(rnd.randint(0, 12)), rnd.randint(0, 1), rnd.choice([-1.5, 0.0, 0.25, 2.0, rnd.random()]), i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "time double, event int, risk double, k int")
    got = {r["k"]: r for r in concordance.concordance_index(df, ["k"], "risk").collect()}
    for k in range(3):
        sub = [r for r in rows if r[3] == k]
        comp = conc = tie = 0
        for ti, ei, ri, _ in sub:
            if ei != 1:
                continue
            for tj, ej, rj, _ in sub:
                if ti < tj or (ti == tj and ej == 0):
                    comp += 1
                    conc += ri > rj
                    tie += ri == rj
        assert (got[k]["comparable"], got[k]["concordant"], got[k]["tied_risk"]) == (comp, conc, tie)


def test_grade_reports_run(spark, sf001):
    rows = grading.grade_survival_report(spark, sf001).collect()
    assert sorted(r["grade"] for r in rows) == ["G1", "G2", "G3"]
    assert len({r["logrank_statistic"] for r in rows}) == 1
    assert grading.cohort_quality_audit(spark, sf001).count() == 11
