"""Shuffled labels: counts drawn per time and event against full enumeration and the keyed log-rank test."""

from itertools import permutations

import numpy as np
import pytest

from lifetable.operators.logrank import logrank_of_counts, logrank_test
from lifetable.plans.permutation import deal_labels, shuffled_logrank

GROUPS = ["G1", "G2", "G3"]
COHORT = [(1.0, 1, "G1"), (2.0, 1, "G1"), (2.0, 0, "G2"), (3.0, 1, "G2"), (4.0, 1, "G3"), (4.0, 1, "G3"), (6.0, 0, "G2")]


def statistic(rows):
    times = sorted({t for t, _, _ in rows})
    leaving, events = np.zeros((len(times), 3), int), np.zeros((len(times), 3), int)
    for t, e, g in rows:
        leaving[times.index(t), GROUPS.index(g)] += 1
        events[times.index(t), GROUPS.index(g)] += e
    return logrank_of_counts(events, leaving)


def test_statistic_of_counts_equals_the_keyed_test(spark):
    df = spark.createDataFrame([(0, *r) for r in COHORT], "k int, time double, event int, grp string")
    assert statistic(COHORT) == pytest.approx(logrank_test(df, ["k"], "grp", GROUPS).first()["statistic"], rel=1e-12)
    assert statistic([(1.0, 1, "G1"), (2.0, 1, "G1")]) is None  # one group
    assert statistic([(1.0, 0, "G1"), (2.0, 0, "G2")]) is None  # no event


def test_share_above_a_statistic_meets_full_enumeration(spark):
    labels = [g for *_, g in COHORT]
    every = np.array([statistic([(t, e, g) for (t, e, _), g in zip(COHORT, p)]) for p in permutations(labels)])
    observed = statistic(COHORT)
    df = spark.createDataFrame(COHORT, "time double, event int, grp string")
    drawn = np.array([r["statistic"] for r in shuffled_logrank(df, GROUPS, 4000, seed=5).collect()])
    assert len(drawn) == 4000
    for limit in (observed - 1e-9, observed + 1e-9, np.median(every) + 1e-9):
        assert np.mean(drawn > limit) == pytest.approx(np.mean(every > limit), abs=0.03)


def test_deals_keep_cell_and_group_sizes():
    cells, sizes = np.array([3, 0, 5, 2]), np.array([4, 0, 6])
    dealt = deal_labels(np.random.default_rng(1), cells, sizes)
    assert dealt.sum(axis=1).tolist() == cells.tolist()
    assert dealt.sum(axis=0).tolist() == sizes.tolist()


def test_one_seed_gives_one_result_under_any_partitioning(spark):
    df = spark.createDataFrame(COHORT, "time double, event int, grp string")
    one = shuffled_logrank(df.coalesce(1), GROUPS, 30, seed=3, batch=30).orderBy("rep").collect()
    assert one == shuffled_logrank(df.repartition(5), GROUPS, 30, seed=3, batch=7).orderBy("rep").collect()


def test_an_empty_cohort_has_no_statistic(spark):
    df = spark.createDataFrame([], "time double, event int, grp string")
    assert [r["statistic"] for r in shuffled_logrank(df, GROUPS, 3, seed=1).collect()] == [None] * 3
