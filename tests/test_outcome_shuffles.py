"""Refits on shuffled outcomes against plain refits of the same shuffles."""

import numpy as np
import pytest

from lifetable.operators import outcome_shuffles as s
from lifetable.operators.cox import fit_cox
from lifetable.operators.logrank import logrank_of_counts
from tests.test_modeling import _synthetic_design


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_ranks_are_permuted_evenly(n):
    keys = s.replicate_keys(1, 0, 3000 if n < 20 else 50, 0, "train")
    moved = s.shuffled_ranks(np.arange(n), n, keys)
    assert (np.sort(moved, axis=0) == np.arange(n)[:, None]).all()
    if 1 < n < 20:
        counts = np.stack([np.bincount(row, minlength=n) for row in moved])
        expected = len(keys) / n
        assert (np.abs(counts - expected) < 5 * np.sqrt(expected)).all()
        pairs = np.bincount(moved[0] * n + moved[1], minlength=n * n)
        expected = len(keys) / (n * (n - 1))
        assert (np.abs(pairs[pairs > 0] - expected) < 5 * np.sqrt(expected) + 1).all()


@pytest.mark.parametrize("slots, tolerance", [(64, 1e-3), (2, 2e-2)])
def test_replicates_equal_plain_refits(spark, monkeypatch, slots, tolerance):
    monkeypatch.setattr(s, "SLOTS", slots)
    monkeypatch.setattr(s, "GAIN", 1e-9)
    design, *_ = _synthetic_design(spark, n=300)
    fits = s.ShuffledFits(design.repartition(5), [0, 1], seed=7)
    beta, fitted = fits.fit(0, 6)
    cutoffs, table = fits._medians(beta), fits.statistics(6)
    assert all(f.all() for f in fitted.values()) and table["valid"].all()
    rows, pooled = design.toPandas().sort_values("SAMPLE_ID"), {r: [] for r in range(6)}
    for fold in (0, 1):
        train, val = (rows[(rows.fold == fold) & (rows.role == role)] for role in ("train", "val"))
        x = np.vstack(train.x)
        for r in range(6):
            place, event = fits.outcomes[fold, "train"].dealt(np.arange(len(train)), s.replicate_keys(7, r, r + 1, fold, "train"))
            time, event = fits.times[place[:, 0]], event[:, 0]
            assert sorted(zip(time, event)) == sorted(zip(train.time, train.event))
            assert np.allclose(beta[fold][r], fit_cox(time, event, x).coef, atol=tolerance)
            scores = x @ beta[fold][r]
            assert abs((scores < cutoffs[fold][r]).mean() - 0.5) <= 1 / len(x)
            place, event = fits.outcomes[fold, "val"].dealt(np.arange(len(val)), s.replicate_keys(7, r, r + 1, fold, "val"))
            pooled[r] += zip(place[:, 0], event[:, 0], np.vstack(val.x) @ beta[fold][r] >= cutoffs[fold][r])
    for r, subjects in pooled.items():
        leaving, dead = np.zeros((len(fits.times), 2)), np.zeros((len(fits.times), 2))
        for place, event, high in subjects:
            leaving[place, int(not high)] += 1
            dead[place, int(not high)] += event
        assert table["statistic"][r] == pytest.approx(logrank_of_counts(dead, leaving))


def test_batches_of_replicates_change_nothing(spark, monkeypatch):
    design, *_ = _synthetic_design(spark, n=120)
    whole = s.ShuffledFits(design, [0, 1], seed=2).statistics(5)
    monkeypatch.setattr(s, "CELLS", 2 * design.select("time").distinct().count())
    assert whole["statistic"].tolist() == pytest.approx(s.ShuffledFits(design, [0, 1], seed=2).statistics(5)["statistic"].tolist())


def test_sums_are_read_in_slices_of_as_many_tasks_at_any_partitioning(spark, monkeypatch):
    design, *_ = _synthetic_design(spark, n=120)
    whole, partitions = s.ShuffledFits(design, [0, 1], seed=2), spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(s, "SLICE", 100)
    spark.conf.set("spark.sql.shuffle.partitions", "30")
    try:
        sliced = s.ShuffledFits(design, [0, 1], seed=2)
        assert sliced.rows.rdd.getNumPartitions() == whole.rows.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    found = sliced.statistics(5)["statistic"].tolist()
    monkeypatch.undo()
    assert found == pytest.approx(whole.statistics(5)["statistic"].tolist())
