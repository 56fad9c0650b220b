"""Per-fold scaling against a NumPy brute force on a small frame with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lifetable.operators.scaling import minmax_scale_wide, standard_scale_wide, standard_scaled_array

# fold, role, id, a, b, c. b is constant among fold 1's training rows (sd 0, empty range);
# c is missing for some rows; fold 2 has no training rows at all; one validation value lies
# outside the training range.
ROWS = [
    (1, "train", "s1", 1.0, 5.0, None),
    (1, "train", "s2", 2.0, 5.0, 3.0),
    (1, "train", "s3", 4.0, 5.0, 7.0),
    (1, "val", "s4", 10.0, 6.0, None),
    (1, "val", "s5", None, 5.0, 4.0),
    (2, "val", "s6", 3.0, 1.0, 2.0),
    (3, "train", "s7", 0.5, 2.0, 1.0),
    (3, "train", "s8", 0.5, 4.0, None),
    (3, "val", "s9", 1.5, 3.0, 9.0),
]
FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(ROWS, "fold int, role string, SAMPLE_ID string, a double, b double, c double")


def _train_values(fold, j):
    return np.array([r[3 + j] for r in ROWS if r[0] == fold and r[1] == "train" and r[3 + j] is not None], dtype=float)


def _expected_standard(row, j):
    x = row[3 + j]
    vals = _train_values(row[0], j)
    if x is None or len(vals) == 0:
        return None
    sd = vals.std(ddof=0)
    return (x - vals.mean()) / (sd if sd > 0 else 1.0)


def _expected_minmax(row, j):
    x = row[3 + j]
    vals = _train_values(row[0], j)
    if x is None or len(vals) == 0 or vals.max() == vals.min():
        return None
    return (x - vals.min()) / (vals.max() - vals.min())


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def _by_id(df):
    return {r["SAMPLE_ID"]: r for r in df.collect()}


def test_standard_scale_matches_brute_force(frame):
    got = _by_id(standard_scale_wide(frame, FEATURES))
    for row in ROWS:
        for j, f in enumerate(FEATURES):
            assert _close(got[row[2]][f], _expected_standard(row, j)), (row, f)


def test_minmax_scale_matches_brute_force(frame):
    got = _by_id(minmax_scale_wide(frame, FEATURES))
    for row in ROWS:
        for j, f in enumerate(FEATURES):
            assert _close(got[row[2]][f], _expected_minmax(row, j)), (row, f)


def test_scaled_array_fills_missing_in_feature_order(frame):
    got = _by_id(standard_scaled_array(frame, FEATURES, fill=0.0))
    for row in ROWS:
        expected = [_expected_standard(row, j) for j in range(len(FEATURES))]
        expected = [0.0 if v is None else v for v in expected]
        x = got[row[2]]["x"]
        assert len(x) == len(FEATURES)
        assert all(_close(a, b) for a, b in zip(x, expected)), row
        assert set(got[row[2]].asDict()) == {"fold", "role", "SAMPLE_ID", "x"}
