import math
import random

import numpy as np
import pytest

from lifetable.llm import hard_negatives as s

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, every):
    usable = []
    for i, v, label in rows:
        if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            usable.append((i, label, [math.floor(256 * float(np.float32(x))) for x in v]))
    out = []
    for a, label, v in usable:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in usable if i != a)
        for minus, p, _ in [x for x in scored if x[2] == label][:5]:
            inside = [x for x in scored if x[2] != label and -30 * minus <= -100 * x[0] <= -90 * minus]
            out += [(a, p, k + 1, i, -minus, -m) for k, (m, i, _) in enumerate(inside[:10])]
    return sorted(out)


def table(rng, n, near):
    """Vectors around a few centres; ``near`` is how close to them."""
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    return [(i, [c + rng.gauss(0, near) for c in rng.choice(centres)], rng.randrange(4)) for i in range(n)]


@pytest.mark.parametrize("seed, near, block", [(1, 0.02, 1024), (2, 0.8, 7)])
def test_matches_brute_force(spark, monkeypatch, seed, near, block):
    monkeypatch.setattr(s, "BLOCK", block)
    monkeypatch.setattr(s, "BATCH", 50)
    rows = table(random.Random(seed), 400, near)
    rows += [(400 + i, rows[0][1], i % 3) for i in range(60)]  # copies tie in every score
    rows += [(500, None, 1), (520, [1.0, None], 1), (540, [float("nan")] * 12, 1), (560, [float("inf")] * 12, 2), (580, rows[1][1], None), (600, [], 1), (620, [0.5], 1)]
    docs = spark.createDataFrame(random.Random(seed).sample(rows, len(rows)), SCHEMA).repartition(6)
    assert sorted(tuple(r) for r in s.mine_embeddings(docs, 20).collect()) == brute(rows, 20)


def test_bounds_spare_most_scores(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 16)) * 1000
    vectors = np.floor(centres[rng.integers(8, size=3000)] + rng.normal(size=(3000, 16)))
    anchors, scored = s.Anchors(np.arange(200), np.zeros(200), vectors[:200]), []
    exact = anchors.exact
    monkeypatch.setattr(anchors, "exact", lambda rows, a: scored.append(len(rows)) or exact(rows, a), raising=False)
    ids = np.arange(3000)
    found = s.scan(anchors, 5, True, ((ids[k : k + 500], np.zeros(500), vectors[k : k + 500]) for k in range(0, 3000, 500)))
    for a in range(200):
        scores = (vectors @ vectors[a]).astype(np.int64)
        expected = [i for i in np.lexsort((ids, -scores)) if i != a][:5]
        assert found[a][0].ids.tolist() == expected
    assert sum(scored) < 0.4 * 200 * 3000


def test_large_components_and_repeated_ids(spark):
    rows = [(0, [1e30, 3.0], 1), (1, [2e5, 2e5], 1), (1, [2e5, 2e5], 1), (2, [1e5, 1.0], 2), (2, [9e4, 1.0], 3)]
    got = s.mine_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all(r.anchor_id == 0 and r.negative_id == 2 and r.positive_score > 2**50 for r in got)


def test_empty_tables_and_no_partner(spark):
    assert s.mine_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert s.mine_embeddings(spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 2)], SCHEMA)).count() == 0
