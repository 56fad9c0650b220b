import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from lifetable.llm import suffix_dedup as s


def brute(rows, size):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + size] for _, t in texts for k in range(len(t) - size + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, dtype=bool)
        for k in range(len(t) - size + 1):
            if seen[t[k : k + size]] > 1:
                gone[k : k + size] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i or 0, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def sample():
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice("abcdé fgh\n") for _ in range(n))
    passages = [prose(n) for n in (150, 199, 200, 201, 260, 900)]
    texts = [prose(rng.randrange(300)) + rng.choice(passages) + prose(rng.randrange(300)) for _ in range(60)]
    edited = texts[0][:100] + "X" + texts[0][101:]
    return texts + [texts[1], edited, None, "", "ab" * 400, "z" * 199, "z" * 199, "y" * 201, passages[5][:450] + passages[5][:450], prose(40_000) + passages[4]]


@pytest.mark.parametrize("max_group", [2, 50_000])
def test_matches_brute_force(spark, max_group, monkeypatch):
    rows = [(k, t) for k, t in enumerate(sample())] + [(None, "q" * 210), (3, "repeated row " * 30), (3, "repeated row " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    monkeypatch.setattr(s, "remove_repeats", lambda d, size, run=s.remove_repeats: run(d, size, max_group))
    got = sorted((r.doc_id or 0, *r[1:]) for r in s.repeat_report(docs).collect())
    assert got == brute(rows, s.SIZE)


def test_empty_table_and_short_texts(spark):
    docs = spark.createDataFrame([(1, "short"), (2, "short")], "doc_id long, text string")
    assert {r.n_removed for r in s.repeat_report(docs).collect()} == {0}
    assert s.repeat_report(docs.limit(0)).count() == 0


def test_tries_find_exactly_the_equal_runs():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 2, 3000).astype(np.uint8)
    starts, group = np.arange(2900), rng.integers(0, 2, 2900)
    for size in (17, 20, 24):
        seen = Counter((g, data[k : k + size].tobytes()) for k, g in zip(starts, group))
        expected = [seen[g, data[k : k + size].tobytes()] > 1 for k, g in zip(starts, group)]
        assert s.repeated_runs(data, starts, group, size).tolist() == expected
