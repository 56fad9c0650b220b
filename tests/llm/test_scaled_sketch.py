import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from lifetable.llm import scaled_sketch as s


def brute(text):
    data = text.encode()
    size = min(s.SHINGLE_BYTES, len(data))
    return {data[k : k + size] for k in range(len(data) - size + 1)} if data else set()


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_edits_use_the_next_document(spark, partitions):
    rng = random.Random(partitions)
    texts = ["".join(rng.choice("abé 🙂") for _ in range(rng.choice([0, 1, 7, 400]))) for _ in range(50)] + [None, "x" * 200_000]
    rows = [(3 * k + 2**60, t) for k, t in enumerate(texts)] + [(None, "first"), (5, "b"), (5, "a"), (5, "a")]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string").repartition(partitions)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    expected = []
    for (i, t), (_, n) in zip(ordered, ordered[1:] + ordered[:1]):
        t, n = t or "", n or ""
        edited = t[: len(t) - len(t) // 2] + n[: len(t) // 2]
        expected.append((i or 0, len(t), hashlib.sha256(edited.encode()).hexdigest()))
    got = s.fingerprint_edits(docs).collect()
    assert sorted((r.doc_id or 0, r.n_chars, r.edited_sha256) for r in got) == sorted(expected)
    assert all(0 <= x <= 1 for r in got for x in (r.near_edited, r.near_next))
    assert len({r.fingerprint for r in got if r.doc_id == 5}) == 2


def test_sketch_keeps_every_hash_below_the_fraction():
    rng = random.Random(2)
    long = "".join(rng.choice("abcdefgh ") for _ in range(200_000))
    part = long[50_000:58_000]
    whole, inner, other, tiny, none = s.sketches(pa.array([long, part, long[::-1], "ab", None], pa.string()))
    assert abs(len(whole) * s.FRACTION / len(brute(long)) - 1) < 0.05
    assert s.containment(whole, inner) == 1 and s.containment(whole, other) < 0.01
    assert len(tiny) == 1 and s.containment(tiny, tiny) == 1 and s.containment(tiny, none) == 0 and s.containment(none, none) == 1
    assert all(np.array_equal(s.decode(s.encode(x)), x) for x in (whole, tiny, none))
    half, rest = s.sketches(pa.array([long[:100_019], long[100_000:]]))
    assert np.array_equal(s.merge(half, rest), whole)


def test_short_texts_are_found_in_longer_ones():
    rng = random.Random(4)
    long = "".join(rng.choice("abcdefgh ") for _ in range(120_000))
    whole, *parts = s.sketches(pa.array([long, *(long[k : k + 120] for k in range(0, 120_000, 120))], pa.string()))
    assert sum(s.containment(whole, part) < 1 for part in parts) < 10


def test_one_document_follows_itself_and_empty_tables_give_none(spark):
    docs = spark.createDataFrame([(1, "some text of one document")], "doc_id long, text string")
    row = s.fingerprint_edits(docs).first()
    assert row.near_next == 1 and row.fingerprint == s.fingerprint_documents(docs).first().fingerprint
    assert s.fingerprint_edits(docs.limit(0)).count() == 0
