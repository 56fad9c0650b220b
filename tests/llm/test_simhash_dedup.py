import random

import numpy as np
import pytest
import xxhash

from lifetable.llm import simhash_dedup as s
from lifetable.llm.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + size]).encode(), 42) for k in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_shingle_of_a_long_text_counts():
    text = " ".join(f"w{k}" for k in range(65_698))  # one bit is set in just over half of the shingles
    assert s.fingerprint(text.encode()) == slow_fingerprint(text)


def components(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["Alpha", "bêta", "c d", "delta", "x"]
    base = [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in (1, 2, 3, 8, 60, 400)]
    texts = base + [b.replace(" ", "\n\t").upper() for b in base] + [None, "", " \r\n", "word " * 30_000]
    texts += [base[5] + " " + rng.choice(vocabulary) for _ in range(10)]
    rows = [(10 + k, t) for k, t in enumerate(texts)] + [(10, base[0]), (None, base[1])]
    got = s.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    assert sorted((r.doc_id or 0, r.fingerprint) for r in got) == sorted((i or 0, f"{p:016x}") for i, p in prints)
    known = [(i, p) for i, p in prints if i]
    root = components([i for i, _ in known], [(i, j) for i, p in known for j, q in known if (p ^ q).bit_count() <= 2])
    assert {(r.doc_id, r.component_id) for r in got if r.doc_id} == set(root.items())


@pytest.mark.parametrize("max_group", [3, 2048])
def test_links_lose_no_close_pair(spark, max_group):
    rng = random.Random(max_group)
    prints = {rng.getrandbits(64) for _ in range(40)}
    prints |= {p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in list(prints) for _ in range(6)}
    prints = [(p - (1 << 64) if p >> 63 else p, k) for k, p in enumerate(sorted(prints))]
    links = [tuple(r) for r in s.near_links(spark.createDataFrame(prints, "print long, first_doc long").checkpoint(), max_group=max_group).collect()]
    close = [(i, j) for p, i in prints for q, j in prints if ((p ^ q) & (1 << 64) - 1).bit_count() <= 2]
    assert set(links) <= set(close)
    assert components(range(len(prints)), links) == components(range(len(prints)), close)


def test_thresholds_meet_the_pigeonhole_sum():
    bits = np.random.default_rng(1).integers(0, 2, (5000, 64))
    for rows in (10, 5000, 10**9):
        plan = s.allocate(rows, (bits.T @ bits) * rows / 5000, 2)
        assert sum(t + 1 for _, t in plan) == 3
        assert len({b for group, _ in plan for b in group}) == sum(len(group) for group, _ in plan)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 160)}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    docs = spark.createDataFrame([(5, text, 1), (2, text, 2), (9, "other words here", 3), (None, text, 4)], "doc_id long, text string, component_id int")
    kept = s.keep_one_of_each_group(docs)
    assert sorted(r.component_id for r in kept.collect()) == [2, 3, 4]
    assert kept.columns == docs.columns
    assert s.near_duplicate_groups(docs.limit(0)).count() == 0
