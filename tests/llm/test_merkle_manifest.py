import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lifetable.llm import merkle_manifest as s

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def checked(docs):
    """The check of ``docs`` against a copy in which some have another length, corrupted for this test."""
    longer = s.leaf_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    return s.check_manifest(docs, F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, longer))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The root, and the siblings before and after each leaf, level by level."""
    nodes, paths = list(leaves), [[] for _ in leaves]
    owner = list(range(len(leaves)))
    while len(nodes) > 1:
        for k, at in enumerate(owner):
            run = range(at - at % 2, min(at - at % 2 + 2, len(nodes)))
            paths[k].append(("".join(nodes[j] for j in run if j < at), "".join(nodes[j] for j in run if j > at)))
        nodes = [sha("".join(nodes[j : j + 2])) for j in range(0, len(nodes), 2)]
        owner = [at // 2 for at in owner]
    return nodes[0], paths


def brute(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(r) for r in sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for g in order}
    root, above = tree([trees[g][0] for g in order])
    out = []
    for g, path in zip(order, above):
        for row, own in zip(sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))), trees[g][1]):
            proof, folded = own + path, leaf(row)
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None:
                folded = leaf((*row[:3], row[3] + 1, row[4]))
            for before, after in proof:
                folded = sha(before + folded + after)
            out.append((row[0], leaf(row), trees[g][0], root, sha("".join(a + b for a, b in proof)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("digits, sizes", [(5, [1, 2, 3, 32, 33]), (2, [0, 4, 5, 16, 17, 70])])
def test_matches_a_plain_tree(spark, monkeypatch, digits, sizes):
    monkeypatch.setattr(s, "DIGITS", digits)
    monkeypatch.setattr(s._leaves, "__defaults__", (digits,))
    rng, rows = random.Random(digits), []
    for g, size in zip([None, "en", "é", "EN", "", "🙂"], sizes):
        for _ in range(size):
            rows.append((rng.randrange(10**12), rng.choice([None, "", "web"]), g, rng.choice([None, 5, 2**40]), rng.choice([None, "", "text é🙂", "x" * 5000])))
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA).repartition(5)
    got = sorted((tuple(r) for r in checked(docs).collect()), key=str)
    assert got == brute(rows)
    assert any(r[6] for r in got)


def test_null_ids_copies_and_other_columns(spark):
    rows = [(None, "a", "en", 1, "t"), (None, "b", "en", 1, "t"), (3, "a", "en", 1, "t"), (3, "a", "en", 1, "t"), (3, "a", "en", 2, "t")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", rank int, tree string")
    got = sorted((tuple(r) for r in checked(docs).collect()), key=str)
    assert got == brute(rows)


def test_empty_table(spark):
    assert checked(spark.createDataFrame([], SCHEMA)).count() == 0


def test_proofs_verify_single_documents(spark):
    docs = spark.createDataFrame([(i, "web", "en", i, f"text {i}") for i in range(11)], SCHEMA)
    rows = s.document_manifest(docs).withColumn("again", s.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert len(rows) == 11 and all(r.again == r.root for r in rows) and len({r.root for r in rows}) == 1
