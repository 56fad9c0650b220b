import hashlib
import random
from collections import defaultdict

import pytest

from lifetable.llm import line_dedup as s

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(BLANKS).translate(LOWER)


def brute(rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)], key=lambda d: -1 if d is None else d)]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, partitions=5):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256) for r in s.line_report(docs).collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    stock = [f"{'A shared line, É and 🙂 included, number' if k % 2 else 'a Shared line of plain letters, number'} {k:05d}" for k in range(8)]
    stock += ["x" * 39, "y" * 40, "", " " + "z" * 40]

    def line():
        text = rng.choice(stock) if rng.random() < 0.6 else f"a line of its own that no other document has {rng.random()}"
        return rng.choice(["", " ", "\t\r", "\x0b"]) + rng.choice([text, text.upper() if text.isascii() else text]) + rng.choice(["", "  \r", "\x0c"])

    rows = [(i, "\n".join(line() for _ in range(rng.choice([0, 1, 3, 12])))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "\n\n"), (None, "\n".join(stock)), (7, "\n".join(stock)), (59, rows[59][1]), (63, "\n".join(stock * 300))]
    assert found(spark, rows) == brute(rows)


def test_a_line_of_every_document_spans_partitions_and_stays_once(spark):
    common = "the same long line stands in every single document"
    rows = [(i, f"{common}\nown {i}\n{common}") for i in range(3000)]
    got = found(spark, rows, 12)
    assert got == brute(rows)
    assert [r[0] for r in got if r[2] == 0] == [2999]


def test_bitmaps_hold_runs_and_rebuild_the_text(spark):
    long = "a line that is long enough to be compared with others"
    docs = spark.createDataFrame([(i, f"{long}\nb\nc\n{long}\n{long}\nd") for i in range(6)], "doc_id long, text string")
    kept = {r.doc_id: [tuple(x) for x in r.keep] for r in s.keep_bitmaps(docs).collect()}
    assert kept[0] == [(1, 2), (5, 1)] and kept[5] == [(0, 6)]
    assert {r.text for r in s.drop_shared_lines(docs).filter("doc_id < 5").collect()} == {"b\nc\nd"}
    assert s.keep_bitmaps(docs, min_documents=7).filter("n_dropped > 0").count() == 0


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "text", "x", 3)], "doc_id long, text string, line string, part int")
    assert s.line_report(docs.limit(0)).count() == 0
    assert s.line_report(docs).first().n_lines == 1
