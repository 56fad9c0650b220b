import hashlib
import random
import re

from lifetable.llm import decontamination as d

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items):
    out = {}
    for i, text in docs:
        w = lowered(text)
        hit, found = set(), set()
        for item, passage in items:
            q = lowered(passage)
            n = min(13, len(q))
            grams = {tuple(q[k : k + n]) for k in range(len(q) - n + 1)} if n else set()
            for k in range(len(w) - n + 1) if n else ():
                if tuple(w[k : k + n]) in grams:
                    hit |= set(range(k, k + n))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[i] = (len(w), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(w))
    return out


def sample():
    rng = random.Random(5)
    vocabulary = ["a", "Bé", "c1", "dog", "É", "fox", "gr_ün"]
    passage = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, passage(n)) for k, n in enumerate([1, 3, 12, 13, 14, 40])] + [(7, None), (8, "..."), (10, "fox, dog")]
    docs = [(k, f"{passage(rng.randrange(60))}\n{(items[k % 6][1]).upper() if k % 3 else ''}! {passage(rng.randrange(400))}") for k in range(40)]
    return docs + [(90, None), (91, ""), (92, items[5][1]), (92, items[5][1]), (93, "x " * 50_000 + items[4][1])], items


def test_matches_brute_force_with_one_and_many_parts(spark):
    docs, items = sample()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = {tuple(r) for r in d.contamination_report(table, benchmark).collect()}
    assert got == {(i, *row) for i, row in brute(docs, items).items()}
    parts = d.mark_contamination(table, benchmark, max_broadcast_bytes=400).select("doc_id", "contamination.n_hit", "contamination.items").collect()
    whole = d.mark_contamination(table, benchmark).select("doc_id", "contamination.n_hit", "contamination.items").collect()
    assert sorted(parts) == sorted(whole)


def test_removal_keeps_other_rows_and_columns(spark):
    long_item = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, long_item, "x"), (2, "clean words only", "y"), (3, None, None)], "doc_id bigint, text string, contamination string")
    benchmark = spark.createDataFrame([("q", long_item)], "item_id string, text string")
    kept = d.remove_contaminated(docs, benchmark)
    assert sorted(map(tuple, kept.collect())) == [(2, "clean words only", "y"), (3, None, None)]
    assert kept.columns == ["doc_id", "text", "contamination"]
    assert d.contamination_report(docs.limit(0), benchmark).count() == 0
    assert d.contamination_report(docs, benchmark.limit(0)).filter("contaminated").count() == 0


def test_a_set_takes_a_few_bytes_per_byte_of_text():
    rng = random.Random(6)
    items = [(str(k), " ".join(f"w{rng.randrange(10**6)}" for _ in range(2000))) for k in range(50)]
    grams = d.WindowSet(items, 13)
    size = len(grams.text) + sum(column.nbytes for columns in grams.windows.values() for column in columns)
    assert size < 8 * sum(len(text) for _, text in items)
