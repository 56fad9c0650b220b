import re

from lifetable.llm import license_scan as s

NOTICE = s.NOTICES[1][1]
TEXTS = [
    None, "", "a", "Released under the MIT\n\tLICENSE. mit license", "the GNU General-Public_License and Apache License; GENERAL PUBLIC public license",
    "É x " * 10 + NOTICE, "Licensed under CC BY-NC 4.0.", "licensed under cc by the way", NOTICE.replace("free of charge", "free of any charge"),
    "mit " * 40_000 + "license", "mit licenses éapache license", " ".join(NOTICE.split()[:12]),
]


def brute(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(k, label) for name, label in s.NAMES.items() for k in range(len(words)) if words[k : k + len(name.split())] == name.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_names_match_brute_force_and_notices_are_found(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)] + [(5, "other text"), (5, TEXTS[5]), (None, "MIT License")], "doc_id long, text string")
    got = s.license_report(docs).collect()
    assert len(got) == len(TEXTS) + 3
    rows = {r.doc_id: r for r in got if r.doc_id not in (None, 5)}
    for k, r in rows.items():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(TEXTS[k]), k
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert [rows[k].labels for k in (3, 4, 6, 7, 8, 11)] == ["mit", "apache,gpl", "cc-by-nc", "", "mit", ""]
    assert sorted((r.labels, r.score) for r in got if r.doc_id == 5) == [("", 0.0), ("mit", 1.0), ("mit", 1.0)]
    assert s.license_report(docs.limit(0)).count() == 0


def test_spans_cover_the_notice(spark):
    docs = spark.createDataFrame([(1, "a b c " + NOTICE + " d e")], "doc_id long, text string")
    row = s.notice_spans(docs, ["doc_id"]).first()
    n = brute(NOTICE)[0]
    assert (row.label, row.first_word, row.last_word, row.coverage) == ("mit", 3, n + 2, 1.0)


def test_only_the_best_of_notices_that_claim_the_same_words_stays(spark):
    gpl, lgpl = (next(n for label, n in s.NOTICES if label == x and "as published by" in n) for x in ("gpl", "lgpl"))
    library = gpl.replace("program", "library").replace("GNU", "GNU Lesser")
    reworded = "Copy " + gpl[gpl.index("it under") :]
    texts = [gpl, lgpl, library, reworded, f"{gpl}. {lgpl}. {NOTICE}", gpl.replace("License as", "License version 2 as")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.label) for r in s.notice_spans(docs, ["doc_id"]).collect())
    assert found == [(0, "gpl"), (1, "lgpl"), (2, "lgpl"), (3, "gpl"), (4, "gpl"), (4, "lgpl"), (4, "mit"), (5, "gpl")]
    assert s.license_report(docs.filter("doc_id = 0")).first().labels == "gpl"
