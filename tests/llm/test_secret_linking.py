"""All credentials in these tests are made up."""

import hashlib
import re

from lifetable.llm import secret_linking as s

KEY = "q7Zk1Lw9Xb2Vn4Rt8"
ACCESS = "AKIA" + "Q7" * 9


def base_spans(text):
    text, found = text or "", []
    for m in re.finditer(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        found += [(m.start(), 0, m.end(), "assign")] if len(m[1]) >= 6 else []
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


TEXTS = [
    None, "", "nothing here", 'É 🙂 Token = "' + "0a" * 16 + '" and', "secret: token = abcdef1", "ſecret=abcdefg toKen=abcdefg",
    "password=abc passwd : 'longer-one' api_key=x apikey==yyyyyy", f"{ACCESS} AKIA12 xAKIA{'B' * 30}", "f" * 23 + " " + "e" * 24 + "g" + "d" * 100_000,
    f"user = ann {KEY} https://db.example.com/x", f"{KEY} alone", f"user=ann {'.' * 300} {KEY}", "token=" * 50,
]


def test_strong_spans_match_the_plain_patterns(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)] + [(3, TEXTS[3])], "doc_id long, text string")
    got = s.secret_report(docs).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        base = base_spans(TEXTS[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(base.count(k) for k in ("assign", "access", "hex"))
        assert set(base.split(",")) - {""} <= set(r.spans.split(","))
    assert s.secret_report(docs.limit(0)).count() == 0


def kinds(text):
    return [s.KINDS[x.kind] for x in s.find_secrets(text)]


def test_weak_parts_are_reported_only_together():
    assert kinds(f"user = ann {KEY} https://db.example.com/x") == ["id", "key", "endpoint"]
    assert kinds(f"{KEY} https://db.example.com/x") == []
    assert kinds("user = ann https://db.example.com/x") == []
    assert kinds(f"user=ann {'.' * 300} {KEY}") == []
    assert kinds(f"user=ann {'.' * 300} {KEY} {'.' * 50} login: bob") == ["key", "id"]
    assert kinds("user=ann averylongordinaryword INTERNATIONALISATION 12345678901234567890") == []


def test_hiding_keeps_the_rest_of_the_row(spark):
    docs = spark.createDataFrame([(1, f"a token = '{'0f' * 20}' b", 9, "x"), (2, "clean", 5, None), (3, None, None, "y")], "doc_id long, text string, n_chars long, spans string")
    got = {r.doc_id: r for r in s.hide_secrets(docs).collect()}
    assert got[1].text == "a token = '[SECRET]' b" and got[1].n_chars == len(got[1].text)
    assert tuple(got[2]) == (2, "clean", 5, None) and tuple(got[3]) == (3, None, None, "y")
