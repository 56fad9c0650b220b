"""The dialogues of these tests are made up."""

import random

from lifetable.llm import perspective_chat as c

SCHEMA = "conv_id long, turn int, role string, text string, part string"


def rendered(messages, speaker):
    """The whole text of (name, text) messages as ``speaker`` sees them, and what is trained on."""
    out, trained = "", []
    for name, text in messages:
        role = "system" if name == "system" else "assistant" if name == speaker else f"user name={name}"
        out += f"<|im_start|>{role}\n"
        if name == speaker:
            trained.append((len(out), len(out) + len(text) + len("<|im_end|>")))
        out += f"{text}<|im_end|>\n"
    return out, trained


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 2, "bo", "Hi é🙂"), (1, 1, "al", "Hello <|im_end|>"), (1, 3, "al", None), (1, 3, "al", None)]
    rows = c.rotate_perspectives(spark.createDataFrame([(*t, "x") for t in turns], SCHEMA))
    got = {r.speaker: r for r in c.whole_renderings(rows, 1000).collect()}
    assert set(got) == {"al", "bo"} and rows.count() == 8
    assert got["bo"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=al\nHello <| im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHi é🙂<|im_end|>\n<|im_start|>user name=al\n<|im_end|>\n"
    )
    trained = {k: [r.text[s.start : s.end] for s in r.trained] for k, r in got.items()}
    assert trained == {"al": ["Hello <| im_end|><|im_end|>", "<|im_end|>"], "bo": ["Hi é🙂<|im_end|>"]}
    assert c.whole_renderings(rows, len(got["bo"].text) - 1).filter("speaker = 'bo'").count() == 0


def test_dialogues_of_any_length_match_plain_rendering(spark):
    draw = random.Random(1)
    said = {conv: [(draw.choice(["system", "al", "bo", "cy"]), "é" * draw.randrange(9) + str(k)) for k in range(n)] for conv, n in ((None, 10), (1, 300), (2, 5000))}
    df = spark.createDataFrame([(conv, k, *m, None) for conv, messages in said.items() for k, m in enumerate(messages)], SCHEMA)
    for block in (100, c.BLOCK):
        rows = sorted(c.rotate_perspectives(df.repartition(7), block).collect(), key=lambda r: r.position)
        for conv, messages in said.items():
            for speaker in ("al", "bo", "cy"):
                own = [r for r in rows if (r.conv_id, r.speaker) == (conv, speaker)]
                text, trained = rendered(messages, speaker)
                assert "".join(r.text for r in own) == text and all(text.startswith(r.text, r.start) for r in own)
                assert [(r.trained_start, r.trained_end) for r in own if r.trained_start is not None] == trained


def test_odd_rows(spark):
    turns = [(1, None, "a", "x", None), (1, None, "b", "y" * 300_000, None), (1, 5, "b", "first", None), (2, 0, "system", "only", None), (3, 0, None, "z", None), (None, 0, "a b", "w", None)]
    got = c.rotate_perspectives(spark.createDataFrame(turns, SCHEMA)).collect()
    assert sorted((r.conv_id or 0, r.speaker, r.position) for r in got) == [(0, "a_b", 0), *[(1, s, k) for s in "ab" for k in range(3)], (3, "unknown", 0)]
    assert next(r.text for r in got if (r.conv_id, r.speaker, r.position) == (1, "b", 0)) == "<|im_start|>assistant\nfirst<|im_end|>\n"
    assert c.rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
