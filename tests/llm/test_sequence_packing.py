import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lifetable.llm import sequence_packing as p
from lifetable.llm.tokens import ColumnTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], p.TOKENIZER_FILE)
ODD_TEXTS = [
    None, "", " ", "\n\n", "It's don't 'sting we'LL", "ΑΣ ΟΔΟΣ Σ", "İstanbul ŒUVRE ǅ ﬁ K Å", "é ́a áb", "x\x1cy\x85z\xa0q\tw\x0bv",
    "<|endoftext|> a<|startoftext|>b", "漢字テスト 12345 ½²", "🙂🙂!!??", "A" * 5000, "1234 " * 3000,
]  # made up for the test


def test_ids_equal_the_tokenizers_own():
    full = Tokenizer.from_file(PATH)
    ids, offsets = ColumnTokenizer(PATH).encode(pa.array(ODD_TEXTS, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [full.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]


@pytest.mark.parametrize("partitions", [1, 5])
def test_every_id_lies_in_one_piece_without_padding(spark, partitions):
    rng = random.Random(partitions)
    texts = ODD_TEXTS + [" ".join(rng.choice(["one", "twoish", "thr33"]) for _ in range(rng.choice([5, 300, 3000, 9000]))) for _ in range(60)]
    rows = [(k, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in p.pack_documents(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    full = Tokenizer.from_file(PATH)
    for k, text in rows:
        ids = np.array([*full.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for r in sorted(pieces[k], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == 4096 or at & (at - 1) == 0


def test_fill_with_the_smallest_sum_of_squares_is_chosen():
    rng = np.random.default_rng(0)
    packer = p.SumOfSquaresPacker(12)
    for _ in range(500):
        packer.levels[1:12] = rng.integers(0, 4, 11)
        size = int(rng.integers(1, 12))

        def squares(level):
            after = packer.levels.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 12
            return int((after**2).sum())

        allowed = [0, *(k for k in range(1, 13 - size) if packer.levels[k])]
        assert squares(packer.level_for(size)) == min(map(squares, allowed))


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert p.pack_documents(docs.limit(0)).count() == 0
    assert sum(r.length for r in p.pack_documents(docs).collect()) == 8
