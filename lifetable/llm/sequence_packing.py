"""Pack tokenised documents into training sequences of one length.

Sum-of-squares packing: a level array counts the partly filled sequences at each fill. A document goes
to the fill that leaves the smallest sum of squared counts, which keeps fills varied enough to
complete later documents. A document of more tokens than a sequence first fills whole ones.

Each task packs the documents it reads, so no text is shuffled and a lost task is repeated alone. When
its documents end, the sequences still open are merged by cutting pieces, emptiest into fullest. The
last one is cut into sequences whose lengths are powers of two, which need no padding.

Defined results: a null or empty text is one end mark; rows that repeat a doc_id are packed each.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lifetable.llm.tokens import ColumnTokenizer, text_slices
from lifetable.session import ship_library

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
SLICE_BYTES = 8 << 20
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

# A piece of a document: its doc_id, its first token's place in the document, its ids, the document's tokens.
Piece = tuple[int | None, int, np.ndarray, int]


class SumOfSquaresPacker:
    """Places pieces in sequences; ``full`` returns those that are complete."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by fill; none at 0 and capacity
        self.open: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self.done: list[list[Piece]] = []

    def level_for(self, size: int) -> int:
        """The fill to add ``size`` tokens to (0: a new sequence), by the change in squared counts."""
        fits = self.capacity - size + 1
        now, after = self.levels[:fits], self.levels[size:]
        change = 2 * (after - now) + 2
        change[now == 0] = np.iinfo(np.int64).max
        change[0] = 2 * after[0] + 1
        if fits > 1 and now[-1]:
            change[-1] -= 1  # a completed sequence is no longer counted
        return int(len(change) - 1 - np.argmin(change[::-1]))  # of equals the fullest

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        at, size = 0, len(ids)
        while size - at >= self.capacity:
            self.done.append([(doc_id, at, ids[at : at + self.capacity], size)])
            at += self.capacity
        if at < size:
            level = self.level_for(size - at)
            sequence = self.open[level].pop() if level else []
            self.levels[level] -= level > 0
            sequence.append((doc_id, at, ids[at:].copy(), size))
            level += size - at
            if level == self.capacity:
                self.done.append(sequence)
            else:
                self.open[level].append(sequence)
                self.levels[level] += 1

    def full(self) -> list[list[Piece]]:
        done, self.done = self.done, []
        return done

    def close(self) -> list[list[Piece]]:
        """The open sequences, cut to leave no padding."""
        out, current, room = [], [], self.capacity
        left = [s for fill in reversed(self.open) for s in fill]
        first, last = 0, len(left) - 1
        while first <= last:
            current, room = left[first], self.capacity - sum(len(p[2]) for p in left[first])
            first += 1
            while room and first <= last:
                doc_id, start, ids, size = left[last].pop()
                current.append((doc_id, start, ids[:room], size))
                if len(ids) > room:
                    left[last].append((doc_id, start + room, ids[room:], size))
                room -= min(room, len(ids))
                last -= not left[last]
            if not room:
                out.append(current)
                current = []
        while current:  # the only sequence that is not full
            total = sum(len(p[2]) for p in current)
            room, piece = 1 << (total.bit_length() - 1), []
            while room:
                doc_id, start, ids, size = current.pop(0)
                piece.append((doc_id, start, ids[:room], size))
                if len(ids) > room:
                    current.insert(0, (doc_id, start + room, ids[room:], size))
                room -= min(room, len(ids))
            out.append(piece)
        return out


def _rows(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = []
    for k, sequence in enumerate(sequences):
        offset = 0
        for doc_id, start, ids, size in sequence:
            rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), size, first_id + k, offset))
            offset += len(ids)
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document (doc_id, text): where its ids lie in which sequence.

    ``tokenizer_dir`` holds the tokenizer's file on every executor; it defaults to ``TOKENIZER_DIR``.
    """
    ship_library(docs.sparkSession)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, next_id = SumOfSquaresPacker(capacity), TaskContext.get().partitionId() << 36
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or worker_tokenizer(path)
            for first, texts in text_slices(batch.column(1), SLICE_BYTES):
                ids, offsets = tokenizer.encode(texts)
                for doc_id, a, b in zip(batch.column(0).slice(first, len(texts)).to_pylist(), offsets[:-1], offsets[1:]):
                    packer.add(doc_id, np.append(ids[a:b], np.uint32(end_id)))
                done = packer.full()
                yield _rows(done, next_id)
                next_id += len(done)
            pa.default_memory_pool().release_unused()  # the worker lives on for other tasks
        yield _rows(packer.close(), next_id)

    return docs.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(pack, SCHEMA)


_tokenizers: dict[str, ColumnTokenizer] = {}


def worker_tokenizer(path: str) -> ColumnTokenizer:
    """The tokenizer of this Python worker, with the words it knows from earlier tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = ColumnTokenizer(path)
    return _tokenizers[path]
