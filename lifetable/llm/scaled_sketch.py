"""Document fingerprints that estimate containment between texts of very different length.

A text's shingles are its runs of ``SHINGLE_BYTES`` bytes. Its sketch keeps every shingle hash below a
fixed fraction of the hash range, so it grows with the text, and the sketch of joined texts is the
union of their sketches. The smallest hash is kept in any case, which leaves no text with a shingle
without a sketch. A text under some 90 bytes may have no other hash (one in a hundred at 90 bytes, one
in four at 40), and its containment in a longer text then counts as 0. A fingerprint is the sorted hashes in base64, equal for equal texts.

Defined results: a null or empty text has the fingerprint ``""``, like only to itself; a text shorter
than a shingle is one shingle; documents of equal doc_id follow each other by text, and those
without one come first.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.llm.text import BYTE_CODES, SpanHasher, blocks
from lifetable.session import ship_library

SHINGLE_BYTES = 20
FRACTION = 16  # one hash in so many is kept
HASH_BITS = 48
LIMIT = (1 << HASH_BITS) // FRACTION


def sketches(column: pa.Array) -> list[np.ndarray]:
    """Each text's sorted distinct hashes below the limit, and its smallest hash."""
    out = []
    for _, data, offsets in blocks(column):
        hasher = SpanHasher(BYTE_CODES[data])
        hashes = hasher.windows(SHINGLE_BYTES) >> np.uint64(64 - HASH_BITS)
        kept = np.flatnonzero(hashes < LIMIT)
        kept_hashes, bounds = hashes[kept], np.searchsorted(kept, offsets)
        last = np.searchsorted(kept, np.maximum(offsets[1:] - SHINGLE_BYTES + 1, offsets[:-1]))  # none reaches into the next text
        for a, b, i, j in zip(offsets[:-1], offsets[1:], bounds[:-1], last):
            found = np.unique(kept_hashes[i:j])
            if not len(found) and b > a:
                own = hashes[a : b - SHINGLE_BYTES + 1] if b - a >= SHINGLE_BYTES else hasher.spans(np.array([a]), np.array([b])) >> np.uint64(64 - HASH_BITS)
                found = np.array([own.min()])
            out.append(found)
    return out


def encode(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint8).reshape(-1, HASH_BITS // 8)
    return np.pad(raw, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def merge(*sketches_: np.ndarray) -> np.ndarray:
    """The sketch of all the texts' shingles together."""
    found = np.unique(np.concatenate(sketches_))
    return found if not len(found) or found[0] >= LIMIT and len(found) == 1 else found[found < max(LIMIT, int(found[0]) + 1)]


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the larger one has too."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    small, large = sorted((a, b), key=len)
    return len(np.intersect1d(small, large, assume_unique=True)) / len(small)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document."""
    ship_library(docs.sparkSession)

    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([encode(s) for s in sketches(batch.column(1))], pa.string())], names=["doc_id", "fingerprint"])

    return docs.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(run, "doc_id long, fingerprint string")


def with_successor(docs: DataFrame) -> DataFrame:
    """Documents dealt by ranges of doc_id and sorted, each range followed by the next range's first.

    Returns rows (borrowed, doc_id, text). A borrowed row only ends its partition, so that
    every document is followed by its successor; the last is followed by the first. Texts are
    shuffled once. Ranges are about as many as input partitions; each starts at an existing id.
    """
    rows = docs.selectExpr("coalesce(CAST(doc_id AS long), -9223372036854775808) place", "CAST(doc_id AS long) doc_id", "text")
    parts = docs.select("doc_id").rdd.getNumPartitions()
    cuts = rows.agg(F.percentile_approx("place", [k / parts for k in range(parts)], 10_000)).first()[0] or [0]
    rough = np.unique(np.array(cuts[1:], dtype=np.int64))

    def lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.sort(np.asarray(batch.column(0)))
            part, at = np.unique(np.searchsorted(rough, place, side="right"), return_index=True)
            yield pa.record_batch([pa.array(part), pa.array(place[at])], names=["part", "place"])

    firsts = rows.select("place").mapInArrow(lowest, "part long, place long").groupBy("part").agg(F.min("place").alias("place")).collect()
    bounds = np.array(sorted(r.place for r in firsts) or [0], dtype=np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.asarray(batch.column(0))
            part = np.searchsorted(bounds, place, side="right") - 1
            first = np.flatnonzero(bounds[part] == place)
            for take, to, borrowed in ((None, part, 0), (first, (part[first] - 1) % len(bounds), 1)):
                rows = batch if take is None else batch.take(pa.array(take))
                yield pa.record_batch([pa.array(to.astype(np.int32)), pa.array(np.full(len(to), borrowed, np.int32)), *rows.columns], names=["part", "borrowed", *batch.schema.names])

    dealt = rows.mapInArrow(deal, "part int, borrowed int, place long, doc_id long, text string")
    return dealt.repartitionById(len(bounds), "part").sortWithinPartitions("part", "borrowed", "place", "text").select("borrowed", "doc_id", "text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit of half the text.

    Per document: its fingerprint, that of the text whose last half is replaced by the start of the next
    document (by doc_id), and how alike its fingerprint is to the edited text's and the next document's.
    """
    ship_library(docs.sparkSession)
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # the last own row, until its successor is known
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [t or "" for t in part.column(2).to_pylist()]
                chain = ([held] if held else []) + list(zip(part.column(0).to_pylist(), part.column(1).to_pylist(), texts, sketches(part.column(2))))
                pairs = [(own, following) for own, following in zip(chain, chain[1:]) if not own[0]]
                edited = [a[2][: len(a[2]) - len(a[2]) // 2] + b[2][: len(a[2]) // 2] for a, b in pairs]
                changed = sketches(pa.array(edited, pa.large_string()))
                held = chain[-1]
                yield pa.record_batch([
                    pa.array([a[1] for a, _ in pairs], pa.int64()), pa.array([len(a[2]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                    pa.array([encode(a[3]) for a, _ in pairs], pa.string()), pa.array([encode(c) for c in changed], pa.string()),
                    pa.array([containment(a[3], c) for (a, _), c in zip(pairs, changed)], pa.float64()),
                    pa.array([containment(a[3], b[3]) for a, b in pairs], pa.float64()),
                ], names=names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_successor(docs).mapInArrow(run, schema)
