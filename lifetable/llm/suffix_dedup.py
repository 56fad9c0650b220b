"""Remove every byte that lies in a string of ``SIZE`` bytes found more than once in the corpus.

Two suffixes need sorting only if they may share ``SIZE`` bytes:

1. In each run of ``SIZE`` bytes the ``GRAM``-byte string of the smallest hash is its anchor, so equal runs
   have equal anchors. Tasks list the anchors of whole texts, each with the piece of text that its runs
   span. Runs whose anchor stands nowhere else are unique.
2. Pieces that stand twice as a whole are repeated. This settles the inside of shared passages.
3. The other pieces that share an anchor go to one task, which orders their suffixes deep-shallow: a
   multikey sort to ``SHALLOW`` bytes, then blind tries for the groups still tied. A trie compares each
   suffix with one leader and branches on where and how they first differ, so no text is read twice.

An anchor with more than ``MAX_GROUP`` different pieces is not gathered. Its runs are told apart by
their hashes, which Spark counts and joins, splitting any that are very common.

Defined results: a null or empty text has no bytes; repeated rows are documents of their own, so they
remove each other; matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.llm.text import BYTE_CODES, SpanHasher, blocks, column_bytes
from lifetable.session import checkpoint_dir, ship_library

SIZE = 200  # bytes of a repeated string
GRAM = 32  # bytes of an anchor
SHALLOW = 16  # bytes sorted before the tries
MAX_GROUP = 50_000  # different pieces of one anchor in a task
BLOCK = 1 << 20
RUNS = 1 << 20  # suffixes sorted at a time, if their anchors allow


def anchored_pieces(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(row, start, runs, anchor hash, piece hash) of each run of starts with the same anchor."""
    hasher, n = SpanHasher(BYTE_CODES[data]), len(data) - size + 1
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: max(n, 0)]
    starts = np.flatnonzero(np.arange(len(row)) + size <= offsets[row + 1])
    if not len(starts):
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = hasher.windows(GRAM)
    least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)  # of equals the first
    width, done = size - GRAM + 1, 1
    while 2 * done <= width:
        least, done = np.minimum(least[:-done], least[done:]), 2 * done
    least = np.minimum(least[:n], least[width - done : width - done + n])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)[starts]
    change = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(starts) != 1) | (np.diff(row[starts]) != 0)) + 1
    first = np.concatenate([[0], change])
    runs = np.diff(np.append(first, len(starts)))
    begin, at = starts[first], row[starts[first]]
    return at, begin - offsets[at], runs, grams[anchor[first]], hasher.spans(begin, begin + runs - 1 + size)


def repeated_runs(data: np.ndarray, starts: np.ndarray, group: np.ndarray, size: int) -> np.ndarray:
    """Whether each suffix shares its first ``size`` bytes with another of its group."""
    repeated = np.zeros(len(starts), dtype=bool)
    hasher = SpanHasher(BYTE_CODES[data])

    def regroup(active: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that tie with another in all keys, in order, and their new groups."""
        order = np.lexsort(keys[::-1])
        new = np.ones(len(order) + 1, dtype=bool)
        new[1:-1] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
        tied = ~(new[:-1] & new[1:])
        return active[order[tied]], np.cumsum(new[:-1])[tied]

    depth = min(SHALLOW, size)
    active, keys = np.arange(len(starts)), [group]
    for at in range(0, depth, 8):  # eight bytes as one character of the multikey sort
        word = np.zeros(len(starts), dtype=np.uint64)
        for k in range(at, min(at + 8, depth)):
            word = word << np.uint64(8) | data[starts + k]
        keys.append(word)
    active, group = regroup(active, *keys)
    while len(active):
        heads = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
        leader = np.repeat(active[heads], np.diff(np.append(heads, len(active))))
        a, b = starts[active], starts[leader]
        same = hasher.spans(a, a + size) == hasher.spans(b, b + size)
        equal = same & (active != leader)
        repeated[active[equal]] = repeated[leader[equal]] = True
        active, group, a, b = active[~same], group[~same], a[~same], b[~same]
        low, high = np.full(len(a), depth), np.full(len(a), size - 1)  # bytes shared with the leader
        while np.any(low < high):
            middle = (low + high + 1) // 2
            shared = hasher.spans(a, a + middle) == hasher.spans(b, b + middle)
            low, high = np.where(shared, middle, low), np.where(shared, high, middle - 1)
        active, group = regroup(active, group, low * 256 + data[a + low]) if len(active) else (active, group)
    return repeated


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def _list_anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = np.asarray(batch.column(0))
            for first, data, offsets in blocks(batch.column(1), BLOCK):
                row, start, runs, gram, piece = anchored_pieces(data, offsets, size)
                yield _batch({"gram": gram.view(np.int64), "piece": piece.view(np.int64), "row": key[first + row], "start": start, "runs": runs.astype(np.int32)})

    return run


def _cut_pieces(size: int):
    """From (row, text, wanted): each wanted piece's bytes with its anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            wanted = batch.column(2)
            at = np.repeat(np.arange(len(wanted)), np.asarray(wanted.value_lengths()))
            gram, start, runs = (np.asarray(wanted.flatten().field(k)) for k in range(3))
            begin = offsets[at] + start
            pieces = [data[a : a + n].tobytes() for a, n in zip(begin, runs + size - 1)]
            yield _batch({"gram": gram, "row": np.asarray(batch.column(0))[at], "start": start, "bytes": pa.array(pieces, pa.binary())})

    return run


def _runs_of(pieces: pa.RecordBatch | pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces' bytes, the places of all their runs in them, and each run's piece."""
    column = pieces.column("bytes")
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_binary())
    lengths = np.fromiter(map(len, column.to_pylist()), np.int64, len(column))
    data = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8)
    runs = lengths - size + 1
    piece = np.repeat(np.arange(len(runs)), runs)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(runs) - runs, runs)
    return data, np.repeat(np.cumsum(lengths) - lengths, runs) + within, piece


def _sort_groups(size: int):
    """From pieces sorted by anchor: the stretches (row, start, end) of repeated runs."""

    def settle(table: pa.Table) -> pa.RecordBatch:
        data, starts, piece = _runs_of(table, size)
        gram, row, start = (np.asarray(table.column(k).combine_chunks()) for k in ("gram", "row", "start"))
        found = np.flatnonzero(repeated_runs(data, starts, gram[piece], size))
        new = np.ones(len(found) + 1, dtype=bool)
        new[1:-1] = (np.diff(found) != 1) | (np.diff(piece[found]) != 0)
        first, last = found[new[:-1]], found[new[1:]]
        base = np.cumsum(np.bincount(piece, minlength=len(row))) - np.bincount(piece, minlength=len(row))
        shift = start[piece[first]] - base[piece[first]]
        return _batch({"row": row[piece[first]], "start": first + shift, "end": last + shift + size})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                gram = np.asarray(part.column(0))
                cut = int(np.searchsorted(gram, gram[-1]))  # the last anchor may go on in the next part
                if (cut or held and held[-1].column(0)[-1].as_py() != gram[0]) and sum(b.nbytes for b in held) > 2 * RUNS:
                    yield settle(pa.Table.from_batches([*held, part.slice(0, cut)]))
                    held = [part.slice(cut)]
                else:
                    held.append(part)
        if held:
            yield settle(pa.Table.from_batches(held))

    return run


def _hash_runs(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                data, starts, piece = _runs_of(part, size)
                hashes = SpanHasher(BYTE_CODES[data]).spans(starts, starts + size)
                first = np.flatnonzero(np.diff(piece, prepend=-1))
                within = np.arange(len(piece)) - first[piece] if len(piece) else piece
                yield _batch({"hash": hashes.view(np.int64), "row": np.asarray(part.column(1))[piece], "start": np.asarray(part.column(2))[piece] + within})

    return run


def repeated_stretches(texts: DataFrame, anchors: DataFrame, size: int = SIZE, max_group: int = MAX_GROUP) -> DataFrame:
    """(row, start, end) of byte stretches that cover all repeated strings, possibly overlapping.

    ``texts`` has (row, text); ``anchors`` is what ``_list_anchors`` gives for them.
    """
    shared = anchors.groupBy("gram").agg(F.count("*").alias("n"), (F.min("piece") != F.max("piece")).alias("varied")).filter("n > 1")
    places = anchors.join(shared.select("gram", "varied"), "gram").checkpoint()
    pieces = places.groupBy("gram", "piece", "varied").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "runs")).alias("first"))
    whole = places.join(pieces.filter("n > 1").select("gram", "piece"), ["gram", "piece"]).select("row", "start", (F.col("start") + F.col("runs") + (size - 1)).alias("end"))
    varied = pieces.filter("varied").select("gram", "first.row", "first.start", "first.runs").checkpoint()
    crowded = varied.groupBy("gram").count().filter(F.col("count") > max_group).select("gram").checkpoint()

    def cut(wanted: DataFrame) -> DataFrame:
        by_row = wanted.groupBy("row").agg(F.collect_list(F.struct("gram", "start", "runs")).alias("wanted"))
        return texts.join(by_row.hint("shuffle_hash"), "row").select("row", "text", "wanted").mapInArrow(_cut_pieces(size), "gram long, row long, start long, bytes binary")

    usual = cut(varied.join(crowded, "gram", "left_anti")).repartition("gram").sortWithinPartitions("gram")
    found = whole.union(usual.mapInArrow(_sort_groups(size), "row long, start long, end long"))
    if crowded.isEmpty():
        return found
    runs = cut(varied.join(crowded, "gram", "left_semi")).mapInArrow(_hash_runs(size), "hash long, row long, start long")
    twice = runs.groupBy("hash").count().filter("count > 1").select("hash")
    return found.union(runs.join(twice, "hash").select("row", "start", (F.col("start") + size).alias("end")))


def _merged(stretches: pa.Scalar) -> list[tuple[int, int]]:
    """Maximal removed stretches in order."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in stretches.as_py() or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def remove_repeats(docs: DataFrame, size: int = SIZE, max_group: int = MAX_GROUP) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_bytes, removed (start, end in bytes), kept (the other bytes)."""
    ship_library(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = rows.repartition("row")  # shuffled once, read by each join below
    anchors = rows.select("row", "text").mapInArrow(_list_anchors(size), "gram long, piece long, row long, start long, runs int")
    found = repeated_stretches(texts, anchors, size, max_group).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("found"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            removed, kept = [], []
            for a, b, stretches in zip(offsets[:-1], offsets[1:], batch.column(2)):
                spans = _merged(stretches)
                edges = [0, *(x for span in spans for x in span), b - a]
                removed.append([{"start": s, "end": e} for s, e in spans])
                kept.append(b"".join(data[a + s : a + e].tobytes() for s, e in zip(edges[::2], edges[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield _batch({"doc_id": batch.column(0), "n_bytes": np.diff(offsets), "removed": pa.array(removed, kind), "kept": pa.array(kept, pa.binary())})

    joined = texts.join(found.hint("shuffle_hash"), "row", "left").select("doc_id", "text", "found")
    return joined.mapInArrow(strip, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeat_report(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """One row per document: its bytes, those removed and in how many stretches, and a digest of the rest."""
    spans = F.col("removed")
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(docs, size).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size(spans).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
