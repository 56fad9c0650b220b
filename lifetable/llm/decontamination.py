"""Find benchmark passages in training documents and remove them.

The word windows of all benchmark items form a hash set that every task holds. Tasks scan the word
windows of whole documents against it, look up each hit's words to rule out hash collisions, and
mark the words that a true hit covers. Documents are never shuffled.

The benchmark's size is checked first. One that is larger than ``max_broadcast_bytes`` is dealt into
parts below that size, and documents pass the parts one after another, so that a task never holds
more than one part.

Defined results: a null or empty text has no words and no hits; a benchmark item without words is
never found; items that repeat an id count as one item; an item with a null id is listed as ``""``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.llm.text import LOWER, LOWER_CODES, SpanHasher, blocks, words
from lifetable.session import ship_library

WINDOW = 13  # words
MAX_BROADCAST_BYTES = 32 << 20  # benchmark text behind one broadcast hash set
CONTAMINATED_SHARE = 20  # a document is contaminated if at least one word in 20 is hit

_FILTER_BITS = 20


class WindowSet:
    """The benchmark's word windows: a small bit filter, then their sorted hashes, then their words.

    Each window is a row of arrays that points into the items' words, so a set takes a few bytes per byte of text.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.items = sorted({i for i, _ in items})
        number = {i: n for n, i in enumerate(self.items)}
        owner = np.array([number[i] for i, _ in items], dtype=np.int32)
        texts, length, found = [], 0, defaultdict(list)
        for first, data, offsets in blocks(pa.array([t for _, t in items], pa.large_string())):
            starts, ends, rows = words(data, offsets)
            if not len(starts):
                continue
            text, places = joined_words(data, starts, ends)
            hasher, n_words = SpanHasher(word_hashes(data, starts, ends)), np.diff(rows)
            row = np.repeat(np.arange(len(n_words)), n_words)
            for size in np.unique(np.minimum(n_words[n_words > 0], window)):
                at = np.arange(len(starts))
                # Windows of an item's full size, or the one of an item with fewer words.
                at = at[(at + size <= rows[row + 1]) & ((n_words[row] == size) | (size == window))]
                found[int(size)].append((hasher.windows(size)[at], places[at] + length, places[at + size] - 1 + length, owner[first + row[at]]))
            texts.append(text.tobytes())
            length += len(text)
        self.text = b"".join(texts)
        self.windows, self.filters = {}, {}
        for size, parts in found.items():
            hashes, *where = (np.concatenate(column) for column in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            self.windows[size] = hashes[order], *(column[order] for column in where)
            self.filters[size] = np.zeros(1 << _FILTER_BITS, dtype=bool)
            self.filters[size][hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def owners(self, size: int, low: int, high: int, text: bytes) -> set[int]:
        """The items that hold ``text`` among the windows ``low`` to ``high``, whose hash it has."""
        _, start, end, owner = self.windows[size]
        return {int(owner[k]) for k in range(low, high) if self.text[start[k] : end[k]] == text}


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words in lower case, each followed by a space, and where each starts (with an end mark)."""
    sizes = ends - starts
    places = np.concatenate([[0], np.cumsum(sizes + 1)])
    before = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.full(places[-1], ord(" "), dtype=np.uint8)
    out[before + np.repeat(places[:-1], sizes)] = LOWER[data[before + np.repeat(starts, sizes)]]
    return out, places


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word with A-Z in lower case."""
    return SpanHasher(LOWER_CODES[data]).spans(starts, ends)


def _scan(column: pa.Array, grams: WindowSet) -> Iterator[tuple[np.ndarray, dict[int, set[int]], np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of rows: hit mark of each word, items found by row, first word of each row, word starts and ends."""
    for _, data, offsets in blocks(column):
        starts, ends, rows = words(data, offsets)
        hits = np.zeros(len(starts) + 1, dtype=np.int64)
        found: dict[int, set[int]] = defaultdict(set)
        if len(starts):
            hasher = SpanHasher(word_hashes(data, starts, ends))
            for size, (known, *_) in grams.windows.items():
                hashes = hasher.windows(size)
                at = np.flatnonzero(grams.filters[size][hashes >> np.uint64(64 - _FILTER_BITS)])
                row = np.searchsorted(rows, at, side="right") - 1
                low, high = np.searchsorted(known, hashes[at]), np.searchsorted(known, hashes[at], side="right")
                same = (low < high) & (at + size <= rows[row + 1])
                for k, r, a, b in zip(at[same], row[same], low[same], high[same]):
                    text = b" ".join(data[x:y].tobytes() for x, y in zip(starts[k : k + size], ends[k : k + size])).lower()
                    if owners := grams.owners(size, a, b, text):
                        found[r] |= owners
                        hits[k] += 1
                        hits[k + size] -= 1
        yield np.cumsum(hits[:-1]) > 0, found, rows, starts, ends


_FOUND = "_found_in_benchmark"


def _mark(batches, grams: WindowSet, text: str):
    """Add to each row the hit words (packed bits) and items of one benchmark part."""
    for batch in batches:
        earlier = batch.column(batch.schema.get_field_index(_FOUND)).to_pylist()
        out, at = [], 0
        for hit, found, rows, _, _ in _scan(batch.column(batch.schema.get_field_index(text)), grams):
            for r in range(len(rows) - 1):
                bits = hit[rows[r] : rows[r + 1]]
                items = {grams.items[i] for i in found.get(r, ())}
                if old := earlier[at]:
                    bits = bits | np.unpackbits(np.frombuffer(old["hit"], np.uint8), count=len(bits)).astype(bool)
                    items |= set(old["items"])
                out.append({"n": len(bits), "n_hit": int(bits.sum()), "hit": np.packbits(bits).tobytes(), "items": sorted(items)})
                at += 1
        kind = pa.struct([("n", pa.int64()), ("n_hit", pa.int64()), ("hit", pa.binary()), ("items", pa.list_(pa.string()))])
        yield batch.set_column(batch.schema.get_field_index(_FOUND), _FOUND, pa.array(out, kind))


def _parts(benchmark: DataFrame, window: int, limit: int) -> Iterator[WindowSet]:
    """Window sets of all items, each made from at most about ``limit`` bytes of text."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").filter(F.col("text").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + total // limit
    for part in range(n):
        mine = items if n == 1 else items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == part)
        yield WindowSet([(r.id, r.text) for r in mine.toLocalIterator()], window)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, max_broadcast_bytes: int = MAX_BROADCAST_BYTES, name: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, n_hit, items (ids found), contaminated.

    ``benchmark`` has ``item_id`` and ``text``. An item of fewer than ``window`` words is one window.
    """
    spark = docs.sparkSession
    ship_library(spark)
    marked = docs.drop(name).withColumn(_FOUND, F.lit(None).cast("struct<n: bigint, n_hit: bigint, hit: binary, items: array<string>>"))
    for grams in _parts(benchmark, window, max_broadcast_bytes):
        shared = spark.sparkContext.broadcast(grams)
        marked = marked.mapInArrow(lambda batches, shared=shared: _mark(batches, shared.value, text), marked.schema)
    found = F.col(_FOUND)
    contaminated = (found["n_hit"] > 0) & (found["n_hit"] * CONTAMINATED_SHARE >= found["n"])
    return marked.withColumn(
        name,
        F.struct(found["n"].alias("n_words"), found["n_hit"].alias("n_hit"), found["items"].alias("items"), contaminated.alias("contaminated")),
    ).drop(_FOUND)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without the contaminated documents, all columns and other rows as they were."""
    return mark_contamination(docs, benchmark, text, name="_contamination", **options).filter(~F.col("_contamination.contaminated")).select(*docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, the words hit by benchmark windows, the items and whether it is contaminated."""
    c = F.col("contamination")
    return mark_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        c["n_words"].alias("n_words"),
        c["n_hit"].alias("n_hit"),
        F.size(c["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"),
        c["contaminated"].alias("contaminated"),
    )
