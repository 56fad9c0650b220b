"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

1. Tasks fingerprint whole texts; equal fingerprints are then handled once.
2. The 64 bits are grouped into partitions of correlated bits. By the generalised pigeonhole
   principle, thresholds t_i >= -1 with sum(t_i + 1) = distance + 1 lose no pair: two fingerprints
   within ``distance`` differ in at most t_i bits of some partition i. Dynamic programming picks the
   number of partitions and their thresholds by the estimated number of candidates.
3. Partition i is probed by keys that leave out t_i of its bits, so fingerprints within t_i bits
   share a key. Candidates of a key are verified in full. A group yields the links of a spanning
   forest, not all of its pairs.
4. A key shared by more than ``MAX_GROUP`` fingerprints is not gathered. Its fingerprints get keys
   that leave out ``distance`` of ``BLOCKS`` equal blocks. Every pair within ``distance`` shares one,
   and it holds at most 2 ** (64 * distance / BLOCKS) different fingerprints.

Defined results: a null, empty or blank text has fingerprint zero and is linked like any other; a
text of fewer words than a shingle is one shingle; rows that repeat a doc_id stay separate rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.llm.components import connected_components
from lifetable.llm.text import column_bytes
from lifetable.session import checkpoint_dir, ship_library

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
BITS = 64
BLOCKS = 8
MAX_GROUP = 2048  # fingerprints gathered for one key


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Bits that are 1 in over half of the shingles' XXH64 values."""
    words = text.lower().split()  # A-Z only; ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    total, count = np.zeros(BITS, dtype=np.int64), len(words) - size + 1
    while len(part := [digest(joined[a:b], SEED) for _, (a, b) in zip(range(65536), spans)]):
        bits = np.unpackbits(np.array(part, dtype=">u8").view(np.uint8)).reshape(-1, BITS)
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > count).view(">u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = column_bytes(batch.column(1))
        prints = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.record_batch([batch.column(0), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], names=["doc_id", "print"])


def simhash(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print): each document's 64-bit fingerprint as a signed long."""
    ship_library(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _fingerprints(batches, shingle), "doc_id long, print long")


def _bit_pairs(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, how many have both set."""

    def count(batches):
        total, rows = np.zeros((BITS, BITS), dtype=np.int64), 0
        for batch in batches:
            column = np.asarray(batch.column(0)).astype(">i8")
            for at in range(0, len(column), 1 << 16):
                bits = np.unpackbits(column[at : at + (1 << 16)].view(np.uint8)).reshape(-1, BITS)
                total += (bits.T.astype(np.float32) @ bits.astype(np.float32)).astype(np.int64)
            rows += len(column)
        i, j = np.indices((BITS, BITS)).reshape(2, -1)
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total.ravel()), pa.array(np.full(BITS * BITS, rows))], names=["i", "j", "n", "rows"])

    sums = prints.select("print").mapInArrow(count, "i long, j long, n long, rows long").groupBy("i", "j").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows")).collect()
    both = np.zeros((BITS, BITS))
    for r in sums:
        both[r.i, r.j] = r.n
    return (sums[0].rows if sums else 0), both


def group_bits(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Bits (0 is the highest) in ``parts`` groups of nearly equal size, correlated bits together."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for part in range(parts):
        group = [min(left, key=lambda b: (abs(share[b] - 0.5), b))]
        left.remove(group[0])
        while len(group) < (BITS + part) // parts:
            group.append(max(left, key=lambda b: (correlation[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def candidates(rows: int, both: np.ndarray, group: list[int], threshold: int) -> float:
    """Estimated cost of probing a group of bits: its keys and the pairs that share one."""
    if threshold < 0:
        return 0.0
    share = np.diag(both)[group] / max(rows, 1)
    equal = share**2 + (1 - share) ** 2
    chance = np.zeros(threshold + 1)  # of differing in so many bits
    chance[0] = 1
    for e in equal:
        chance[1:] = chance[1:] * e + chance[:-1] * (1 - e)
        chance[0] *= e
    keys = comb(len(group), threshold)
    return rows * keys + rows**2 / 2 * sum(p * comb(len(group) - d, threshold - d) for d, p in enumerate(chance))


def allocate(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of the partitions to probe, of the least estimated cost."""
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for parts in range(1, distance + 2):
        groups = group_bits(rows, both, parts)
        # cost and thresholds of the groups so far, by what is spent of sum(t + 1) = distance + 1
        spent: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in groups:
            following: dict[int, tuple[float, tuple[int, ...]]] = {}
            for used, (cost, chosen) in spent.items():
                for t in range(-1, distance - used + 1):
                    total = cost + candidates(rows, both, group, t)
                    if total < following.get(used + t + 1, (float("inf"),))[0]:
                        following[used + t + 1] = (total, (*chosen, t))
            spent = following
        cost, chosen = spent[distance + 1]
        if cost < best[0]:
            best = cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0]
    return best[1]


def _signed(bits: list[int]) -> int:
    value = sum(1 << (BITS - 1 - b) for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """A row per fingerprint and mask: the mask's number and the bits that it keeps."""
    dealt = prints.select("print", "first_doc", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("mask", "keep"))
    return dealt.select("print", "first_doc", F.struct("mask", F.col("print").bitwiseAND(F.col("keep")).alias("kept")).alias("key"))


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between positions of ``prints`` that join all that chains of close fingerprints join."""
    links, left = [], np.arange(len(prints))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            links += [(int(at), int(k)) for k in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return links


def _verified(groups: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the documents that first show the fingerprints of one group."""

    def verify(batches):
        for batch in batches:
            column = batch.column(0)
            members, ends = column.flatten(), np.cumsum([0, *[len(x) for x in column]])
            prints = np.asarray(members.field("print")).view(np.uint64)
            docs = np.asarray(members.field("first_doc"))
            found = [(docs[a + i], docs[a + j]) for a, b in zip(ends[:-1], ends[1:]) for i, j in spanning_links(prints[a:b], distance)]
            yield pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    gathered = groups.groupBy("key").agg(F.collect_list(F.struct("print", "first_doc")).alias("members")).filter(F.size("members") > 1)
    return gathered.select("members").mapInArrow(verify, "a long, b long")


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, max_group: int = MAX_GROUP) -> DataFrame:
    """Links (a, b) that join all different fingerprints (print, first_doc) within ``distance`` bits."""
    plan = allocate(*_bit_pairs(prints), distance)
    everything = set(range(BITS))
    masks = [_signed(sorted(set(group) - set(left_out))) for group, t in plan for left_out in combinations(group, t)]
    keyed = _keyed(prints, masks)
    hot = keyed.groupBy("key").count().filter(F.col("count") > max_group).select("key").checkpoint()
    usual = keyed.join(hot, "key", "left_anti")
    width = BITS // BLOCKS
    blocks = [set(range(k * width, (k + 1) * width)) for k in range(BLOCKS)]
    finer = [_signed(sorted(everything - set().union(*left_out))) for left_out in combinations(blocks, distance)]
    crowded = keyed.join(hot, "key", "left_semi").select("print", "first_doc").distinct()
    return _verified(usual, distance).union(_verified(_keyed(crowded, finer), distance))


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id that chains of fingerprints within ``distance`` bits reach.
    """
    checkpoint_dir(docs.sparkSession)
    prints = simhash(docs, shingle).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_doc"))
    components = connected_components(near_links(distinct.filter("first_doc IS NOT NULL").checkpoint(), distance))
    named = distinct.join(components, F.col("first_doc") == F.col("node"), "left").select("print", F.coalesce("component", "first_doc").alias("component_id"))
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with the document of the smallest doc_id of each near-duplicate group.

    Rows that repeat the kept doc_id stay, as do rows without one.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    dropped = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
