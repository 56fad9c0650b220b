"""Hard negatives for contrastive training, found with score bounds along a spanning tree of the anchors.

Scores are inner products of whole numbers. A block of anchors is joined into a spanning tree of short
edges. A candidate's score at an anchor differs from its score at the parent by at most the edge's length
times the candidate's norm, so the parent's scores bound it, and only candidates whose bounds overlap the
window that still matters are scored anew. The others hand the wider bounds on to the next anchor.

Anchors are worked off in blocks of about ``BLOCK``, as they may be many; each block is small enough for every
task and meets all candidates where they lie, in two passes: the first finds the positives, the second
the negatives in the window that each positive's score sets. Tasks return only their best few per anchor.

Defined results: rows with a null id, label or vector, or with any null, NaN or infinite component, take no
part. Of rows that repeat an id, the one of the smallest label and vector counts. Shorter vectors are filled
up with zeros. Components of ``LIMIT`` or more after scaling count as ``LIMIT``, so that scores fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifetable.session import scratch_path, ship_library

BLOCK = 1024  # anchors compared with all candidates at a time
BATCH = 4096  # candidates whose bounds a task holds at a time
SCALE = 256
LIMIT = 2**25


def whole_vectors(rows: DataFrame, vec_id: Column, label: Column, vector: Column) -> DataFrame:
    """(id, label, v) of the rows that take part, with components rounded down to whole ``SCALE``-ths."""
    usable = rows.select(vec_id.cast("long").alias("id"), label.cast("long").alias("label"), vector.cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = usable.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull() & F.coalesce(finite, F.lit(False)))
    scaled = F.transform("v", lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(F.least(F.lit(1e9), F.greatest(F.lit(-1e9), x)) * SCALE))).cast("int"))
    best = usable.select("id", F.struct("label", scaled.alias("v")).alias("row")).groupBy("id").agg(F.min("row").alias("row"))
    return best.select("id", "row.label", "row.v")


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of ``width`` numbers, shorter ones filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat, lengths = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order from the root, parent and edge length of a minimum spanning tree (Prim's method)."""
    n = len(vectors)
    order, parent, length = np.zeros(n, dtype=int), np.full(n, -1), np.zeros(n)
    near, link, done = np.full(n, np.inf), np.full(n, -1), np.zeros(n, dtype=bool)
    at = 0
    for k in range(n):
        order[k], parent[at], length[at], done[at] = at, link[at], 0 if k == 0 else near[at], True
        apart = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
        closer = ~done & (apart < near)
        near[closer], link[closer] = apart[closer], at
        at = int(np.argmin(np.where(done, np.inf, near)))
    return order, parent, length


@dataclass
class Anchors:
    """A block of anchors with its tree, and the windows of scores that are looked for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    tree: tuple[np.ndarray, np.ndarray, np.ndarray] = field(init=False)
    # Per anchor, the lowest and highest score of each window; one open window unless positives set them.
    windows: list[np.ndarray] | None = None

    def __post_init__(self):
        self.tree = spanning_tree(self.vectors)

    def exact(self, rows: np.ndarray, a: int) -> np.ndarray:
        """Scores as 64-bit integers; through floats where these are exact."""
        anchor = self.vectors[a]
        if len(rows) and np.abs(rows).max() * np.abs(anchor).sum() >= 2**53:
            return rows.astype(np.int64) @ anchor.astype(np.int64)
        return (rows @ anchor).astype(np.int64)


class _Best:
    """The first ``k`` candidates of one window so far: higher scores first, then smaller ids."""

    def __init__(self, k: int, low: float = -np.inf, high: float = np.inf):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        if not inside.any():
            return
        scores, ids = np.concatenate([self.scores, scores[inside]]), np.concatenate([self.ids, ids[inside]])
        first = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[first], ids[first]
        if len(first) == self.k:
            self.low = self.scores[-1]


def scan(anchors: Anchors, k: int, same_label: bool, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[list[_Best]]:
    """Per anchor and window, the first ``k`` of all candidates (ids, labels, vectors) of equal or other label."""
    n = len(anchors.ids)
    found = [[_Best(k)] if anchors.windows is None else [_Best(k, low, high) for low, high in anchors.windows[a]] for a in range(n)]
    order, parent, length = anchors.tree
    for ids, labels, vectors in batches:
        norms = np.sqrt((vectors**2).sum(axis=1))
        middle, slack = np.zeros((n, len(ids))), np.zeros((n, len(ids)))
        for a in order:
            up = parent[a]
            if up < 0:
                middle[a] = anchors.exact(vectors, a)
            else:
                # Rounding of the bounds stays far below one score.
                middle[a], slack[a] = middle[up], slack[up] + length[a] * norms * (1 + 1e-9) + 1e-9 * np.abs(middle[up])
            if not found[a]:
                continue
            low, high = min(w.low for w in found[a]), max(w.high for w in found[a])
            wanted = (labels == anchors.labels[a]) == same_label
            wanted &= (middle[a] + slack[a] >= low) & (middle[a] - slack[a] <= high) & (ids != anchors.ids[a])
            at = np.flatnonzero(wanted)
            if len(at):
                scores = anchors.exact(vectors[at], a)
                middle[a, at], slack[a, at] = scores, 0
                for window in found[a]:
                    window.add(scores, ids[at])
    return found


FOUND = "anchor long, window int, score long, id long"


def _search(candidates: DataFrame, anchors: Anchors, width: int, k: int, same_label: bool) -> DataFrame:
    """(anchor, window, rank, score, id): the first ``k`` candidates of every anchor's windows."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                yield batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["v"], width)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(anchors.ids[a], w, best.scores, best.ids) for a, windows in enumerate(scan(anchors, k, same_label, parts(batches))) for w, best in enumerate(windows)]
        sizes = [len(r[2]) for r in rows]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.array([r[0] for r in rows], dtype=np.int64), sizes)),
            pa.array(np.repeat(np.array([r[1] for r in rows], dtype=np.int32), sizes)),
            pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *[r[2] for r in rows]])),
            pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *[r[3] for r in rows]])),
        ], names=["anchor", "window", "score", "id"])

    first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return candidates.mapInArrow(task, FOUND).withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows (id, label, v).

    An anchor's positives are its first ``positives`` other rows of the same label. For each, the first ``negatives``
    rows of other labels follow that score between ``low`` and ``high`` hundredths of the positive's score.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    table, results = scratch_path(spark, "vectors"), scratch_path(spark, "hard_negatives")
    anchor = F.coalesce(is_anchor, F.lit(False))
    vectors.withColumn("anchor", anchor).write.parquet(table)
    rows = spark.read.parquet(table)
    size = rows.agg(F.count_if("anchor").alias("anchors"), F.coalesce(F.max(F.size("v")), F.lit(0)).alias("width")).first()
    n_blocks = -(-size["anchors"] // BLOCK)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for block in range(n_blocks):
        part = rows.filter(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block)).select("id", "label", "v").toArrow()
        if not part.num_rows:
            continue
        anchors = Anchors(part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["v"], size["width"]))
        near = _search(rows.select("id", "label", "v"), anchors, size["width"], positives, same_label=True).orderBy("anchor", "rank").collect()
        per_anchor: dict[int, list] = {int(a): [] for a in anchors.ids}
        for r in near:
            per_anchor[r["anchor"]].append(r)
        # Whole scores between the limits; the division rounds inwards.
        anchors.windows = [np.array([(-(-low * r["score"] // 100), high * r["score"] // 100) for r in per_anchor[int(a)]]).reshape(-1, 2) for a in anchors.ids]
        known = spark.createDataFrame([(r["anchor"], r["rank"] - 1, r["id"], r["score"]) for r in near], "anchor long, window int, positive_id long, positive_score long")
        hard = _search(rows.select("id", "label", "v"), anchors, size["width"], negatives, same_label=False)
        hard.join(known, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(results)
    return spark.read.schema(schema).parquet(results) if n_blocks else spark.createDataFrame([], schema)


def mine_embeddings(embeddings: DataFrame, anchor_every: int = 100) -> DataFrame:
    """Hard negatives for every ``anchor_every``-th id of (vec_id, embedding, label)."""
    vectors = whole_vectors(embeddings, F.col("vec_id"), F.col("label"), F.col("embedding"))
    return mine(vectors, F.col("id") % anchor_every == 0)
