"""Score documents for quality with a kernel model over statistics of their text.

Tasks turn whole texts into a few statistics (case, symbols, repetition, lengths). Random Fourier
features approximate a Gaussian kernel over the standardised statistics. Each task sums its share of
the normal equations, Spark adds the sums row by row, and the driver solves one small ridge system.
Isotonic regression over score bins turns the ridge score into the probability of a good document.
All labelled documents outside the held-out third are used; nothing is sampled.

Defined results: a null or empty text has the statistics of an empty text; a document labelled more than
once counts once with its mean label; null labels are ignored; without any label every score is 0.5,
with labels of one kind that kind's.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.llm.text import BYTE_CODES, SpanHasher, blocks, mix, words
from lifetable.session import checkpoint_dir, ship_library

FOURIER_FEATURES = 256
WIDTH = 3.0  # of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1e-3  # per labelled document
BINS = 1000  # of raw scores, for calibration
HELD_OUT = "coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 3 = 1, false)"

_WORD = np.ones(256, dtype=bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_UPPER, _DIGIT = _table(bytes(range(65, 91))), _table(bytes(range(48, 58)))
_SYMBOL = _table(b"#$%&*+/<=>@[\\]^_`{|}~")
_STOP, _COMMA, _SHOUT, _LINE = _table(b"."), _table(b",;:"), _table(b"!?"), _table(b"\n")


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text."""
    out = []
    for _, data, offsets in blocks(column):
        starts, ends, rows = words(data, offsets, _WORD)
        n_bytes, n_words = np.diff(offsets), np.diff(rows)
        per_byte, per_word = np.maximum(n_bytes, 1), np.maximum(n_words, 1)

        def share(marks: np.ndarray, bounds: np.ndarray, whole: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(marks)])
            return (sums[bounds[1:]] - sums[bounds[:-1]]) / whole

        hashes = SpanHasher(BYTE_CODES[data]).spans(starts, ends)
        row_of = np.repeat(np.arange(len(n_words)), n_words)
        repeat = np.zeros(len(hashes), dtype=bool)
        repeat[1:] = (hashes[1:] == hashes[:-1]) & (row_of[1:] == row_of[:-1])
        distinct = np.unique(mix(hashes + mix(row_of.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
        capital = np.concatenate([[0], np.cumsum(_UPPER[data])])
        capitals = capital[ends] - capital[starts]
        symbol = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
        out.append(np.column_stack([
            np.log1p(n_bytes), np.log1p(n_words), share(ends - starts, rows, per_word),
            share(_UPPER[data], offsets, per_byte), share(_DIGIT[data], offsets, per_byte), share(_SYMBOL[data], offsets, per_byte),
            share(_STOP[data], offsets, per_word), share(_COMMA[data], offsets, per_word), share(_SHOUT[data], offsets, per_word),
            share(_LINE[data], offsets, per_word), share(repeat, rows, per_word), np.bincount(row_of[distinct], minlength=len(n_words)) / per_word,
            share(capitals >= 2, rows, per_word), share(symbol[ends] > symbol[starts], rows, per_word),
        ]))
    return np.vstack(out) if out else np.zeros((0, 14))


class Model(NamedTuple):
    """What scoring needs; a few hundred KB at most."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # calibration points
    probability: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        if not len(self.weights):
            return np.full(len(statistics), self.probability[0])
        raw = fourier((statistics - self.mean) / self.scale, len(self.weights) - 1) @ self.weights
        order = 0.5 + np.arctan(4 * (raw - 0.5)) / np.pi  # tells equals of one calibration step apart
        return np.clip(0.998 * np.interp(raw, self.raw, self.probability) + 0.002 * order, 0, 1)


def fourier(x: np.ndarray, size: int) -> np.ndarray:
    """Random Fourier features of a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(size)
    directions, phases = rng.normal(size=(x.shape[1], size)) / WIDTH, rng.uniform(0, 2 * np.pi, size)
    return np.column_stack([np.cos(np.clip(x, -8, 8) @ directions + phases) * np.sqrt(2 / size), np.ones(len(x))])


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``value`` in weighted squares."""
    blocks_: list[list[float]] = []
    for v, w in zip(value, weight):
        blocks_.append([v, w, 1])
        while len(blocks_) > 1 and blocks_[-2][0] >= blocks_[-1][0]:
            (a, wa, na), (b, wb, nb) = blocks_[-2:]
            blocks_[-2:] = [[(a * wa + b * wb) / (wa + wb), wa + wb, na + nb]]
    return np.concatenate([np.full(int(n), v) for v, _, n in blocks_]) if blocks_ else np.zeros(0)


def _statistics(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            values = text_statistics(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(list(values), pa.list_(pa.float64()))], names=["doc_id", "x"])

    return docs.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(run, "doc_id long, x array<double>")


def fit(docs: DataFrame, labels: DataFrame, size: int = FOURIER_FEATURES) -> Model:
    """Learn from ``labels`` (doc_id, quality 0/1) of documents that are not held out."""
    ship_library(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    known = labels.filter(f"quality IS NOT NULL AND doc_id IS NOT NULL AND NOT {HELD_OUT}").groupBy("doc_id").agg(F.avg("quality").alias("y"))
    rows = _statistics(docs).join(known, "doc_id").select("x", "y").checkpoint()  # small: no text
    moments = rows.select("y", F.posexplode("x").alias("k", "v")).groupBy("k").agg(F.avg("v"), F.stddev_pop("v"), F.avg("y")).orderBy("k").collect()
    if not moments:
        return Model(*[np.zeros(0)] * 4, np.array([0.5]))
    mean, scale = (np.array([m[i] for m in moments]) for i in (1, 2))
    scale[scale < 1e-9] = 1
    if moments[0][3] in (0, 1):
        return Model(mean, scale, np.zeros(0), np.zeros(0), np.array([moments[0][3]]))

    def design(batch) -> tuple[np.ndarray, np.ndarray]:
        x = np.asarray(batch.column(0).flatten()).reshape(-1, len(mean))
        return fourier((x - mean) / scale, size), np.asarray(batch.column(1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 2))
        for batch in batches:
            if batch.num_rows:
                z, y = design(batch)
                total += z.T @ np.column_stack([z, y])
        yield pa.record_batch([pa.array(range(size + 1)), pa.array(list(total))], names=["row", "sums"])

    add = lambda part: pd.DataFrame({"row": part["row"][:1], "sums": [np.sum(np.stack(part["sums"]), axis=0)]})
    schema = "row long, sums array<double>"
    equations = sorted(rows.mapInArrow(sums, schema).groupBy("row").applyInPandas(add, schema).collect())
    system = np.array([r.sums for r in equations])
    n = system[-1, -2]
    weights = np.linalg.solve(system[:, :-1] + RIDGE * n * np.diag([1.0] * size + [0.0]) / size, system[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z, y = design(batch)
                at = np.clip(((z @ weights + 0.5) * BINS / 2).astype(np.int64), 0, BINS - 1)
                yield pa.record_batch([pa.array(at), pa.array(y)], names=["bin", "y"])

    counts = sorted(rows.mapInArrow(binned, "bin long, y double").groupBy("bin").agg(F.count("*"), F.avg("y")).collect())
    bins, weight, value = (np.array([c[i] for c in counts], dtype=float) for i in range(3))
    return Model(mean, scale, weights, (bins + 0.5) * 2 / BINS - 0.5, isotonic(value, weight))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document."""
    model = fit(docs, labels)

    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(text_statistics(batch.column(1))))], names=["doc_id", "score"])

    scored = docs.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are more likely good than not, as they were."""
    model = fit(docs.withColumnRenamed(text, "text"), labels)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(model.score(text_statistics(batch.column(batch.schema.get_field_index(text)))) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
