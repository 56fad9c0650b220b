"""Cox refits on shuffled outcomes: many replicates in each pass over the rows.

A permutation test of a cross-validated risk model refits it on outcomes shuffled among the subjects of
each fold's train and val sets. No task holds a fold here. Every pass gives each task some of the rows and
adds up sums for all replicates at once:

1. per replicate and distinct time, the sums of w and of w over events, with w = exp(x . beta);
2. from these, weights c and g per time (Efron ties), and with them the score, the sum of
   e x - w (c - e g) x over the rows.

So a pass returns 2 numbers per replicate and time and as many as there are covariates, whatever the number
of rows. The information matrix, whose sums would be far larger, is only used in its expected value at
beta = 0, which is the same for all replicates, and then updated from the scores (BFGS).

Which outcome a subject receives follows from its rank, the seed and the replicate alone. A keyed
permutation of ranks (a Feistel network) gives the rank of the outcome, and the table of distinct (time,
event) pairs with their counts gives the outcome of that rank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.operators.logrank import logrank_of_counts
from lifetable.operators.splits import positions
from lifetable.session import ship_library

CELLS = 1 << 21  # replicates x distinct times that a pass sums at a time
SLICE = 1 << 16  # numbers of a sum that are added up together
ROWS = 1024  # subjects whose replicates a task holds at a time
MAX_PASSES = 60
GAIN = 1e-4  # expected rise of the log-likelihood at which a replicate counts as fitted
BINS, CUTS = 1024, 3  # the median of the scores is found to 1 / BINS^CUTS of their range
HALF_ROUNDS = 4
SLOTS = 64  # terms for the deaths at one time; of more deaths, runs of equal length count at their middle


def _scrambled(x: np.ndarray, key: np.ndarray) -> np.ndarray:
    x = (x + key) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shuffled_ranks(ranks: np.ndarray, n: int, keys: np.ndarray) -> np.ndarray:
    """(rank, key): where each rank below ``n`` goes under the permutation of each 64-bit key.

    Two digits a, b with a * width + b = rank are scrambled in turn by the other; results of ``n`` or more go
    through again, which keeps it a permutation of the ranks below ``n``.
    """
    width = np.uint64(max(1, int(np.ceil(np.sqrt(n)))))
    rounds = [_scrambled(keys.astype(np.uint64), np.uint64(r << 32 | 1)) for r in range(2 * HALF_ROUNDS)]

    def moved(x: np.ndarray, rounds: list[np.ndarray]) -> np.ndarray:
        a, b = x // width, x % width
        for first, second in zip(rounds[::2], rounds[1::2]):
            a = (a + _scrambled(b, first)) % width
            b = (b + _scrambled(a, second)) % width
        return a * width + b

    out = moved(ranks.astype(np.uint64)[:, None], [r[None, :] for r in rounds])
    while (left := out >= n).any():
        which = np.nonzero(left)[1]
        out[left] = moved(out[left], [r[which] for r in rounds])
    return out.astype(np.int64)


@dataclass
class Outcomes:
    """The distinct (time, event) pairs of one fold's train or val set, in the order of their ranks."""

    place: np.ndarray  # of each pair's time among all distinct times
    event: np.ndarray
    upto: np.ndarray  # subjects up to and with each pair

    def dealt(self, ranks: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the time and event flag that each (rank, replicate) receives."""
        pair = np.searchsorted(self.upto, shuffled_ranks(ranks, int(self.upto[-1]), keys), side="right")
        return self.place[pair], self.event[pair]


def replicate_keys(seed: int, first: int, last: int, fold: int, role: str) -> np.ndarray:
    """A key per replicate, the same however replicates are batched."""
    code = {"train": 0, "val": 1}[role]
    return np.array([np.random.default_rng([seed, r, fold, code]).integers(1 << 63) for r in range(first, last)], dtype=np.uint64)


class ShuffledFits:
    """Refits of every fold of ``design`` (fold, role, SAMPLE_ID, time, event, x) on shuffled outcomes."""

    def __init__(self, design: DataFrame, folds: list[int], seed: int, ridge: float = 0.0):
        self.spark, self.folds, self.seed, self.ridge = design.sparkSession, sorted(folds), seed, ridge
        ship_library(self.spark)
        rows = design.filter(F.col("fold").isin(self.folds))
        self.times = np.array([r["time"] for r in rows.select("time").distinct().orderBy("time").collect()])
        cells = rows.groupBy("fold", "role", "time", F.col("event").cast("double").alias("event")).count().toPandas()
        self.outcomes = {}
        for key, part in cells.sort_values(["time", "event"]).groupby(["fold", "role"]):
            self.outcomes[key] = Outcomes(np.searchsorted(self.times, part["time"]), part["event"].to_numpy(), part["count"].cumsum().to_numpy())
        ranked = positions(rows.select("fold", "role", "SAMPLE_ID", "x"), ["fold", "role"], [F.col("SAMPLE_ID")])
        # The work is rows times replicates, so even a small table is spread over all cores. Each task returns
        # whole sums, so their number follows the cores and not the rows.
        tasks = 2 * self.spark.sparkContext.defaultParallelism
        self.rows = ranked.select("fold", "role", F.col("pos").alias("rank"), "x").repartition(tasks, "rank").checkpoint(eager=True)

    def _sum(self, role: str, add: Callable[[int, np.ndarray, np.ndarray], dict[str, np.ndarray]], folds: list[int] | None = None) -> dict[int, dict[str, np.ndarray]]:
        """Per fold, the arrays that ``add`` returns for its (fold, ranks, x), summed over all rows of a role.

        Sums are added in the order of the tasks, so that they do not vary from run to run, and in slices, so that
        no task reads a whole sum of every other.
        """
        wanted = self.folds if folds is None else folds

        def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[tuple[int, str], np.ndarray] = {}
            for pdf in batches:
                for fold, whole in pdf.groupby("fold"):
                    for start in range(0, len(whole) if fold in wanted else 0, ROWS):
                        part = whole.iloc[start : start + ROWS]
                        for name, value in add(int(fold), part["rank"].to_numpy(), np.vstack(part["x"].to_numpy())).items():
                            sums[fold, name] = sums[fold, name] + value if (fold, name) in sums else value
            at = TaskContext.get().partitionId()
            for (f, n), v in sums.items():
                slices = [(f, n, k, at, v[k : k + SLICE].astype(float).tobytes()) for k in range(0, len(v), SLICE)]
                yield pd.DataFrame(slices, columns=["fold", "name", "start", "task", "value"])

        def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[tuple[int, str, int], np.ndarray] = {}
            for pdf in batches:
                for fold, name, start, _, value in pdf.itertuples(index=False):
                    value, key = np.frombuffer(value), (fold, name, start)
                    sums[key] = sums[key] + value if key in sums else value
            yield pd.DataFrame([(*key, -1, v.tobytes()) for key, v in sums.items()], columns=["fold", "name", "start", "task", "value"])

        schema = "fold int, name string, start int, task int, value binary"
        partials = self.rows.filter(F.col("role") == role).select("fold", "rank", "x").mapInPandas(task, schema)
        met = partials.repartition("fold", "name", "start").sortWithinPartitions("task").mapInPandas(total, schema)
        out: dict[int, dict[str, list[np.ndarray]]] = {f: {} for f in wanted}
        for r in sorted(met.collect(), key=lambda r: r["start"]):
            out[r["fold"]].setdefault(r["name"], []).append(np.frombuffer(r["value"]))
        return {f: {name: np.concatenate(slices) for name, slices in sums.items()} for f, sums in out.items()}

    # -------------------------------------------------------------- fits
    def _moments(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Per fold, the mean of x in the training rows and its covariance."""
        sums = self._sum("train", lambda fold, ranks, x: {"n": np.array([len(x)]), "x": x.sum(axis=0), "xx": (x.T @ x).ravel()})
        out = {}
        for fold, s in sums.items():
            mean, p = s["x"] / s["n"], len(s["x"])
            out[fold] = mean, s["xx"].reshape(p, p) / s["n"] - np.outer(mean, mean)
        return out

    def _scores_at(self, beta: dict[int, np.ndarray], keys: dict[int, np.ndarray], means: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        """Score vectors (replicate, covariate) of each fold's shuffled partial likelihoods at ``beta``."""
        n_times, outcomes = len(self.times), self.outcomes

        def weights(fold: int, ranks: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
            x = x - means[fold]
            place, event = outcomes[fold, "train"].dealt(ranks, keys[fold])
            return x, place * len(keys[fold]) + np.arange(len(keys[fold])), event, np.exp(np.clip(x @ beta[fold].T, -500, 500))

        def risk(fold: int, ranks: np.ndarray, x: np.ndarray) -> dict[str, np.ndarray]:
            _, cell, event, w = weights(fold, ranks, x)
            size = n_times * w.shape[1]
            return {"w": np.bincount(cell.ravel(), w.ravel(), size), "dead": np.bincount(cell.ravel(), (w * event).ravel(), size)}

        tables = {}
        for fold, s in self._sum("train", risk, list(beta)).items():
            pairs = outcomes[fold, "train"]
            d = np.bincount(pairs.place, pairs.event * np.diff(pairs.upto, prepend=0), n_times).astype(int)
            at_risk, dead = np.cumsum(s["w"].reshape(n_times, -1)[::-1], axis=0)[::-1], s["dead"].reshape(n_times, -1)
            c, g = np.zeros_like(at_risk), np.zeros_like(at_risk)
            terms = np.minimum(d, SLOTS)
            slot = np.repeat(np.arange(n_times), terms)
            nth = np.arange(len(slot)) - np.repeat(np.cumsum(terms) - terms, terms)
            share, each = ((nth + 0.5) / terms[slot] - 0.5 / d[slot])[:, None], (d[slot] / terms[slot])[:, None]
            starts = np.flatnonzero(np.diff(slot, prepend=-1))
            for low in range(0, at_risk.shape[1] if len(slot) else 0, 16):
                cols = slice(low, low + 16)
                inverse = each / (at_risk[slot, cols] - share * dead[slot, cols])
                c[d > 0, cols], g[d > 0, cols] = np.add.reduceat(inverse, starts), np.add.reduceat(inverse * share, starts)
            tables[fold] = np.cumsum(c, axis=0).ravel(), g.ravel()

        def score(fold: int, ranks: np.ndarray, x: np.ndarray) -> dict[str, np.ndarray]:
            x, cell, event, w = weights(fold, ranks, x)
            c, g = tables[fold]
            return {"u": ((event - w * (c[cell] - event * g[cell])).T @ x).ravel()}

        found = self._sum("train", score, list(beta))
        return {fold: s["u"].reshape(beta[fold].shape) - self.ridge * beta[fold] for fold, s in found.items()}

    def fit(self, first: int, last: int) -> tuple[dict[int, np.ndarray], dict[int, np.ndarray]]:
        """Coefficients (replicate, covariate) and whether each replicate was fitted, per fold."""
        moments = self._moments()
        means = {f: m for f, (m, _) in moments.items()}
        keys = {f: replicate_keys(self.seed, first, last, f, "train") for f in moments}
        beta, inverse, fitted = {}, {}, {}
        for f, (_, cov) in moments.items():
            pairs = self.outcomes[f, "train"]
            counts = np.diff(pairs.upto, prepend=0)
            left = np.cumsum(np.bincount(pairs.place, counts, len(self.times))[::-1])[::-1]
            d = np.bincount(pairs.place, counts * pairs.event, len(self.times))
            events = float((d[d > 0] * (1 - 1 / left[d > 0])).sum())
            info = events * cov + self.ridge * np.eye(len(cov))
            beta[f] = np.zeros((last - first, len(cov)))
            inverse[f] = np.repeat(np.linalg.pinv(info)[None], last - first, axis=0)
            fitted[f] = np.zeros(last - first, dtype=bool)
        score = self._scores_at(beta, keys, means)
        for _ in range(MAX_PASSES):
            open_ = {}
            for f in beta:
                step = np.einsum("rij,rj->ri", inverse[f], score[f])
                fitted[f] = 0.5 * np.einsum("ri,ri->r", step, score[f]) < GAIN
                if not fitted[f].all():
                    open_[f] = np.flatnonzero(~fitted[f]), step[~fitted[f]]
            if not open_:
                break
            for f, (at, step) in open_.items():
                beta[f][at] += step
            new = self._scores_at({f: beta[f][at] for f, (at, _) in open_.items()}, {f: keys[f][at] for f, (at, _) in open_.items()}, means)
            for f, (at, step) in open_.items():
                inverse[f][at] = _bfgs(inverse[f][at], step, score[f][at] - new[f])
                score[f][at] = new[f]
        return beta, fitted

    # -------------------------------------------------------------- risk groups
    def _medians(self, beta: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        """Per fold and replicate, the median of the training rows' linear predictors."""
        ends = self._extremes(beta)
        for _ in range(CUTS):
            def counted(fold: int, ranks: np.ndarray, x: np.ndarray, ends=ends) -> dict[str, np.ndarray]:
                low, high = ends[fold]
                at = np.floor((x @ beta[fold].T - low) / np.where(high > low, high - low, 1) * BINS)
                cell = np.clip(at, -1, BINS).astype(int) + 1 + np.arange(len(low)) * (BINS + 2)
                return {"n": np.bincount(cell.ravel(), minlength=len(low) * (BINS + 2))}

            narrowed = {}
            for fold, s in self._sum("train", counted).items():
                low, high = ends[fold]
                below = np.cumsum(s["n"].reshape(len(low), -1), axis=1)
                bin_ = np.clip((below < below[:, -1:] / 2).sum(axis=1) - 1, 0, BINS - 1)
                size = (high - low) / BINS
                narrowed[fold] = low + bin_ * size, low + (bin_ + 1) * size
            ends = narrowed
        return {fold: (low + high) / 2 for fold, (low, high) in ends.items()}

    def _extremes(self, beta: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Bounds of the linear predictors, from those of the covariates."""
        span = self.rows.filter("role = 'train'").select("fold", F.posexplode("x").alias("k", "v")).groupBy("fold", "k").agg(F.min("v").alias("low"), F.max("v").alias("high"))
        out = {}
        for fold, part in span.toPandas().sort_values("k").groupby("fold"):
            a, b = beta[fold] * part["low"].to_numpy(), beta[fold] * part["high"].to_numpy()
            out[fold] = np.minimum(a, b).sum(axis=1) - 1e-9, np.maximum(a, b).sum(axis=1) + 1e-9
        return out

    def statistics(self, replicates: int) -> pd.DataFrame:
        """rep, statistic and valid: the log-rank statistic of the pooled High and Low val subjects."""
        size = max(1, CELLS // max(1, len(self.times)))
        return pd.concat([self._statistics(r, min(r + size, replicates)) for r in range(0, replicates, size)], ignore_index=True)

    def _statistics(self, first: int, last: int) -> pd.DataFrame:
        n_times, n_reps, outcomes = len(self.times), last - first, self.outcomes
        beta, fitted = self.fit(first, last)
        cutoffs = self._medians(beta)
        keys = {f: replicate_keys(self.seed, first, last, f, "val") for f in self.folds}

        def high(fold: int, ranks: np.ndarray, x: np.ndarray) -> dict[str, np.ndarray]:
            place, event = outcomes[fold, "val"].dealt(ranks, keys[fold])
            cell, above = place * n_reps + np.arange(n_reps), x @ beta[fold].T >= cutoffs[fold]
            return {"all": np.bincount(cell.ravel(), above.ravel(), n_times * n_reps), "dead": np.bincount(cell.ravel(), (above * event).ravel(), n_times * n_reps)}

        leaving, dead = np.zeros((n_times, n_reps)), np.zeros((n_times, n_reps))
        everyone, died = np.zeros(n_times), np.zeros(n_times)
        for fold, s in self._sum("val", high).items():
            if s:
                pairs = outcomes[fold, "val"]
                counts = np.diff(pairs.upto, prepend=0)
                leaving, dead = leaving + s["all"].reshape(n_times, -1), dead + s["dead"].reshape(n_times, -1)
                everyone, died = everyone + np.bincount(pairs.place, counts, n_times), died + np.bincount(pairs.place, counts * pairs.event, n_times)
        found = [
            logrank_of_counts(np.column_stack([dead[:, r], died - dead[:, r]]), np.column_stack([leaving[:, r], everyone - leaving[:, r]]))
            for r in range(n_reps)
        ]
        return pd.DataFrame({"rep": np.arange(first, last), "statistic": found, "valid": np.logical_and.reduce([fitted[f] for f in self.folds])})


def _bfgs(inverse: np.ndarray, step: np.ndarray, fall: np.ndarray) -> np.ndarray:
    """Inverse information matrices after a step along which the scores fell by ``fall``."""
    along = np.einsum("ri,ri->r", step, fall)
    use = along > 1e-12
    rho = np.where(use, 1 / np.where(use, along, 1), 0)[:, None, None]
    hy = np.einsum("rij,rj->ri", inverse, fall)
    cross = step[:, :, None] * hy[:, None, :]
    grown = (1 + rho[:, :, 0] * np.einsum("ri,ri->r", fall, hy)[:, None])[:, :, None] * rho
    return inverse - rho * (cross + cross.transpose(0, 2, 1)) + grown * step[:, :, None] * step[:, None, :]
