"""Newton-Raphson Cox fits over sums that Spark adds up, for all keys at once and at any size.

Each evaluation at the current coefficients makes two passes over the subject rows:

1. every task reduces its rows to per-(key, distinct time) sums of w and w x (all rows and events
   only) and event counts, with w = exp(x . beta - shift), and Spark adds these up. The shift is one
   per key (the largest linear predictor of the previous evaluation); an overflow at a trial point
   only rejects that step, which is then halved.
2. the time table of a key gives the Efron terms: log-likelihood, score, part of the information, and
   weights c and g per time. Every task then adds its sum of w (C(T) - e g(T)) x x' per key, where C
   is the running sum of c over event times.

Rows are dealt by time, so that few tasks have a sum for the same time, and sorted by their content. Partial
sums are added in the order of their tasks. So the same rows always give the same last digit, in whatever
order they come.

No task holds the rows of a key together; only per-key vectors and matrices reach the driver, which
solves the Newton systems. Covariates are centred and scaled per key before they enter any sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifetable.operators.cox import MAX_ITER, MODEL_FIELDS, STEP_TOL, _per_time, efron_from_tables, is_singular, spread
from lifetable.operators.frames import attach
from lifetable.session import checkpoint_dir, ship_library

SENT_TIMES = 1_000_000  # distinct times of all keys, up to which their weights are sent to every task

Key = tuple
# What a task knows of a key while it sums: coefficients and shift of the linear predictor.
Point = dict[Key, tuple[np.ndarray, float]]


class _Sums(dict):
    """Vectors added and maxima kept by cell."""

    def put(self, cell: tuple, vector: np.ndarray, top: float = -np.inf) -> None:
        old = self.get(cell)
        self[cell] = (vector, top) if old is None else (old[0] + vector, max(old[1], top))

    def frame(self, columns: list[str]) -> pd.DataFrame:
        return pd.DataFrame([(*cell, float(top), vector.tolist()) for cell, (vector, top) in self.items()], columns=columns)


def lasso_step(info: np.ndarray, score: np.ndarray, beta: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """The step from ``beta`` to the best point of the likelihood's quadratic model less the L1 penalty.

    One coefficient at a time is set to its best value, exactly 0 where the penalty outweighs its gain.
    """
    new, gain = beta.copy(), score.copy()  # gain: the model's slope at ``new``
    for _ in range(10_000):
        moved = 0.0
        for j in np.flatnonzero(np.diag(info) > 0):
            pull = info[j, j] * new[j] + gain[j]
            best = np.sign(pull) * max(abs(pull) - penalty[j], 0.0) / info[j, j]
            if best != new[j]:
                gain -= info[:, j] * (best - new[j])
                moved, new[j] = max(moved, abs(best - new[j])), best
        if moved < STEP_TOL / 100:
            break
    return new - beta


class DistributedCox:
    """Fits of all keys of ``packed`` (keys..., _t, _e, _x).

    ``lasso`` lists L1 penalties, per subject, on the sum of absolute coefficients. The rows of a key are then fitted
    under each of them, and ``penalty`` is the first key of the models.
    """

    def __init__(self, packed: DataFrame, keys: list[str], ridge: float = 0.0, lasso: list[float] | None = None):
        self.spark = packed.sparkSession
        ship_library(self.spark)
        checkpoint_dir(self.spark)
        self.row_keys, self.ridge, self.lasso = keys, ridge, lasso
        self.keys = ["penalty", *keys] if lasso else keys
        # Each task returns a sum for every time of its rows, so the number of tasks follows the cores and not the rows,
        # and the rows of a time stay together unless they are more than a task's share.
        tasks = 4 * self.spark.sparkContext.defaultParallelism
        sizes = packed.groupBy("_t").agg(F.count(F.lit(1)).alias("n"))
        common = attach(sizes, sizes.agg(F.sum("n").alias("rows"))).filter(F.col("n") * tasks > F.col("rows"))
        often = F.col("_t").isin([r["_t"] for r in common.collect()])  # fewer times than tasks
        content = packed.withColumn("_row", F.xxhash64(*packed.columns))
        dealt = content.repartition("_t", F.when(often, F.pmod("_row", F.lit(tasks))).otherwise(0)).coalesce(tasks)
        self.packed = dealt.sortWithinPartitions("_row").checkpoint(eager=True)
        self.few_times = self.packed.select(*keys, "_t").distinct().count() * len(lasso or [0]) <= SENT_TIMES
        self.key_fields = [*([T.StructField("penalty", T.DoubleType())] if lasso else []), *[packed.schema[k] for k in keys]]
        self.scale: dict[Key, tuple[np.ndarray, np.ndarray]] = {}  # mean and sd of each key's covariates

    def _sum(self, rows: DataFrame, add: Callable[[_Sums, Key, pd.DataFrame, np.ndarray], None], cell: list[T.StructField] | None = None) -> DataFrame:
        """Rows (keys..., cell..., _top, _vec) of what ``add`` puts for each key's rows, summed over all tasks.

        A task keeps one vector per cell over all of its batches; cells then meet by their hash. Rows without a
        penalty count for the keys of all penalties.
        """
        scale, held = self.scale, [k for k in self.keys if k in rows.columns]
        prefixes = [()] if held == self.keys else [(float(p),) for p in self.lasso]
        fields = [*self.key_fields, *(cell or [])]
        by, schema = [f.name for f in fields], T.StructType([*fields, T.StructField("_top", T.DoubleType()), T.StructField("_vec", T.ArrayType(T.DoubleType()))])

        partial = T.StructType([*schema.fields, T.StructField("_task", T.IntegerType())])

        def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = _Sums()
            for pdf in batches:
                for found, part in pdf.groupby(held, sort=False):
                    x, found = np.vstack(part["_x"].to_numpy()), [(*prefix, *found) for prefix in prefixes]
                    if found[0] in scale:  # the same under every penalty
                        x = (x - scale[found[0]][0]) / scale[found[0]][1]
                    for key in found:
                        add(sums, key, part, x)
            yield sums.frame(schema.names).assign(_task=TaskContext.get().partitionId())

        def reduce_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = _Sums()
            for pdf in batches:
                for *found, top, vector, _ in pdf.itertuples(index=False, name=None):
                    sums.put(tuple(None if k != k else k for k in found), np.asarray(vector), top)
            yield sums.frame(schema.names)

        partials = rows.mapInPandas(reduce_rows, partial).repartition(*by).sortWithinPartitions("_task")
        return partials.mapInPandas(reduce_cells, schema)

    def _by_key(self, sums: DataFrame) -> dict[Key, np.ndarray]:
        return {tuple(r[k] for k in self.keys): np.array(r["_vec"]) for r in sums.collect()}

    # -------------------------------------------------------------- passes
    def standardise(self) -> dict[Key, tuple[int, int, np.ndarray, np.ndarray]]:
        """Rows, events, means and sds of each key; later passes see standardised covariates."""

        def totals(sums, key, part, x):
            sums.put(key, np.concatenate([[len(x), part["_e"].sum()], x.sum(axis=0)]))

        found = self._by_key(self._sum(self.packed, totals))
        self.scale = {k: (v[2:] / v[0], np.ones(len(v) - 2)) for k, v in found.items()}
        squares = self._by_key(self._sum(self.packed, lambda sums, key, part, x: sums.put(key, (x**2).sum(axis=0))))
        out = {k: (int(v[0]), int(v[1]), self.scale[k][0], spread(squares[k], int(v[0]), self.scale[k][0])) for k, v in found.items()}
        self.scale = {k: (mean, np.where(sd > 0, sd, 1.0)) for k, (_, _, mean, sd) in out.items()}
        return out

    def evaluate(self, point: Point, power: int = 0) -> tuple[dict, DataFrame]:
        """Log-likelihood, largest linear predictor, score and m m' part per key; the (key, time, C, g) table.

        With ``power``, each event's part of the score and the information counts time ** power times.
        """
        keys = self.keys

        def tables(sums, key, part, x):
            if key not in point:
                return
            beta, shift = point[key]
            t, e, eta = part["_t"].to_numpy(float), part["_e"].to_numpy(float), x @ beta
            with np.errstate(over="ignore", under="ignore"):
                w = np.exp(eta - shift)
            times, _, a0, d0, d, a1, d1 = _per_time(t, e, x, w, x.shape[1])
            for time, vector in zip(times, np.column_stack([d, a0, d0, a1, d1])):
                sums.put((*key, float(time)), vector)
            sums.put((*key, None), np.concatenate([[eta[e > 0].sum()], (x[e > 0] * t[e > 0, None] ** power).sum(axis=0)]), float(eta.max()))

        fields = [T.StructField(n, T.DoubleType()) for n in ("_time", "_c", "_g")]
        schema = T.StructType([*self.key_fields, *fields, T.StructField("_vec", T.ArrayType(T.DoubleType()))])

        def efron(pdf: pd.DataFrame) -> pd.DataFrame:
            key = tuple(pdf[k].iloc[0] for k in keys)
            whole = pdf[pdf["_time"].isna()].iloc[0]
            rows = pdf[pdf["_time"].notna()].sort_values("_time")
            p = len(whole["_vec"]) - 1
            d, a0, d0, a1, d1 = np.split(np.vstack(rows["_vec"].to_numpy()), [1, 2, 3, 3 + p], axis=1)
            with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
                log_phi, c, g, correction, mm = efron_from_tables(a0[:, 0], d0[:, 0], d[:, 0], a1, d1, rows["_time"].to_numpy(float) ** power)
            loglik = whole["_vec"][0] - log_phi - point[key][1] * d.sum()
            summary = np.concatenate([[loglik, whole["_top"]], whole["_vec"][1:] - correction, mm.ravel()])
            out = [(*key, None, None, None, summary.tolist())]
            out += [(*key, *row, None) for row in zip(rows["_time"], np.cumsum(c), g)]
            return pd.DataFrame(out, columns=schema.names)

        cells = self._sum(self.packed, tables, fields[:1])
        terms = cells.groupBy(*keys).applyInPandas(efron, schema).checkpoint(eager=True)
        found = {}
        for key, v in self._by_key(terms.filter("_time IS NULL")).items():
            p = len(point[key][0])
            found[key] = v[0], v[1], v[2 : 2 + p], v[2 + p :].reshape(p, p)
        return found, terms.filter("_time IS NOT NULL").select(*keys, F.col("_time").alias("_t"), "_c", "_g")

    def gram(self, point: Point, times: DataFrame) -> dict[Key, np.ndarray]:
        """Sum of w (C(T) - e g(T)) x x' per key."""

        def products(sums, key, part, x):
            if key in point:
                beta, shift = point[key]
                weight = np.exp(x @ beta - shift) * (part["_c"].to_numpy(float) - part["_e"].to_numpy(float) * part["_g"].to_numpy(float))
                sums.put(key, ((x * weight[:, None]).T @ x).ravel())

        # Sent to the rows, the few weights leave the wide rows where they are in every pass, and in their order.
        if self.few_times:
            weighted = self.packed.join(F.broadcast(times), [*self.row_keys, "_t"])
        else:
            weighted = self.packed.join(times, [*self.row_keys, "_t"]).sortWithinPartitions("_row")
        found = self._by_key(self._sum(weighted, products))
        return {k: v.reshape(len(point[k][0]), -1) for k, v in found.items()}

    # -------------------------------------------------------------- Newton loop
    def fit(self, max_iter: int = MAX_ITER) -> list[dict]:
        state = {}
        for key, (n, events, mean, sd) in self.standardise().items():
            status = "no_events" if events == 0 else "singular" if self.ridge == 0 and not self.lasso and np.any(sd == 0) else None
            penalty = self.ridge / self.scale[key][1] ** 2  # of the coefficients in the covariates' own units
            lasso = n * key[0] / self.scale[key][1] if self.lasso else np.zeros(len(mean))
            state[key] = {"lasso": lasso, "subjects": n, "events": events, "mean": mean, "status": status, "penalty": penalty, "beta": np.zeros(len(mean)),
                          "step": np.zeros(len(mean)), "ll": -np.inf, "shift": 0.0, "iterations": 0, "loglik_null": None, "converged": False}
        for it in range(max_iter + 1):
            trying = {k for k, s in state.items() if s["status"] is None}
            for k in trying:
                state[k]["iterations"] = it
            for halving in range(41):
                if not trying:
                    break
                point = {k: (state[k]["beta"] + state[k]["step"], state[k]["shift"]) for k in trying}
                terms, times = self.evaluate(point)
                taken = {}
                for k, (ll, top, score, mm) in terms.items():
                    s, beta = state[k], point[k][0]
                    ll -= 0.5 * float(s["penalty"] @ beta**2) + float(s["lasso"] @ np.abs(beta))
                    if np.isfinite(ll) and ll >= s["ll"] - 1e-12 * abs(s["ll"] if it else 0.0):
                        s["converged"] = it > 0 and bool(np.max(np.abs(s["step"])) < STEP_TOL or abs(ll - s["ll"]) < 1e-14 * max(1.0, abs(s["ll"])))
                        s.update(beta=beta, ll=ll, score=score - s["penalty"] * beta, mm=mm, shift=top)
                        taken[k] = point[k]
                    else:
                        s["step"] = s["step"] / 2
                for k, gram in (self.gram(taken, times) if taken else {}).items():
                    state[k]["info"] = gram - state[k]["mm"] + np.diag(state[k]["penalty"])
                trying -= set(taken)
            for k, s in state.items():
                if s["status"] is None:
                    if it == 0:
                        s["loglik_null"] = s["ll"]
                    if k in trying or not np.all(np.isfinite(s["beta"])):
                        s["status"] = "not_converged"
                    elif s["converged"]:
                        s["status"] = "ok"
                    elif self.lasso:
                        s["step"] = lasso_step(s["info"], s["score"], s["beta"], s["lasso"])
                    elif is_singular(s["info"], s["events"]):
                        s["status"] = "singular"
                    else:
                        s["step"] = np.linalg.solve(s["info"], s["score"])
        return [self._row(k, s) for k, s in state.items()]

    def time_moments(self, model: dict) -> list[tuple[np.ndarray, np.ndarray]]:
        """Score and information at a fitted ``model``, with events weighted by time to the power of 0, 1 and 2."""
        key = tuple(model[k] for k in self.keys)
        point = {key: (np.array(model["coef"]) * self.scale[key][1], 0.0)}
        moments = []
        for power in range(3):
            terms, times = self.evaluate(point, power)
            moments.append((terms[key][2], self.gram(point, times)[key] - terms[key][3]))
        return moments

    def _row(self, key: Key, s: dict) -> dict:
        """The model of one key, its estimates in the covariates' own units."""
        row = dict(zip(self.keys, key)) | {"mean": s["mean"].tolist(), "status": s["status"] or "not_converged"}
        row |= {n: s[n] for n in ("subjects", "events", "iterations")} | {"loglik_null": None if s["loglik_null"] is None else float(s["loglik_null"])}
        if row["status"] != "ok":
            return row
        sd = self.scale[key][1]
        coef = s["beta"] / sd
        se = None if self.lasso else (np.sqrt(np.clip(np.diag(np.linalg.inv(s["info"])), 0.0, None)) / sd).tolist()
        return row | {"coef": coef.tolist(), "se": se, "offset": float(s["mean"] @ coef), "loglik": float(s["ll"])}

    def models(self) -> DataFrame:
        """One row per key with the fields of ``cox.MODEL_FIELDS``."""
        schema = T.StructType([*self.key_fields, *MODEL_FIELDS])
        return self.spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in self.fit()], schema)
