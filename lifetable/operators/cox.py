"""Cox proportional-hazards regression with Efron ties, fitted per key.

``fit_models`` fits every key (a fold, a stratum) by Newton-Raphson with step halving over sums that
Spark adds up per distinct time, whatever the number of rows; see ``cox_distributed``. ``fit_cox`` is
the same fit on arrays, for replicates that a task refits many times. Both standardise covariates
first and share one rule for singular fits, so the units of a covariate decide nothing.

Status: 'ok', 'no_events', 'singular' (a constant or collinear covariate, or one that does not vary
among subjects at risk) or 'not_converged'; estimates are null unless 'ok'.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_ITER = 100
STEP_TOL = 1e-9
COND_LIMIT = 1e13  # of the information matrix of standardised covariates
SLOTS = 1 << 16  # events whose Efron terms are held at a time
FLAT = 1e-10  # information per event below which a standardised covariate tells nothing


def spread(squares: np.ndarray, n: int, mean: np.ndarray) -> np.ndarray:
    """Standard deviations from sums of squared deviations; 0 where only rounding varies."""
    sd = np.sqrt(squares / max(n, 1))
    return np.where(sd > 1e-12 * np.abs(mean), sd, 0.0)


def is_singular(info: np.ndarray, events: int) -> bool:
    """Whether the information matrix of standardised covariates decides no unique estimate."""
    return not np.all(np.isfinite(info)) or bool(np.any(np.diag(info) <= FLAT * events)) or np.linalg.cond(info) > COND_LIMIT


@dataclass
class CoxResult:
    coef: np.ndarray | None
    se: np.ndarray | None
    loglik: float | None
    loglik_null: float | None
    status: str
    iterations: int


def efron_from_tables(a0, d0, d, a1, d1, weights=None):
    """Efron terms from per-distinct-time sums (times ascending).

    a0, a1: sums of w and w x over subjects with that time; d0, d1: the same over events;
    d: event counts. Returns (sum of ln phi over all event slots, c, g, score correction, the
    m m' part of the information) where c = sum 1/phi and g = sum (l/d)/phi per time. ``weights`` gives
    each time's terms, but for ln phi, a weight.
    """
    nt = len(a0)
    d = np.asarray(d, dtype=np.int64)
    s0 = np.cumsum(a0[::-1])[::-1]
    s1 = np.cumsum(a1[::-1], axis=0)[::-1]
    upto, log_phi = np.cumsum(d), 0.0
    c, g, q0, q1, q2 = sums = np.zeros((5, nt))
    for low in range(0, int(d.sum()), SLOTS):
        slot = np.arange(low, min(low + SLOTS, upto[-1]))
        rep = np.searchsorted(upto, slot, side="right")
        frac = (slot - (upto - d)[rep]) / d[rep]
        phi = s0[rep] - frac * d0[rep]
        log_phi += float(np.log(phi).sum())
        weight = 1.0 if weights is None else weights[rep]
        for total, term in zip(sums, (1 / phi, frac / phi, 1 / phi**2, frac / phi**2, frac**2 / phi**2)):
            total += np.bincount(rep, weights=weight * term, minlength=nt)
    correction = (c[:, None] * s1 - g[:, None] * d1).sum(axis=0)
    has = d > 0
    s1h, d1h = s1[has], d1[has]
    cross = (s1h * q1[has, None]).T @ d1h
    mm = (s1h * q0[has, None]).T @ s1h - cross - cross.T + (d1h * q2[has, None]).T @ d1h
    return log_phi, c, g, correction, mm


def _per_time(t, e, X, w, p):
    ts, inv = np.unique(t, return_inverse=True)
    nt = len(ts)
    ev = e.astype(bool)
    a0 = np.bincount(inv, weights=w, minlength=nt)
    d0 = np.bincount(inv, weights=w * ev, minlength=nt)
    d = np.bincount(inv, weights=ev.astype(float), minlength=nt).astype(np.int64)
    # Per-time sums of w x and of w x over events: every distinct time has at least one row, so
    # segment sums over the rows sorted by time are exact (and far faster than np.add.at).
    order = np.argsort(inv, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(inv[order]) != 0])
    wx = w[:, None] * X
    a1 = np.add.reduceat(wx[order], starts, axis=0)
    d1 = np.add.reduceat((wx * ev[:, None])[order], starts, axis=0)
    return ts, inv, a0, d0, d, a1, d1


def efron_terms(t: np.ndarray, e: np.ndarray, X: np.ndarray, beta: np.ndarray, hessian: bool = True):
    """Log partial likelihood, score and observed information at ``beta`` (Efron ties)."""
    n, p = X.shape
    eta = X @ beta
    shift = float(eta.max()) if n else 0.0
    w = np.exp(eta - shift)
    ev = e.astype(bool)
    ts, inv, a0, d0, d, a1, d1 = _per_time(t, e, X, w, p)
    log_phi, c, g, correction, mm = efron_from_tables(a0, d0, d, a1, d1)
    loglik = float(eta[ev].sum() - log_phi - shift * int(d.sum()))
    score = X[ev].sum(axis=0) - correction
    if not hessian:
        return loglik, score, None
    weight = w * (np.cumsum(c)[inv] - ev * g[inv])
    info = (X * weight[:, None]).T @ X - mm
    return loglik, score, info


def fit_cox(t: np.ndarray, e: np.ndarray, X: np.ndarray, ridge: float = 0.0, max_iter: int = MAX_ITER) -> CoxResult:
    """Maximise the Efron partial likelihood (optionally with an L2 ``ridge`` penalty)."""
    t = np.asarray(t, dtype=float)
    e = np.asarray(e, dtype=float)
    X = np.asarray(X, dtype=float).reshape(len(t), -1)
    n, p = X.shape
    if n == 0 or e.sum() == 0:
        return CoxResult(None, None, None, None, "no_events", 0)
    mean = X.mean(axis=0)
    sd = spread(((X - mean) ** 2).sum(axis=0), n, mean)
    if ridge == 0 and np.any(sd == 0):
        return CoxResult(None, None, None, None, "singular", 0)
    sd = np.where(sd > 0, sd, 1.0)
    X = (X - mean) / sd
    penalty = ridge / sd**2  # of the coefficients in the covariates' own units
    beta = np.zeros(p)

    def penalised(b):
        ll, u, i = efron_terms(t, e, X, b)
        if ridge:
            ll -= 0.5 * float(penalty @ b**2)
            u = u - penalty * b
            i = i + np.diag(penalty)
        return ll, u, i

    ll, u, info = penalised(beta)
    ll_null = ll
    status = "not_converged"
    it = 0
    for it in range(1, max_iter + 1):
        if is_singular(info, int(e.sum())):
            return CoxResult(None, None, None, ll_null, "singular", it)
        step = np.linalg.solve(info, u)
        new_ll, new_u, new_info = penalised(beta + step)
        halvings = 0
        while (not np.isfinite(new_ll) or new_ll < ll - 1e-12 * abs(ll)) and halvings < 40:
            step /= 2.0
            new_ll, new_u, new_info = penalised(beta + step)
            halvings += 1
        beta = beta + step
        converged = np.max(np.abs(step)) < STEP_TOL or abs(new_ll - ll) < 1e-14 * max(1.0, abs(ll))
        ll, u, info = new_ll, new_u, new_info
        if not np.all(np.isfinite(beta)):
            break
        if converged:
            status = "ok"
            break
    if status != "ok":
        return CoxResult(None, None, None, ll_null, status, it)
    try:
        cov = np.linalg.inv(info)
    except np.linalg.LinAlgError:
        return CoxResult(None, None, None, ll_null, "singular", it)
    se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    return CoxResult(beta / sd, se / sd, ll, ll_null, "ok", it)


MODEL_FIELDS = [
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("se", T.ArrayType(T.DoubleType())),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("offset", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("loglik_null", T.DoubleType()),
    T.StructField("subjects", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("iterations", T.IntegerType()),
]


def fit_models(df: DataFrame, keys: list[str], features: list[str] | str, time: str = "time", event: str = "event", ridge: float = 0.0) -> DataFrame:
    """One model row per key: coef, se, mean (covariate means of the fitting rows), offset
    (mean . coef, so the partial hazard is exp(x . coef - offset)), log-likelihoods, sizes, status.

    ``features`` is a list of numeric columns or the name of one array<double> column, whose length
    may differ between keys.
    """
    from lifetable.operators.cox_distributed import DistributedCox

    x = F.col(features) if isinstance(features, str) else F.array(*[F.col(c).cast("double") for c in features])
    if not keys:
        return fit_models(df.withColumn("_all", F.lit(0)), ["_all"], features, time, event, ridge).drop("_all")
    packed = df.select(*keys, F.col(time).cast("double").alias("_t"), F.col(event).cast("double").alias("_e"), x.alias("_x"))
    return DistributedCox(packed, keys, ridge).models()


def coefficient_table(models: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Long coefficients: keys..., covariate, coef, se, hazard_ratio, plus fit columns."""
    idx = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(n).alias("covariate")) for i, n in enumerate(names)])
    x = models.select("*", F.inline(idx))
    coef = F.when(F.col("status") == "ok", F.element_at("coef", F.col("i") + 1))
    se = F.when(F.col("status") == "ok", F.element_at("se", F.col("i") + 1))
    return x.select(
        *keys, "covariate", coef.alias("coef"), se.alias("se"), F.exp(coef).alias("hazard_ratio"),
        F.when(F.col("status") == "ok", F.col("loglik")).alias("loglik"), "loglik_null", "subjects", "events", "status",
    )


def linear_predictor(x: str, coef: str):
    """x . coef for two array<double> columns, evaluated on the JVM."""
    return F.aggregate(F.zip_with(F.col(x), F.col(coef), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
