"""Unweighted log-rank tests (two-sample and k-sample), per key.

Per key and pooled distinct time the event table carries each declared group's events and
subjects as columns, so every group's risk set n_g is defined at every pooled time, including
times where the group has no subject. Z and V are plain sums of per-time terms; only the final
quadratic form Z'V+Z is evaluated per key, in closed form for two and three groups and by a
small NumPy pseudo-inverse for more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifetable.functions.stats import chi2_sf
from lifetable.operators.scans import blocked_scan
from lifetable.session import ship_library

_REL_TOL = 1e-12


def _group_time_table(df: DataFrame, keys: list[str], group: str, groups: list[str], time: str, event: str) -> DataFrame:
    aggs = []
    for i, g in enumerate(groups):
        in_g = F.col(group) == F.lit(g)
        aggs.append(F.sum(F.when(in_g & (F.col(event) == 1), 1).otherwise(0)).alias(f"_d{i}"))
        aggs.append(F.sum(F.when(in_g, 1).otherwise(0)).alias(f"_c{i}"))
    return df.filter(F.col(group).isin(groups)).groupBy(*keys, F.col(time).alias("_time")).agg(*aggs)


def logrank_sums(
    df: DataFrame,
    keys: list[str],
    group: str,
    groups: list[str],
    time: str = "time",
    event: str = "event",
    time_block: float | None = None,
) -> DataFrame:
    """Per key: N{i} (size), O{i} (observed events), E{i} (expected), V{i}_{j} (covariance)."""
    k = len(groups)
    gt = _group_time_table(df, keys, group, groups, time, event)
    desc = Window.partitionBy(*keys).orderBy(F.col("_time").desc()).rowsBetween(Window.unboundedPreceding, 0)
    if time_block:
        gt = blocked_scan(gt, keys, "_time", {f"_n{i}": (F.sum, f"_c{i}") for i in range(k)}, time_block, descending=True)
        gt = gt.withColumns({f"_n{i}": F.col(f"_n{i}").cast("double") for i in range(k)})
    else:
        gt = gt.withColumns({f"_n{i}": F.sum(f"_c{i}").over(desc).cast("double") for i in range(k)})
    n = sum((F.col(f"_n{i}") for i in range(k)), F.lit(0.0))
    d = sum((F.col(f"_d{i}") for i in range(k)), F.lit(0.0))
    gt = gt.withColumns({"_n": n, "_d": d})
    w = F.when(F.col("_n") > 1, F.col("_d") * (F.col("_n") - F.col("_d")) / (F.col("_n") - 1)).otherwise(0.0)
    aggs = []
    for i in range(k):
        aggs.append(F.sum(f"_c{i}").cast("bigint").alias(f"N{i}"))
        aggs.append(F.sum(f"_d{i}").cast("bigint").alias(f"O{i}"))
        aggs.append(F.sum(F.when(F.col("_d") > 0, F.col("_d") * F.col(f"_n{i}") / F.col("_n")).otherwise(0.0)).alias(f"E{i}"))
    for i in range(k):
        for j in range(i, k):
            pi = F.col(f"_n{i}") / F.col("_n")
            pj = F.col(f"_n{j}") / F.col("_n")
            term = w * pi * ((F.lit(1.0) if i == j else F.lit(0.0)) - pj)
            aggs.append(F.sum(F.when(F.col("_d") > 0, term).otherwise(0.0)).alias(f"V{i}_{j}"))
    return gt.groupBy(*keys).agg(*aggs)


def _quadratic_closed(k: int):
    """Z'V+Z over the first k-1 groups as a column expression (k = 2 or 3)."""
    if k == 2:
        z0 = F.col("O0") - F.col("E0")
        v = F.col("V0_0")
        return F.when(v > 0, z0 * z0 / v)
    z0 = F.col("O0") - F.col("E0")
    z1 = F.col("O1") - F.col("E1")
    a, b, c = F.col("V0_0"), F.col("V0_1"), F.col("V1_1")
    det = a * c - b * b
    tr = a + c
    full = (c * z0 * z0 - F.lit(2.0) * b * z0 * z1 + a * z1 * z1) / det
    rank1 = (a * z0 * z0 + F.lit(2.0) * b * z0 * z1 + c * z1 * z1) / (tr * tr)
    return F.when(det > F.lit(_REL_TOL) * tr * tr, full).when(tr > 0, rank1)


def _pinv_statistic(pdf: pd.DataFrame, k: int) -> pd.Series:
    out = []
    for _, row in pdf.iterrows():
        z = np.array([row[f"O{i}"] - row[f"E{i}"] for i in range(k - 1)], dtype=float)
        v = np.zeros((k - 1, k - 1))
        for i in range(k - 1):
            for j in range(i, k - 1):
                v[i, j] = v[j, i] = row[f"V{i}_{j}"]
        if not np.any(v):
            out.append(None)
        else:
            out.append(float(z @ np.linalg.pinv(v, rcond=1e-12, hermitian=True) @ z))
    return pd.Series(out, dtype="float64")


def logrank_of_counts(events: np.ndarray, leaving: np.ndarray) -> float | None:
    """The statistic from counts per (ascending distinct time, group) of events and of all who leave the risk set.

    For replicates that are drawn as counts; None where ``logrank_test`` gives null.
    """
    at_risk = np.cumsum(leaving[::-1], axis=0)[::-1].astype(float)
    events, at_risk = events[events.sum(axis=1) > 0], at_risk[events.sum(axis=1) > 0]
    d, n = events.sum(axis=1), at_risk.sum(axis=1)
    share = at_risk / n[:, None]
    w = d * (n - d) / np.maximum(n - 1, 1)
    v = (np.diag(w @ share) - (share * w[:, None]).T @ share)[:-1, :-1]
    z = (events - d[:, None] * share).sum(axis=0)[:-1]
    if (leaving.sum(axis=0) > 0).sum() < 2 or not np.trace(v) > 0:
        return None
    return float(z @ np.linalg.pinv(v, rcond=1e-12, hermitian=True) @ z)


def logrank_test(
    df: DataFrame,
    keys: list[str],
    group: str,
    groups: list[str],
    time: str = "time",
    event: str = "event",
    time_block: float | None = None,
) -> DataFrame:
    """Log-rank test across ``groups`` per key.

    Columns: keys..., groups (present), statistic, df, p_value, and for every declared group i
    N{i}, O{i}, E{i}; V{i}_{j} for the covariance. Statistic and p are null when fewer than two
    groups are present or the variance vanishes. ``time_block`` spreads a key with very many distinct times
    over tasks, in blocks of so many units of time.
    """
    k = len(groups)
    sums = logrank_sums(df, keys, group, groups, time, event, time_block)
    present = sum((F.when(F.col(f"N{i}") > 0, 1).otherwise(0) for i in range(k)), F.lit(0))
    sums = sums.withColumn("groups", present.cast("int"))
    if k in (2, 3):
        stat = _quadratic_closed(k)
        res = sums.withColumn("statistic", F.when(F.col("groups") >= 2, stat))
    else:
        ship_library(df.sparkSession)
        schema = sums.schema.add("statistic", "double")

        def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.copy()
            pdf["statistic"] = _pinv_statistic(pdf, k).values
            pdf.loc[pdf["groups"] < 2, "statistic"] = None
            return pdf

        res = sums.groupBy(*keys).applyInPandas(kernel, schema) if keys else sums.mapInPandas(
            lambda it: (kernel(p) for p in it), schema
        )
    res = res.withColumn("df", (F.col("groups") - 1).cast("int"))
    res = res.withColumn("statistic", F.when(F.col("df") >= 1, F.col("statistic")))
    return res.withColumn("p_value", chi2_sf(F.col("statistic"), F.col("df")))
