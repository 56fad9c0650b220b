"""Exact and approximate quantiles per key.

The exact version interpolates linearly between the order statistics at position q (m - 1),
as pandas does. It numbers each key's values with the distributed ordering of ``splits.positions``
and reads only the two neighbouring ranks, so no key's values are ever held in one buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.operators.frames import attach
from lifetable.operators.splits import positions


def exact_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """keys..., m and one column per name in ``qs`` with that interpolated quantile."""
    base = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    ranked = positions(base, keys, [F.col("_v")])
    counts = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))
    x = ranked.join(F.broadcast(counts), keys) if keys else attach(ranked, counts)
    targets = []
    for name, q in qs.items():
        h = F.lit(float(q)) * (F.col("m") - 1)
        lo = F.floor(h)
        targets.append((name, lo, F.least(lo + 1, F.col("m") - 1), h - lo))
    cond = F.lit(False)
    for _, lo, hi, _ in targets:
        cond = cond | (F.col("pos") == lo) | (F.col("pos") == hi)
    picked = x.filter(cond)
    aggs = [F.first("m").alias("m")]
    for name, lo, hi, frac in targets:
        v_lo = F.max(F.when(F.col("pos") == lo, F.col("_v")))
        v_hi = F.max(F.when(F.col("pos") == hi, F.col("_v")))
        aggs.append((v_lo + F.first(frac) * (v_hi - v_lo)).alias(name))
    return picked.groupBy(*keys).agg(*aggs)


def approx_median(df: DataFrame, keys: list[str], value: str, relative_error: float = 0.001) -> DataFrame:
    """keys..., m and cutoff: a data value whose rank is within ``relative_error`` x m of the
    middle rank, from Spark's mergeable quantile summaries (one pass, bounded memory)."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("m"), F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias("cutoff")
    )
