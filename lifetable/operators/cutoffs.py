"""The cutoff of a marker that separates survival best, by the log-rank statistic of every possible split.

For each split of a key's subjects at a value, the expected events and their variance are sums over the key's distinct
times that need only the number of low subjects still at risk. Subjects are numbered in ascending order of value and
cut into blocks; every block starts from the counts per time of all earlier blocks and goes on from there. So no task
holds a key, and a split costs one pass over the distinct times, never over the subjects.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifetable.operators.splits import positions
from lifetable.session import ship_library

BLOCK = 16_384
TIE = 1e-9  # statistics this close, relative to the highest, are equal
_STEP = 256  # splits evaluated at once


def _block_splits(block: pd.DataFrame, least_share: float) -> pd.DataFrame:
    """(cutoff, statistic) of the best splits among a block's values, near ties included."""
    grid, rows = block[block["value"].isna()].sort_values("time"), block[block["value"].notna()].sort_values("pos")
    times, alive = grid["time"].to_numpy(), grid["low"].to_numpy(float)
    leaving, dead = grid["n"].to_numpy(float), grid["d"].to_numpy(float)
    n = np.cumsum(leaving[::-1])[::-1]
    expect, weight = dead / n, dead * (n - dead) / np.maximum(n - 1, 1)
    low, low_dead, total = np.cumsum(alive[::-1])[::-1], grid["low_dead"].sum(), n[0]
    values, events, pos = rows["value"].to_numpy(), rows["event"].to_numpy(float), rows["pos"].to_numpy()
    first = np.r_[not values[0] == grid["top"].max(), values[1:] != values[:-1]] if len(values) else np.zeros(0, bool)
    least = least_share * total - 1e-6  # a tenth of 30 is 3, not a little more
    allowed = first & (pos >= least) & (total - pos >= least)
    at = np.searchsorted(times, rows["time"].to_numpy())
    cutoffs, statistics = [], []
    for start in range(0, len(values), _STEP):
        part = slice(start, start + _STEP)
        left = np.cumsum(np.arange(len(times)) <= at[part, None], axis=0, dtype=float)  # low subjects at risk, row by row
        lost = np.cumsum(events[part])
        k = np.flatnonzero(allowed[part])
        if len(k):
            before = np.vstack([np.zeros(len(times)), left])[k] + low
            share = before / n
            z, v = low_dead + np.r_[0.0, lost][k] - before @ expect, (share * (1 - share)) @ weight
            cutoffs.append(values[part][k][v > 0])
            statistics.append(z[v > 0] ** 2 / v[v > 0])
        low, low_dead = low + left[-1], low_dead + lost[-1]
    found = pd.DataFrame({"cutoff": np.concatenate([*cutoffs, []]), "statistic": np.concatenate([*statistics, []])})
    return found[found["statistic"] >= found["statistic"].max() * (1 - TIE)]


def best_cutoffs(df: DataFrame, keys: list[str], value: str, least_share: float = 0.1, block: int = BLOCK) -> DataFrame:
    """keys..., cutoff, statistic: the value whose split into below and not below has the highest log-rank statistic.

    ``df`` has time and event. Either side must hold ``least_share`` of a key's subjects. The smallest of equally good
    cutoffs is taken; a key without any possible split gives no row. Rows without a value are left out.
    """
    ship_library(df.sparkSession)
    rows = df.filter(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("value"), F.col("time").cast("double").alias("time"), F.col("event").cast("int").alias("event"))
    rows = positions(rows, keys, ["value", "time", "event"]).withColumn("block", F.floor(F.col("pos") / block))
    times = rows.groupBy(*keys, "time").agg(F.count("*").alias("n"), F.sum("event").alias("d"))
    blocks = rows.groupBy(*keys).agg(F.max("block").alias("last"))
    cells = rows.groupBy(*keys, "block", "time").agg(F.count("*").alias("low"), F.sum("event").alias("low_dead"), F.max("value").alias("top"))
    grid = times.join(blocks, keys).withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), "last"))).drop("last")
    earlier = Window.partitionBy(*keys, "time").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = grid.join(cells, [*keys, "block", "time"], "left").withColumns({
        "low": F.coalesce(F.sum("low").over(earlier), F.lit(0)), "low_dead": F.coalesce(F.sum("low_dead").over(earlier), F.lit(0)), "top": F.max("top").over(earlier),
    })
    fields = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)

    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        found = _block_splits(pdf, least_share)
        return pd.concat([pdf[keys].iloc[[0] * len(found)].reset_index(drop=True), found.reset_index(drop=True)], axis=1)

    both = rows.unionByName(carried, allowMissingColumns=True)
    splits = both.groupBy(*keys, "block").applyInPandas(best, f"{fields}, cutoff double, statistic double")
    highest = splits.withColumn("_top", F.max("statistic").over(Window.partitionBy(*keys))).filter(F.col("statistic") >= F.col("_top") * (1 - TIE))
    return highest.groupBy(*keys).agg(F.min_by("statistic", "cutoff").alias("statistic"), F.min("cutoff").alias("cutoff"))
