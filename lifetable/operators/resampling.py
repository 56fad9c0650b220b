"""Bootstrap of the difference between two concordance indices, on counts instead of subjects.

A concordance index only depends on how many subjects share a time, an event flag and both risks. So the
cohort is counted once into such cells, and a resample draws new counts for them (a multinomial draw of as
many subjects as there are). A resample costs the same for a cohort of any size; the number of cells
follows from the distinct times and risk levels. Each resample has a generator of its own, so a seed gives one
result under any partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.session import ship_library


def concordance_of_counts(events: np.ndarray, censored: np.ndarray) -> float | None:
    """Harrell's C from counts per (ascending distinct time, ascending risk level); None without comparable pairs."""
    everyone = events + censored
    # Whom an event outlasts: all later times, and those censored at its own.
    later = np.cumsum(everyone[::-1], axis=0)[::-1] - everyone + censored
    below = np.cumsum(later, axis=1) - later
    comparable = int((events.sum(axis=1) * later.sum(axis=1)).sum())
    return float(((events * below).sum() + 0.5 * (events * later).sum()) / comparable) if comparable else None


class RiskCells:
    """Counts of subjects per time, event flag and two risks (``first``, ``second``)."""

    def __init__(self, rows: DataFrame, first: str, second: str):
        cells = rows.groupBy(F.col("time").alias("t"), (F.col("event") == 1).alias("e"), F.col(first).alias("a"), F.col(second).alias("b")).count()
        table = cells.toPandas().sort_values(["t", "e", "a", "b"])
        self.counts = table["count"].to_numpy(dtype=np.int64)
        self.event = table["e"].to_numpy(dtype=bool)
        times, self.time = np.unique(table["t"], return_inverse=True)
        self.shape, self.levels = len(times), []
        for risk in ("a", "b"):
            levels, place = np.unique(table[risk], return_inverse=True)
            self.levels.append((len(levels), place))

    def concordances(self, counts: np.ndarray) -> list[float | None]:
        """C of both risks if the cells held ``counts``."""
        out = []
        for n, place in self.levels:
            sums = [np.zeros((self.shape, n), dtype=np.int64) for _ in range(2)]
            for table, rows in zip(sums, (self.event, ~self.event)):
                np.add.at(table, (self.time[rows], place[rows]), counts[rows])
            out.append(concordance_of_counts(*sums))
        return out


def concordance_difference(rows: DataFrame, first: str, second: str, replicates: int, seed: int, level: float = 0.95) -> dict:
    """subjects, C of both risks, their difference and its percentile interval over ``replicates`` resamples.

    ``rows`` has time, event and the two risk columns, none of them null.
    """
    spark = rows.sparkSession
    ship_library(spark)
    cells = RiskCells(rows, first, second)
    n = int(cells.counts.sum())
    a, b = cells.concordances(cells.counts)
    result = {"subjects": n, "first": a, "second": b, "difference": None if a is None else a - b, "lower": None, "upper": None}
    if a is None:
        return result

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for rep in pdf["id"]:
                drawn = cells.concordances(np.random.default_rng([seed, rep]).multinomial(n, cells.counts / n))
                found.append(np.nan if drawn[0] is None else drawn[0] - drawn[1])
            yield pd.DataFrame({"difference": found})

    tasks = spark.sparkContext.defaultParallelism
    found = spark.range(0, replicates, 1, min(tasks, replicates)).mapInPandas(resample, "difference double").toPandas()["difference"].dropna()
    if len(found):
        result["lower"], result["upper"] = (float(q) for q in np.quantile(found, [(1 - level) / 2, (1 + level) / 2]))
    return result
