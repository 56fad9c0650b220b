"""Permutation tests: shuffled grade labels, and outcome-shuffled refits of the cross-validated model.

Grade labels are shuffled as counts per time and event, which keeps group sizes and never copies the
cohort; see ``shuffled_logrank``.

Cross-validated replicates refit Cox models: every pass over the rows adds up what all replicates need,
and no task holds a fold; see ``operators.outcome_shuffles``. A seed gives one result under any partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetable.functions.grades import GRADE_GROUPS
from lifetable.operators import cohort as C
from lifetable.operators.frames import attach
from lifetable.operators.logrank import logrank_of_counts, logrank_test
from lifetable.operators.outcome_shuffles import ShuffledFits
from lifetable.operators.splits import permute_outcomes
from lifetable.plans.common import literal_rows
from lifetable.plans.modeling import RISK_GROUPS, cross_validate, cv_members, pattern_design
from lifetable.session import ship_library
from lifetable.sources.tables import Tables

DEFAULT_REPLICATES = 1000
DEFAULT_SEED = 42


def p_values(observed: DataFrame, stats: DataFrame, replicates: int) -> DataFrame:
    """observed (one row: observed_statistic) and stats (rep, statistic, valid) to the p-values:
    share of valid replicates strictly above the observed statistic, and (#>= + 1)/(n_valid + 1)."""
    x = attach(stats.filter(F.col("valid") & F.col("statistic").isNotNull()), observed, ["observed_statistic"]).filter("observed_statistic IS NOT NULL")
    agg = x.groupBy().agg(
        F.count("statistic").cast("bigint").alias("n_valid"),
        F.sum(F.when(F.col("statistic") > F.col("observed_statistic"), 1).otherwise(0)).alias("above"),
        F.sum(F.when(F.col("statistic") >= F.col("observed_statistic"), 1).otherwise(0)).alias("at_least"),
    )
    agg = attach(agg, observed, ["observed_statistic"])
    return agg.select(
        "observed_statistic",
        F.lit(int(replicates)).alias("replicates"),
        "n_valid",
        F.when((F.col("n_valid") > 0) & F.col("observed_statistic").isNotNull(), F.col("above") / F.col("n_valid")).alias("p_value"),
        ((F.coalesce("at_least", F.lit(0)) + 1) / (F.col("n_valid") + 1)).alias("p_adjusted"),
    )


# ---------------------------------------------------------------- grade labels

def shuffled_logrank(cohort: DataFrame, groups: list[str], replicates: int, seed: int, group: str = "grp", batch: int = 25) -> DataFrame:
    """(rep, statistic): the log-rank statistic after shuffling the labels in ``group`` among subjects.

    Who of a time and event cell gets which label decides nothing, only how many do, and a shuffle
    draws these counts from the multivariate hypergeometric distribution. So the cohort is counted once,
    into at most two cells per distinct time, and a replicate costs the same for a cohort of any size
    (up to a billion subjects, where NumPy's draws end). Each replicate has a generator of its own.
    """
    ship_library(cohort.sparkSession)
    counts = [F.count(F.when(F.col(group) == g, 1)).alias(f"_{i}") for i, g in enumerate(groups)]
    cells = cohort.filter(F.col(group).isin(groups)).groupBy("time", (F.col("event") == 1).alias("event")).agg(*counts)
    table = cells.agg(F.sort_array(F.collect_list(F.struct("time", "event", F.array(*[f"_{i}" for i in range(len(groups))]).alias("n")))).alias("cells"))
    table = table.select(F.col("cells.event").alias("event"), F.col("cells.time").alias("time"), F.col("cells.n").alias("n"))
    starts = table.select("*", F.explode(F.sequence(F.lit(0), F.lit(int(replicates) - 1), F.lit(int(batch)))).alias("start"))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                reps = range(row.start, min(row.start + batch, replicates))
                if not len(row.n):
                    yield pd.DataFrame({"rep": reps, "statistic": None})
                    continue
                n, event = np.vstack(row.n), np.asarray(row.event, dtype=bool)
                first = np.unique(row.time, return_index=True)[1]  # cell where each distinct time starts
                found = []
                for rep in reps:
                    dealt = deal_labels(np.random.default_rng([seed, rep]), n.sum(axis=1), n.sum(axis=0))
                    found.append(logrank_of_counts(np.add.reduceat(dealt * event[:, None], first), np.add.reduceat(dealt, first)))
                yield pd.DataFrame({"rep": reps, "statistic": found})

    return starts.repartition(-(-int(replicates) // int(batch)), "start").mapInPandas(draw, "rep int, statistic double")


def deal_labels(rng: np.random.Generator, cells: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Counts (cell, group) of a random deal of ``sizes`` labels to ``cells`` of subjects."""
    left, dealt = cells.copy(), []
    for size in sizes[:-1]:
        dealt.append(rng.multivariate_hypergeometric(left, size, method="marginals"))
        left = left - dealt[-1]
    return np.column_stack([*dealt, left])


def grade_logrank_permutation(spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES, seed: int = DEFAULT_SEED) -> DataFrame:
    """Permutation p of the omnibus grade log-rank statistic."""
    cohort = C.graded_cohort(Tables(spark, data_dir).patients())
    observed = logrank_test(cohort.withColumn("_k", F.lit(0)), ["_k"], "grp", GRADE_GROUPS).select(
        F.col("statistic").alias("observed_statistic")
    )
    stats = shuffled_logrank(cohort, GRADE_GROUPS, replicates, seed).withColumn("valid", F.col("statistic").isNotNull())
    return p_values(observed, stats, replicates)


# ---------------------------------------------------------------- outcome shuffles of the CV model

def permute_outcomes_query(spark: SparkSession, data_dir: str, replicates: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """Outcome pairs shuffled within each fold's train and val sets, per replicate."""
    return permute_outcomes(cv_members(spark, data_dir), replicates, seed)


def replicate_statistics(design: DataFrame, fitted_folds: list[int], replicates: int, seed: int, ridge: float = 0.0) -> DataFrame:
    """(rep, statistic, valid): pooled High/Low log-rank statistic of every outcome-shuffled refit.

    A replicate is valid when all of ``fitted_folds`` (the observed run's) could be refitted. Where the
    observed run fitted no fold, no replicate can be valid, so none is refitted.
    """
    if not fitted_folds:
        return design.sparkSession.range(int(replicates)).select(
            F.col("id").cast("int").alias("rep"), F.lit(None).cast("double").alias("statistic"), F.lit(False).alias("valid")
        )
    stats = ShuffledFits(design, fitted_folds, int(seed), float(ridge)).statistics(int(replicates))
    rows = [(int(r), None if s is None or s != s else float(s), bool(v)) for r, s, v in stats.itertuples(index=False)]
    return design.sparkSession.createDataFrame(rows, "rep int, statistic double, valid boolean")


def _observed(spark: SparkSession, data_dir: str, ridge: float = 0.0):
    design = pattern_design(spark, data_dir).checkpoint(eager=True)
    cv = cross_validate(design, [], ridge=ridge)
    fitted = [r["fold"] for r in cv.models.filter(F.col("status") == "ok").select("fold").collect()]
    observed = cv.pooled_test().select(F.col("statistic").alias("observed_statistic"))
    if not fitted:
        observed = literal_rows(spark, [(None,)], "observed_statistic double")
    return design, fitted, observed


def permutation_test(
    spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES, seed: int = DEFAULT_SEED,
    ridge: float = 0.0,
) -> DataFrame:
    """Permutation p of the pooled cross-validated High/Low log-rank statistic (``ridge`` adds an
    L2 penalty to the observed fit and to every refit)."""
    design, fitted, observed = _observed(spark, data_dir, ridge)
    stats = replicate_statistics(design, fitted, replicates, seed, ridge)
    return p_values(observed, stats, replicates)


def permutation_null_distribution(
    spark: SparkSession, data_dir: str, replicates: int = DEFAULT_REPLICATES, seed: int = DEFAULT_SEED,
    ridge: float = 0.0,
) -> DataFrame:
    """Every replicate's pooled statistic and validity, beside the observed statistic."""
    design, fitted, observed = _observed(spark, data_dir, ridge)
    stats = replicate_statistics(design, fitted, replicates, seed, ridge)
    return attach(stats, observed, ["observed_statistic"])
