"""lifetable: survival analysis on Spark DataFrames.

Cohort cleaning and censoring, grading rules, tile feature roll-ups, Kaplan-Meier curves with
confidence bands and at-risk tables, log-rank tests, Harrell's concordance index, Cox
proportional-hazards regression, cross-validation with risk grouping and permutation tests.
Every operator takes and returns Spark DataFrames and keeps its core work on the cluster.
"""

__all__ = ["session"]
