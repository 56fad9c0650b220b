"""Analyses that compare gradings, dates and cohorts: which grading predicts survival better, how the grade
comparison stood each year, and whether a trained risk model holds on another cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetable.functions.grades import GRADE_GROUPS, grade_score, group_score, who_grade
from lifetable.operators import cohort as C
from lifetable.operators.concordance import concordance_index
from lifetable.operators.curves import survival_at
from lifetable.operators.features import PATTERN_FEATURES, tile_feature_table
from lifetable.operators.followups import load_year, yearly_states
from lifetable.operators.frames import attach
from lifetable.operators.logrank import logrank_test
from lifetable.operators.resampling import concordance_difference
from lifetable.operators.risk_models import RiskModel, train_risk_model
from lifetable.plans.common import declared_groups, literal_rows, zero_fill
from lifetable.plans.modeling import RISK_GROUPS
from lifetable.session import scratch_path
from lifetable.sources.tables import Tables, nan_to_null, table_path


def grading_scheme_difference(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 42) -> DataFrame:
    """Concordance of the reported and of the share-derived grade with five-year survival, and the
    difference with its 95% bootstrap interval, on the same subjects."""
    graded = C.graded_cohort(Tables(spark, data_dir).patients(), keep=C.SHARE_COLUMNS)
    rows = graded.select("time", "event", grade_score("grade").alias("reported"), group_score(who_grade()).alias("derived"))
    found = concordance_difference(rows, "reported", "derived", replicates, seed)
    row = (found["subjects"], found["first"], found["second"], found["difference"], int(replicates), found["lower"], found["upper"])
    return literal_rows(spark, [row], "subjects bigint, c_reported double, c_derived double, difference double, replicates int, ci_lower double, ci_upper double")


def followup_data_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-year grade comparison as it stood at the end of each year in which follow-ups arrived.

    Later arrivals change no earlier year. A subject is one row for each year its state lasted, and these
    rows are counted before they are shuffled.
    """
    t = Tables(spark, data_dir)
    years = t.followups().agg(F.min(load_year()).alias("first"), F.max(load_year()).alias("last"))
    graded = C.with_grade(C.distinct_subjects(t.patients().select("SAMPLE_ID", "grade"))).select("SAMPLE_ID", "grp")
    states = attach(C.censor_at_horizon(yearly_states(t.followups())).join(graded, "SAMPLE_ID"), years)
    known = states.select("grp", "time", "event", F.explode(F.sequence("since", F.coalesce(F.col("until") - 1, F.col("last")))).alias("year"))
    tests = logrank_test(known, ["year"], "grp", GRADE_GROUPS)
    groups = range(len(GRADE_GROUPS))
    tests = tests.select(
        "year", sum((F.col(f"N{i}") for i in groups), F.lit(0)).cast("bigint").alias("subjects"), sum((F.col(f"O{i}") for i in groups), F.lit(0)).cast("bigint").alias("events"),
        F.col("statistic").alias("logrank_statistic"), F.when(F.col("statistic").isNotNull(), F.col("df")).alias("logrank_df"), F.col("p_value").alias("logrank_p"),
    )
    every = years.filter("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("year"))
    return zero_fill(every.join(tests, "year", "left"), ["subjects", "events"])


# ---------------------------------------------------------------- a locked model on another cohort

def ready_made_cohort(spark: SparkSession, data_dir: str, features: list[str]) -> DataFrame:
    """(SAMPLE_ID, features..., time, event) of the cohort whose features come ready-made, cleaned as for models."""
    return C.cv_cohort(nan_to_null(spark.read.parquet(table_path(data_dir, "marker_features"))), keep=features)


def score_subjects(model: RiskModel, features: DataFrame, path: str) -> DataFrame:
    """Write (SAMPLE_ID, score, risk_group) of every row of ``features`` to ``path`` and read it back."""
    scored = features.select("SAMPLE_ID", model.score().alias("score")).withColumn("risk_group", model.risk_group())
    scored.write.mode("overwrite").parquet(path)
    return features.sparkSession.read.parquet(path)


def external_validation(spark: SparkSession, data_dir: str, folder: str | None = None, features: list[str] | None = None) -> DataFrame:
    """The risk model trained on the ready-made feature table and tested, unchanged, on the tile cohort.

    ``folder`` receives the ``model`` and the ``scores`` of every subject with tiles, with or without an outcome.
    The test reads both back, so it sees nothing that a later user of the model would not have.
    """
    features, folder = features or PATTERN_FEATURES, (folder or scratch_path(spark, "external_validation")).rstrip("/")
    train_risk_model(ready_made_cohort(spark, data_dir, features), features).save(spark, f"{folder}/model")
    t = Tables(spark, data_dir)
    scores = score_subjects(RiskModel.load(spark, f"{folder}/model"), tile_feature_table(t.tiles()), f"{folder}/scores")
    target = C.cv_cohort(t.patients()).join(scores, "SAMPLE_ID").filter("score IS NOT NULL").withColumn("_k", F.lit(0))
    groups = survival_at(target, ["risk_group"], 60.0, groups=declared_groups(spark, RISK_GROUPS, "risk_group"))
    test = logrank_test(target, ["_k"], "risk_group", RISK_GROUPS).select(F.col("statistic").alias("logrank_statistic"), F.col("p_value").alias("logrank_p"))
    return attach(attach(groups, concordance_index(target, [], "score").select("c_index")), test).select(
        "risk_group", "subjects", "events", F.col("survival").alias("survival_60"), "c_index", "logrank_statistic", "logrank_p"
    )
