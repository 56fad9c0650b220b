"""Whether the risk model can be trusted: its absolute predictions, its assumptions, and simpler rules beside it.

All analyses use the cohort whose features come ready-made, with overall survival over five years.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifetable.functions.stats import chi2_sf
from lifetable.operators import cohort as C
from lifetable.operators.concordance import concordance_index
from lifetable.operators.cox import linear_predictor
from lifetable.operators.cox_distributed import DistributedCox
from lifetable.operators.curves import kaplan_meier
from lifetable.operators.cutoffs import best_cutoffs
from lifetable.operators.features import OVERALL_FEATURES, PATTERN_FEATURES, SHARE_FEATURES
from lifetable.operators.logrank import logrank_test
from lifetable.operators.splits import positions
from lifetable.plans.common import literal_rows
from lifetable.plans.markers import FOLDS, fold_members, model_risks
from lifetable.plans.modeling import RISK_GROUPS, frozen, scaled_design
from lifetable.sources.tables import nan_to_null, table_path

TENTHS = 10
PENALTIES = [0.1, 0.05, 0.02, 0.01, 0.005]


def whole_cohort(spark: SparkSession, data_dir: str, features: list[str]) -> DataFrame:
    """(SAMPLE_ID, features..., time, event) of all subjects, whether a fold holds them or not."""
    return C.cv_cohort(nan_to_null(spark.read.parquet(table_path(data_dir, "marker_features"))), keep=features)


def absolute_risks(scored: DataFrame) -> DataFrame:
    """The val rows of (fold, role, time, event, risk) with ``predicted``, their probability of an event by the horizon.

    ``risk`` is the log of the partial hazard. The baseline hazard is Breslow's, from the fold's train rows.
    """
    train = scored.filter("role = 'train'").groupBy("fold", "time").agg(F.sum(F.exp("risk")).alias("hazard"), F.sum("event").alias("deaths"))
    at_risk = F.sum("hazard").over(Window.partitionBy("fold").orderBy(F.col("time").desc()))
    baseline = train.withColumn("at_risk", at_risk).groupBy("fold").agg(F.sum(F.col("deaths") / F.col("at_risk")).alias("baseline"))
    val = scored.filter("role = 'val' AND risk IS NOT NULL").join(F.broadcast(baseline), "fold")
    return val.withColumn("predicted", 1 - F.exp(-F.col("baseline") * F.exp("risk"))).drop("baseline")


def risk_calibration(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    """Predicted and observed five-year death risk of held-out subjects, by tenth of predicted risk.

    Equal predictions share a tenth, so a tenth can be missing. A fold whose model can't be fitted is left out.
    """
    features = features or PATTERN_FEATURES
    risks, _ = model_risks(fold_members(spark, data_dir, features), features)
    predicted = frozen(absolute_risks(risks).select("SAMPLE_ID", "time", "event", "predicted"))
    n = predicted.count()
    # A subject is above a limit if at least that many tenths of all have a lower risk.
    last_below = [-(-k * n // TENTHS) - 1 for k in range(1, TENTHS)]
    ordered = positions(predicted.select("predicted"), [], [F.col("predicted")]) if n else None
    found = {r.pos: r.predicted for r in ordered.filter(F.col("pos").isin(last_below)).collect()} if n else {}
    above = [(F.col("predicted") > F.lit(found[p])).cast("int") for p in last_below] if n else []
    grouped = predicted.withColumn("tenth", sum(above, F.lit(1)))
    observed = kaplan_meier(grouped, ["tenth"]).groupBy("tenth").agg((1 - F.min("survival")).alias("observed_risk"))
    sizes = grouped.groupBy("tenth").agg(F.count("*").alias("subjects"), F.sum("event").alias("events"), F.avg("predicted").alias("predicted_risk"))
    return sizes.join(observed, "tenth").select("tenth", "subjects", "events", "predicted_risk", "observed_risk")


def proportional_hazards_check(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    """Score tests of whether each feature's log hazard ratio changes in proportion to time, and of all together."""
    features = features or PATTERN_FEATURES
    rows = whole_cohort(spark, data_dir, features).withColumns({"fold": F.lit(0), "role": F.lit("train")})
    design = frozen(scaled_design(rows, features, ["fold"]))
    cox = DistributedCox(design.select("fold", F.col("time").alias("_t"), F.col("event").cast("double").alias("_e"), F.col("x").alias("_x")), ["fold"])
    model = next(iter(cox.fit()), {"status": "no_events"})
    ratios, statistics, overall = [None] * len(features), [None] * len(features), None
    if model["status"] == "ok":
        (_, still), (score, mixed), (_, moving) = cox.time_moments(model)
        variance = moving - mixed @ np.linalg.solve(still, mixed)
        ratios = np.exp(model["coef"]).tolist()
        statistics = (score**2 / np.diag(variance)).tolist()
        overall = float(score @ np.linalg.solve(variance, score))
    table = [*zip(features, ratios, statistics, [1] * len(features)), ("GLOBAL", None, overall, len(features))]
    return literal_rows(spark, table, "feature string, hazard_ratio double, statistic double, df int").withColumn("p_value", chi2_sf("statistic", "df"))


def sparse_risk_signature(spark: SparkSession, data_dir: str, features: list[str] | None = None, penalties: list[float] | None = None) -> DataFrame:
    """Coefficients of the risk model under L1 penalties, which leave few features in, and each penalty's held-out concordance.

    Coefficients come from the fit on all subjects, the concordance from fits on either fold judged on the other.
    """
    features, penalties = features or PATTERN_FEATURES, penalties or PENALTIES
    everyone = whole_cohort(spark, data_dir, features).withColumns({"fold": F.lit("all"), "role": F.lit("train")})
    members = fold_members(spark, data_dir, features).select(*everyone.columns).unionByName(everyone)
    design = frozen(scaled_design(members, features, ["fold"]).select("fold", "role", "time", "event", "x"))
    keys = ["penalty", "fold"]
    packed = design.filter("role = 'train'").select("fold", F.col("time").alias("_t"), F.col("event").cast("double").alias("_e"), F.col("x").alias("_x"))
    models = frozen(DistributedCox(packed, ["fold"], lasso=penalties).models().filter("status = 'ok'").select(*keys, "coef"))
    scored = design.filter("role = 'val'").join(F.broadcast(models), "fold").withColumn("risk", linear_predictor("x", "coef"))
    held_out = concordance_index(scored.select(*keys, "time", "event", "risk"), keys, "risk").groupBy("penalty")
    c_index = held_out.agg(F.when(F.count("c_index") == len(FOLDS), F.avg("c_index")).alias("c_index"))
    fits = models.filter("fold = 'all'").select("penalty", "coef")
    names = F.posexplode(F.array(*[F.lit(f) for f in features])).alias("place", "feature")
    grid = literal_rows(spark, [(p,) for p in penalties], "penalty double").select("penalty", names)
    return grid.join(fits, "penalty", "left").join(c_index, "penalty", "left").select("penalty", "feature", F.get("coef", F.col("place")).alias("coef"), "c_index")


def marker_cutoff_search(spark: SparkSession, data_dir: str, markers: list[str] | None = None) -> DataFrame:
    """Each marker's best cutoff in one fold, and how well it separates survival in the other.

    A cutoff picked for its log-rank statistic looks better than it is where it was found; the other fold tells.
    """
    markers = markers or [*OVERALL_FEATURES, *SHARE_FEATURES]
    values = F.array(*[F.struct(F.lit(m).alias("marker"), F.col(m).cast("double").alias("value")) for m in markers])
    members = fold_members(spark, data_dir, markers).select("fold", "role", "time", "event", F.inline(values))
    members = frozen(members.filter("value IS NOT NULL"))
    keys = ["marker", "fold"]
    cutoffs = frozen(best_cutoffs(members.filter("role = 'train'"), keys, "value").withColumnRenamed("statistic", "train_statistic"))
    val = members.filter("role = 'val'").join(F.broadcast(cutoffs), keys)  # a row per marker and fold
    groups = val.withColumn("risk_group", F.when(F.col("value") >= F.col("cutoff"), "High").otherwise("Low"))
    tests = logrank_test(groups, keys, "risk_group", RISK_GROUPS).select(*keys, F.col("N0").alias("high_subjects"), F.col("N1").alias("low_subjects"), "statistic", "p_value")
    grid = literal_rows(spark, [(m, f) for m in markers for f in FOLDS], "marker string, fold string")
    return grid.join(cutoffs, keys, "left").join(tests, keys, "left").select(*keys, "cutoff", "train_statistic", "high_subjects", "low_subjects", "statistic", "p_value")
