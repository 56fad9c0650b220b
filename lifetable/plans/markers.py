"""What the risk model adds: to the reported grade, and against simpler markers on the same held-out subjects.

Both analyses use the cohort whose features come ready-made. Its folds A and B validate each other: a fold's
subjects are scored by the model, and split at the median, of the other fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetable.functions.grades import GRADE_GROUPS, grade_score, group_score, known_grade, recode_grade, who_grade
from lifetable.functions.stats import chi2_sf
from lifetable.operators import cohort as C
from lifetable.operators.concordance import concordance_index
from lifetable.operators.cox import fit_models
from lifetable.operators.curves import Z95
from lifetable.operators.features import PATTERN_FEATURES, SHARE_FEATURES
from lifetable.operators.frames import attach
from lifetable.operators.logrank import logrank_test
from lifetable.operators.quantiles import exact_quantiles
from lifetable.plans.common import literal_rows, zero_fill
from lifetable.plans.modeling import RISK_GROUPS, cross_validate, frozen, scaled_design
from lifetable.sources.tables import nan_to_null, table_path

FOLDS = ["A", "B"]


def fold_members(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    """(fold, role, SAMPLE_ID, keep..., time, event): every subject as val of its own fold and train of the other."""
    table = nan_to_null(spark.read.parquet(table_path(data_dir, "marker_features"))).filter(F.col("fold").isin(FOLDS))
    rows = C.cv_cohort(table.withColumnRenamed("fold", "own"), keep=["own", "grade", *keep])
    both = rows.withColumn("fold", F.explode(F.array(*[F.lit(f) for f in FOLDS])))
    return both.withColumn("role", F.when(F.col("own") == F.col("fold"), "val").otherwise("train")).drop("own")


def model_risks(members: DataFrame, features: list[str]) -> tuple[DataFrame, bool]:
    """(fold, role, SAMPLE_ID, time, event, risk) with the log of each fold's partial hazard, and whether all folds were fitted."""
    design = scaled_design(members.select("fold", "role", "SAMPLE_ID", "time", "event", *features), features, ["fold"])
    cv = cross_validate(design, features)
    risks = cv.scored.select("fold", "role", "SAMPLE_ID", "time", "event", F.log("score").alias("risk"))
    return frozen(risks), cv.models.filter("status = 'ok'").count() == len(FOLDS)


def held_out_groups(risks: DataFrame, keys: list[str]) -> DataFrame:
    """The val rows of ``risks`` with ``risk_group``, split at the median risk of their fold's train rows."""
    cutoffs = exact_quantiles(risks.filter("role = 'train'"), keys, "risk", {"cutoff": 0.5}).select(*keys, "cutoff")
    val = risks.filter("role = 'val'").join(F.broadcast(cutoffs), keys)
    return val.withColumn("risk_group", F.when(F.col("risk") >= F.col("cutoff"), "High").otherwise("Low"))


def independent_prognostic_value(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    """Cox models of survival on the held-out risk group and on the reported grade, each alone and both together.

    If the risk group keeps its hazard ratio beside the grade, it tells something that the grade does not.
    """
    features = features or PATTERN_FEATURES
    members = frozen(fold_members(spark, data_dir, features))
    risks, fitted = model_risks(members, features)
    graded = members.filter("role = 'val'").select("SAMPLE_ID", "time", "event", grade_score(known_grade("grade")).cast("double").alias("grade_score")).filter("grade_score IS NOT NULL")
    high = held_out_groups(risks, ["fold"]).select("SAMPLE_ID", (F.col("risk_group") == "High").cast("double").alias("high_risk"))
    pooled = frozen(graded.join(high, "SAMPLE_ID", "left"))
    fits = {"high_risk": ["high_risk"], "grade_score": ["grade_score"], "both": ["high_risk", "grade_score"]}
    possible = {name: covariates for name, covariates in fits.items() if fitted or "high_risk" not in covariates}
    designs = F.array(*[F.struct(F.lit(name).alias("fit"), F.array(*covariates).alias("x")) for name, covariates in possible.items()])
    models = fit_models(pooled.select("time", "event", F.inline(designs)), ["fit"], "x").filter("status = 'ok'")
    estimates = models.select("fit", F.posexplode(F.arrays_zip("coef", "se")).alias("place", "estimate")).select("fit", "place", "estimate.*")
    rows = [("adjusted" if len(c) > 1 else "alone", covariate, name, k) for name, c in fits.items() for k, covariate in enumerate(c)]
    grid = literal_rows(spark, rows, "model string, covariate string, fit string, place int")
    sizes = pooled.agg(F.count(F.lit(1)).alias("subjects"), F.count_if(F.col("event") == 1).alias("events"))
    limit = F.lit(Z95) * F.col("se")
    return attach(grid.join(estimates, ["fit", "place"], "left"), sizes).select(
        "model", "covariate", "subjects", "events", "coef", F.exp("coef").alias("hazard_ratio"),
        F.exp(F.col("coef") - limit).alias("ci_lower"), F.exp(F.col("coef") + limit).alias("ci_upper"),
        chi2_sf(F.pow(F.col("coef") / F.col("se"), 2), F.when(F.col("coef").isNotNull(), 1)).alias("p_value"),
    )


def marker_benchmark(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    """Held-out concordance and group separation of the risk model, of lymphocyte scores and of both gradings."""
    features = features or PATTERN_FEATURES
    scores = ["avg_TILs", "avg_sTILs", *SHARE_FEATURES]
    members = fold_members(spark, data_dir, list(dict.fromkeys([*features, *scores]))).withColumn("grade", known_grade("grade"))
    members = frozen(members.dropna(subset=["grade", *scores]))
    derived = who_grade(*SHARE_FEATURES)
    markers = {"TILs": (-F.col("avg_TILs"), None), "sTILs": (-F.col("avg_sTILs"), None), "grade": (grade_score("grade"), recode_grade("grade")), "who_grade": (group_score(derived), derived)}
    long = members.select("fold", "role", "SAMPLE_ID", "time", "event", F.inline(F.array(*[
        F.struct(F.lit(name).alias("marker"), risk.cast("double").alias("risk"), F.lit(None).cast("string").alias("grp") if grp is None else grp.alias("grp"))
        for name, (risk, grp) in markers.items()
    ])))
    risks, fitted = model_risks(members, features)
    if fitted:
        long = long.unionByName(risks.withColumns({"marker": F.lit("model"), "grp": F.lit(None).cast("string")}))
    long = frozen(long)
    val = long.filter("role = 'val'")
    c = concordance_index(val, ["marker", "fold"], "risk").groupBy("marker").agg(F.when(F.count("c_index") == len(FOLDS), F.avg("c_index")).alias("c_index"))
    split = logrank_test(held_out_groups(long.filter("grp IS NULL"), ["marker", "fold"]), ["marker"], "risk_group", RISK_GROUPS)
    graded = logrank_test(val.filter("grp IS NOT NULL"), ["marker"], "grp", GRADE_GROUPS)
    result = ["marker", F.col("statistic").alias("logrank_statistic"), F.when(F.col("statistic").isNotNull(), F.col("df")).alias("logrank_df"), F.col("p_value").alias("logrank_p")]
    tests = split.select(*result).union(graded.select(*result))
    subjects = members.filter("role = 'val'").agg(F.count(F.lit(1)).alias("subjects"))
    grid = attach(literal_rows(spark, [("model",), *[(m,) for m in markers]], "marker string"), subjects)
    return zero_fill(grid.join(c, "marker", "left").join(tests, "marker", "left"), ["subjects"]).select("marker", "subjects", "c_index", "logrank_statistic", "logrank_df", "logrank_p")
