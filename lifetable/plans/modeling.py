"""Cross-validated Cox risk model on tile features, and the analyses built on it.

Flow: CV cohort (overall survival, no zero follow-up, censored at five years) -> fold members
from the manifest -> subject features rolled up from tiles -> per-fold standard scaling fitted
on training rows, missing values then 0 -> Efron Cox fit per fold (all folds in parallel) ->
partial hazards exp(x . coef - mean . coef) for train and val -> per-fold cutoff at the exact
interpolated median of training scores -> validation risk groups, C-index and log-rank ->
pooled held-out groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetable.functions.grades import grade_score
from lifetable.functions.stats import general_format
from lifetable.operators import cohort as C
from lifetable.operators.concordance import concordance_index
from lifetable.operators.cox import coefficient_table, fit_models, linear_predictor
from lifetable.operators.curves import at_risk_table, kaplan_meier, survival_at
from lifetable.operators.frames import attach
from lifetable.operators.features import (
    FEATURE_SETS,
    MEASURES,
    OVERALL_FEATURES,
    PATTERN_FEATURES,
    SHARE_FEATURES,
    STATS,
    mean_tils_score,
    tile_feature_table,
)
from lifetable.operators.logrank import logrank_test
from lifetable.operators.quantiles import approx_median, exact_quantiles
from lifetable.operators.scaling import fill_missing, minmax_scale_wide, minmax_scaled_array, standard_scale_wide, standard_scaled_array, to_long
from lifetable.operators.splits import apply_splits, manifest_long
from lifetable.plans.common import declared_groups, literal_rows
from lifetable.session import checkpoint_dir, scratch_path, ship_library
from lifetable.sources.publishing import write_csv_file
from lifetable.sources.tables import Tables, nan_to_null, table_path

RISK_GROUPS = ["High", "Low"]
DEFAULT_CAPTION = "Growth_pattern_TILs_sTIL_necro"


# ---------------------------------------------------------------- inputs

def cv_members(spark: SparkSession, data_dir: str, endpoint: str = "OS", years: float = C.DEFAULT_YEARS) -> DataFrame:
    """(fold, role, SAMPLE_ID, time, event): CV cohort subjects listed in each fold's lists."""
    t = Tables(spark, data_dir)
    return apply_splits(C.cv_cohort(t.patients(), years, endpoint=endpoint), manifest_long(t.split_manifest()))


def with_features(members: DataFrame, features: DataFrame, names: list[str]) -> DataFrame:
    return members.join(features.select("SAMPLE_ID", *names), "SAMPLE_ID", "left")


SCALINGS = {"standard": standard_scaled_array, "minmax": minmax_scaled_array}


def scaled_design(members_features: DataFrame, names: list[str], keys: list[str], scaling: str = "standard") -> DataFrame:
    """Scaled features with missing values set to 0, packed as array ``x`` in ``names`` order."""
    return SCALINGS[scaling](members_features, names, keys)


def score_cutoffs(train: DataFrame, keys: list[str], modes: list[str | float]) -> DataFrame:
    """keys..., cutoff_mode, cutoff: the mean, median or 0.60 quantile ('q60') of training scores, or a number."""
    if unknown := [m for m in modes if isinstance(m, str) and m not in ("mean", "median", "q60")]:
        raise ValueError(f"unknown cutoff modes {unknown}")
    found = exact_quantiles(train, keys, "score", {"median": 0.5, "q60": 0.6}).join(train.groupBy(*keys).agg(F.avg("score").alias("mean")), keys)
    cutoffs = [F.struct(F.lit(str(m)).alias("cutoff_mode"), (F.col(m) if isinstance(m, str) else F.lit(float(m))).alias("cutoff")) for m in modes]
    return found.select(*keys, F.inline(F.array(*cutoffs)))


# ---------------------------------------------------------------- the cross-validated model

@dataclass
class CrossValidation:
    """Every table of a cross-validated run; ``keys`` always end with 'fold'."""

    keys: list[str]
    features: list[str]
    models: DataFrame
    scored: DataFrame
    cutoffs: DataFrame
    folds: DataFrame
    pooled: DataFrame

    def hazard_ratios(self) -> DataFrame:
        return coefficient_table(self.models, self.keys, self.features).select(
            *self.keys, F.col("covariate").alias("feature"), "coef", "hazard_ratio", "status"
        )

    def pooled_test(self) -> DataFrame:
        outer = self.keys[:-1]
        pooled = self.pooled.withColumn("_k", F.lit(0))
        res = logrank_test(pooled, [*outer, "_k"], "risk_group", RISK_GROUPS)
        if not outer:
            cols = ["N0", "N1", "O0", "O1", "statistic", "p_value"]
            res = attach(self.pooled.sparkSession.range(1).drop("id"), res, cols)
            res = res.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in ("N0", "N1", "O0", "O1")})
        return res.select(
            *outer,
            (F.col("N0") + F.col("N1")).cast("bigint").alias("subjects"),
            F.col("N0").cast("bigint").alias("high"),
            (F.col("O0") + F.col("O1")).cast("bigint").alias("events"),
            "statistic",
            "p_value",
        )

    def pooled_km(self) -> DataFrame:
        return kaplan_meier(self.pooled, [*self.keys[:-1], "risk_group"])

    def fold_km(self) -> DataFrame:
        """Curves of each fold's held-out High and Low groups, to compare folds with each other."""
        return kaplan_meier(self.pooled, [*self.keys, "risk_group"])

    def pooled_at_risk(self) -> DataFrame:
        return at_risk_table(self.pooled, [*self.keys[:-1], "risk_group"])

    def summary(self) -> DataFrame:
        outer = self.keys[:-1]
        ok = self.folds.filter(F.col("status") == "ok")
        g = ok.groupBy(*outer) if outer else ok.groupBy()
        return g.agg(
            F.count(F.lit(1)).cast("bigint").alias("folds_ok"),
            F.avg("c_index").alias("mean_c_index"),
            F.stddev_samp("c_index").alias("sd_c_index"),
        )

    def fold_results(self) -> DataFrame:
        """Wide row per fold: a hazard ratio per feature (in feature order), c_index, p_value."""
        hr = {n: F.when(F.col("status") == "ok", F.exp(F.element_at("coef", i + 1))) for i, n in enumerate(self.features)}
        wide = self.models.select(*self.keys, *[c.alias(n) for n, c in hr.items()])
        metrics = self.folds.select(*self.keys, "c_index", F.col("logrank_p").alias("p_value"))
        return wide.join(metrics, self.keys).select(*self.keys, *self.features, "c_index", "p_value")


def cross_validate(
    design: DataFrame, features: list[str], keys: list[str] | None = None, ridge: float = 0.0, folds: DataFrame | None = None,
    cutoff: str | float = "median",
) -> CrossValidation:
    """Fit, score and evaluate every (keys..., fold) of a design with columns
    keys..., fold, role, SAMPLE_ID, time, event, x. ``ridge`` adds an L2 penalty to each fit.

    ``folds`` lists the (keys..., fold) to report, by default those of the design; one without training
    rows has status 'no_events'. ``cutoff`` splits High from Low risk; see ``score_cutoffs``."""
    keys = [*(keys or []), "fold"]
    design = frozen(design)
    train = design.filter(F.col("role") == "train")
    expected = (design if folds is None else folds).select(*keys).distinct()
    models = expected.join(fit_models(train, keys, "x", ridge=ridge), keys, "left")
    models = frozen(models.withColumn("status", F.coalesce("status", F.lit("no_events"))))
    scored = design.join(F.broadcast(models.select(*keys, "coef", "offset", "status")), keys)
    scored = scored.withColumn(
        "score", F.when(F.col("status") == "ok", F.exp(linear_predictor("x", "coef") - F.col("offset")))
    ).drop("coef", "offset", "x")
    cutoffs = frozen(score_cutoffs(scored.filter((F.col("role") == "train") & F.col("score").isNotNull()), keys, [cutoff]))
    scored = scored.join(F.broadcast(cutoffs.select(*keys, "cutoff")), keys, "left").withColumn(
        "risk_group", F.when(F.col("score").isNull(), None).when(F.col("score") >= F.col("cutoff"), "High").otherwise("Low")
    )
    val = scored.filter(F.col("role") == "val")
    conc = concordance_index(val, keys, "score").select(*keys, "c_index")
    test = logrank_test(val.filter(F.col("risk_group").isNotNull()), keys, "risk_group", RISK_GROUPS).select(*keys, F.col("p_value").alias("logrank_p"))
    sizes = design.groupBy(*keys).agg(
        F.sum(F.when(F.col("role") == "train", 1).otherwise(0)).cast("bigint").alias("n_train"),
        F.sum(F.when(F.col("role") == "val", 1).otherwise(0)).cast("bigint").alias("n_val"),
    )
    folds = (
        models.select(*keys, "status")
        .join(sizes, keys, "left")
        .join(conc, keys, "left")
        .join(test, keys, "left")
        .withColumns({c: F.when(F.col("status") == "ok", F.col(c)) for c in ("c_index", "logrank_p")})
        .withColumns({c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("n_train", "n_val")})
    )
    pooled = val.filter(F.col("status") == "ok").select(*keys, "SAMPLE_ID", "time", "event", "risk_group")
    return CrossValidation(keys, features, models, scored, cutoffs, folds, pooled)


def pattern_design(
    spark: SparkSession, data_dir: str, names: list[str] | None = None, endpoint: str = "OS", years: float = C.DEFAULT_YEARS,
    scaling: str = "standard", features: DataFrame | None = None,
) -> DataFrame:
    """Scaled features of each fold's members. ``features`` is a ready table with SAMPLE_ID and ``names``;
    by default it is rolled up from the tiles."""
    names = names or PATTERN_FEATURES
    features = tile_feature_table(Tables(spark, data_dir).tiles()) if features is None else features
    return scaled_design(with_features(cv_members(spark, data_dir, endpoint, years), features, names), names, ["fold"], scaling)


def run_cv(spark: SparkSession, data_dir: str, names: list[str] | None = None, ridge: float = 0.0, cutoff: str | float = "median", **options) -> CrossValidation:
    """The cross-validated model, by default on the 48 per-pattern features. ``options`` are those of ``pattern_design``."""
    folds = Tables(spark, data_dir).split_manifest().select("fold")
    return cross_validate(pattern_design(spark, data_dir, names, **options), names or PATTERN_FEATURES, ridge=ridge, folds=folds, cutoff=cutoff)


def write_parts(spark: SparkSession, folder: str | None, **parts: DataFrame) -> str:
    """Write each table as Parquet under its name in ``folder`` (default: a new one); return the folder."""
    folder = (folder or scratch_path(spark, "parts")).rstrip("/")
    for name, part in parts.items():
        part.write.mode("overwrite").parquet(f"{folder}/{name}")
    return folder


def frozen(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back: later stages reuse it
    instead of recomputing its lineage, and a lost executor cannot change it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- query functions

def cross_validated_risk_model(spark: SparkSession, data_dir: str, results_folder: str | None = None, **options) -> DataFrame:
    """Per fold: status, sizes, validation C-index and High/Low log-rank p.

    The run also writes, under ``results_folder``, its per-fold results file and the tables
    ``hazard_ratios``, ``pooled_test``, ``pooled_curves`` and ``summary``. ``options`` are those of
    ``run_cv``: features, endpoint, horizon in years, scaling, cutoff and ridge.
    """
    cv = run_cv(spark, data_dir, **options)
    results_folder = write_parts(
        spark, results_folder, hazard_ratios=cv.hazard_ratios(), pooled_test=cv.pooled_test(), pooled_curves=cv.pooled_km(), summary=cv.summary()
    )
    write_cv_results_to(cv, results_folder)
    return cv.folds.select("fold", "status", "n_train", "n_val", "c_index", "logrank_p")


def ridge_risk_model(spark: SparkSession, data_dir: str, ridge: float = 0.1) -> DataFrame:
    """The cross-validated model with an L2 penalty on the coefficients.

    A small penalty keeps the fit defined when a feature is constant or features are collinear
    (the unpenalised fit is then singular). Per fold: status, sizes, validation C-index and
    High/Low log-rank p; one extra row with fold null holds the pooled log-rank p.
    """
    cv = cross_validate(pattern_design(spark, data_dir), PATTERN_FEATURES, ridge=ridge)
    folds = cv.folds.select("fold", "status", "n_train", "n_val", "c_index", "logrank_p")
    pooled = cv.pooled_test().select(
        F.lit(None).cast("int").alias("fold"), F.lit("pooled").alias("status"),
        F.lit(None).cast("bigint").alias("n_train"), F.col("subjects").alias("n_val"),
        F.lit(None).cast("double").alias("c_index"), F.col("p_value").alias("logrank_p"),
    )
    return folds.unionByName(pooled)


def fold_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and feature: training coefficient and hazard ratio."""
    return run_cv(spark, data_dir).hazard_ratios()


def predict_partial_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial hazard of every train and val subject under its fold's training model."""
    return run_cv(spark, data_dir).scored.select("fold", "role", "SAMPLE_ID", F.col("score").alias("partial_hazard"))


def evaluate_fold(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Validation rows per fold with score, cutoff, risk group and the fold's metrics;
    one row with null subject for a fold that did not fit. The hazard ratio of each feature is
    written to ``hazard_ratios`` in ``folder``."""
    cv = run_cv(spark, data_dir)
    write_parts(spark, folder, hazard_ratios=cv.hazard_ratios())
    val = cv.scored.filter((F.col("role") == "val") & (F.col("status") == "ok")).select("fold", "SAMPLE_ID", "score", "cutoff", "risk_group")
    metrics = cv.folds.select("fold", "c_index", "logrank_p", "status")
    ok_rows = val.join(metrics, "fold")
    failed = metrics.filter(F.col("status") != "ok").select(
        "fold", F.lit(None).cast("string").alias("SAMPLE_ID"), F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("double").alias("cutoff"), F.lit(None).cast("string").alias("risk_group"), "c_index", "logrank_p", "status",
    )
    return ok_rows.unionByName(failed)


def pool_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out subjects of every fitted fold with their own fold's risk group."""
    return run_cv(spark, data_dir).pooled.select("fold", "SAMPLE_ID", "time", "event", "risk_group")


def fold_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per fold: hazard ratios in feature order, c_index, p_value."""
    return run_cv(spark, data_dir).fold_results()


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted folds, mean and sample sd of their validation C-indices."""
    return run_cv(spark, data_dir).summary()


def pooled_risk_logrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """High against Low on all pooled held-out subjects."""
    return run_cv(spark, data_dir).pooled_test()


def pooled_risk_group_km(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Curves of the pooled High and Low held-out groups; their at-risk table is written to ``at_risk`` in ``folder``."""
    cv = run_cv(spark, data_dir)
    write_parts(spark, folder, at_risk=cv.pooled_at_risk())
    return cv.pooled_km()


def km_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves of the held-out High and Low groups per fold (folds whose fit failed have none)."""
    return run_cv(spark, data_dir).fold_km()


def result_summary(cv: CrossValidation, caption: str = DEFAULT_CAPTION) -> DataFrame:
    """c (mean fold C-index), p (pooled log-rank p) and the results file name."""
    ship_library(cv.models.sparkSession)
    x = attach(cv.summary(), cv.pooled_test().select("p_value"))
    name = F.concat(
        F.lit(f"cv_results_{caption}_OS_censor5_cindex"), general_format(F.col("mean_c_index"), 2),
        F.lit("_pvalue"), general_format(F.col("p_value"), 3),
    )
    return x.select(F.col("mean_c_index").alias("c_index"), "p_value", name.alias("name"))


def result_name(spark: SparkSession, data_dir: str, caption: str = DEFAULT_CAPTION) -> DataFrame:
    """The results file name built from the summary metrics."""
    return result_summary(run_cv(spark, data_dir), caption)


def write_cv_results_to(cv: CrossValidation, folder: str, caption: str = DEFAULT_CAPTION) -> tuple[str, DataFrame]:
    """Write the fold results (no fold column) as one CSV with header under the built name.

    The table has one row per fold, so it is coalesced to a single file. An existing file of that name
    is replaced. Returns the written path and the rows read back with the fold restored from row order.
    """
    name = result_summary(cv, caption).first()["name"]
    path = f"{folder.rstrip('/')}/{name}.csv"
    table = cv.fold_results().orderBy("fold")
    write_csv_file(table.drop("fold"), path)
    spark = cv.models.sparkSession
    back = spark.read.option("header", True).schema(table.drop("fold").schema).csv(path)
    folds = table.select("fold").orderBy("fold").collect()
    rows = back.collect()
    restored = spark.createDataFrame(
        [(int(f["fold"]), *r) for f, r in zip(folds, rows)], table.schema
    )
    return path, restored


def write_cv_results(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fold results written as one CSV file and read back."""
    return write_cv_results_to(run_cv(spark, data_dir), folder or scratch_path(spark, "cv_results"))[1]


def feature_set_comparison(spark: SparkSession, data_dir: str, sets: dict[str, list[str]] | None = None) -> DataFrame:
    """The cross-validated model on each named feature set, fitted together."""
    sets = sets or FEATURE_SETS
    members = cv_members(spark, data_dir)
    feats = tile_feature_table(Tables(spark, data_dir).tiles())
    used = list(dict.fromkeys(f for names in sets.values() for f in names))
    # One roll-up and one join for all sets: the members with every used feature are written
    # once, and each set's design reads its columns from that table.
    wide = frozen(with_features(members, feats, used))
    fits = []
    for name, names in sets.items():
        member_cols = [c for c in wide.columns if c not in set(used)]
        design = scaled_design(wide.select(*member_cols, *names), names, ["fold"]).withColumn("feature_set", F.lit(name))
        fits.append(design)
    design = fits[0]
    for d in fits[1:]:
        design = design.unionByName(d)
    cv = cross_validate(design, [], ["feature_set"])
    sizes = declared_feature_sets(spark, sets)
    return (
        sizes.join(cv.summary(), "feature_set", "left")
        .join(cv.pooled_test().select("feature_set", F.col("p_value").alias("pooled_logrank_p")), "feature_set", "left")
        .select("feature_set", "features", F.coalesce("folds_ok", F.lit(0)).cast("bigint").alias("folds_ok"), "mean_c_index", "pooled_logrank_p")
    )


def analysis_choice_comparison(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    """The risk model on the ready-made feature table under each endpoint, horizon, scaling and cutoff mode.

    Subjects of folds A and B are validated by the model of the other fold. All models are fitted together.
    """
    features, choice = features or PATTERN_FEATURES, ["endpoint", "years", "scaling"]
    table = nan_to_null(spark.read.parquet(table_path(data_dir, "marker_features")).filter("fold IN ('A', 'B')"))
    rows = C.endpoint_long(table, keep=["fold", *features]).distinct()
    rows = C.drop_no_followup(C.drop_missing_outcome(rows)).withColumn("years", F.explode(F.array(F.lit(5), F.lit(10))))
    past = F.col("time") > F.col("years") * 12
    rows = rows.withColumns({"time": F.when(past, F.col("years") * 12.0).otherwise(F.col("time")), "event": F.when(past, 0).otherwise(F.col("event"))})
    held = rows.withColumnRenamed("fold", "own").withColumn("fold", F.explode(F.array(F.lit("A"), F.lit("B"))))
    members = frozen(held.withColumn("role", F.when(F.col("own") == F.col("fold"), "val").otherwise("train")).drop("own"))
    designs = [scaled_design(members, features, ["endpoint", "years", "fold"], s).withColumn("scaling", F.lit(s)) for s in SCALINGS]
    cv = cross_validate(designs[0].unionByName(designs[1]), features, choice)

    modes = ["mean", "median", "q60"]
    scored = cv.scored.filter("status = 'ok'").select(*cv.keys, "role", "time", "event", "score")
    cutoffs = score_cutoffs(scored.filter("role = 'train'"), cv.keys, modes)
    groups = scored.filter("role = 'val'").join(F.broadcast(cutoffs), cv.keys).withColumn("risk_group", F.when(F.col("score") >= F.col("cutoff"), "High").otherwise("Low"))
    tests = logrank_test(groups, [*choice, "cutoff_mode"], "risk_group", RISK_GROUPS)
    tests = tests.select(*choice, "cutoff_mode", F.col("N0").cast("bigint").alias("high_subjects"), F.col("statistic").alias("logrank_statistic"), F.col("p_value").alias("logrank_p"))
    grid = literal_rows(spark, [(e, y, s, m) for e in C.ENDPOINT_ORDER for y in (5, 10) for s in SCALINGS for m in modes], "endpoint string, years int, scaling string, cutoff_mode string")
    return grid.join(cv.summary().drop("sd_c_index"), choice, "left").join(tests, [*choice, "cutoff_mode"], "left").select(
        *choice, "cutoff_mode", F.coalesce("folds_ok", F.lit(0).cast("bigint")).alias("folds_ok"), "mean_c_index", "high_subjects", "logrank_statistic", "logrank_p"
    )


def declared_feature_sets(spark: SparkSession, sets: dict[str, list[str]]) -> DataFrame:
    return literal_rows(spark, [(k, len(v)) for k, v in sets.items()], "feature_set string, features int")


# ---------------------------------------------------------------- scaling and projection

def _pattern_members(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = tile_feature_table(Tables(spark, data_dir).tiles())
    return with_features(cv_members(spark, data_dir), feats, PATTERN_FEATURES)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold standard-scaled per-pattern features, long form."""
    wide = standard_scale_wide(_pattern_members(spark, data_dir), PATTERN_FEATURES)
    return to_long(wide, ["fold", "role", "SAMPLE_ID"], PATTERN_FEATURES)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold min-max-scaled per-pattern features, long form."""
    wide = minmax_scale_wide(_pattern_members(spark, data_dir), PATTERN_FEATURES)
    return to_long(wide, ["fold", "role", "SAMPLE_ID"], PATTERN_FEATURES)


def fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard-scaled features with every missing value set to 0."""
    return fill_missing(standard_scale(spark, data_dir))


def feature_set_projection(spark: SparkSession, data_dir: str, sets: dict[str, list[str]] | None = None) -> DataFrame:
    """Cohort outcome with each feature set's values in long form."""
    sets = sets or FEATURE_SETS
    cohort = C.cv_cohort(Tables(spark, data_dir).patients())
    feats = tile_feature_table(Tables(spark, data_dir).tiles())
    wide = cohort.join(feats, "SAMPLE_ID", "left")
    arr = F.array(*[
        F.struct(F.lit(s).alias("feature_set"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for s, names in sets.items() for f in names
    ])
    return wide.select("SAMPLE_ID", "time", "event", F.inline(arr)).select("feature_set", "SAMPLE_ID", "feature", "value", "time", "event")


# ---------------------------------------------------------------- score cutoffs on mean TILs

def scored_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold members with score = mean TILs of their distinct tiles (unscored subjects dropped)."""
    return cv_members(spark, data_dir).join(mean_tils_score(Tables(spark, data_dir).tiles()), "SAMPLE_ID")


def risk_cutoff(spark: SparkSession, data_dir: str, constant: float = 1.0) -> DataFrame:
    """Per fold and mode (mean, median, q60, constant) the cutoff from training scores."""
    train = scored_members(spark, data_dir).filter(F.col("role") == "train")
    q = exact_quantiles(train, ["fold"], "score", {"median": 0.5, "q60": 0.6})
    mean = train.groupBy("fold").agg(F.avg("score").alias("mean"))
    x = q.join(mean, "fold").withColumn("constant", F.lit(float(constant)))
    modes = F.array(*[F.struct(F.lit(m).alias("mode"), F.col(m).alias("cutoff")) for m in ("mean", "median", "q60", "constant")])
    return x.select(F.col("fold").cast("int").alias("fold"), F.inline(modes))


def assign_risk_groups(scored: DataFrame, cutoffs: DataFrame, keys: list[str], strict: bool | None = None) -> DataFrame:
    """High when score >= cutoff (or > with ``strict``); both variants when ``strict`` is None.
    With no keys, ``cutoffs`` is one row that applies to all rows."""
    x = scored.join(F.broadcast(cutoffs), keys) if keys else attach(scored, cutoffs)
    stricts = [False, True] if strict is None else [strict]
    x = x.withColumn("strict", F.explode(F.array(*[F.lit(s) for s in stricts])))
    high = F.when(F.col("strict"), F.col("score") > F.col("cutoff")).otherwise(F.col("score") >= F.col("cutoff"))
    return x.withColumn("risk_group", F.when(high, "High").otherwise("Low"))


def assign_risk_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and val subjects split at the median training score, non-strict and strict."""
    scored = scored_members(spark, data_dir)
    cut = exact_quantiles(scored.filter(F.col("role") == "train"), ["fold"], "score", {"cutoff": 0.5}).select("fold", "cutoff")
    out = assign_risk_groups(scored, cut, ["fold"])
    return out.select("fold", "strict", "role", "SAMPLE_ID", "score", "cutoff", "risk_group")


def approx_risk_cutoff(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Approximate median training score per fold, for folds too large for exact ranking."""
    train = scored_members(spark, data_dir).filter(F.col("role") == "train")
    return approx_median(train, ["fold"], "score", relative_error).select("fold", "m", "cutoff")


def threshold_report(spark: SparkSession, data_dir: str, cutoff: float | None = None, folder: str | None = None) -> DataFrame:
    """Cohort split at a score cutoff (default: median of all scores): counts, S(60), log-rank.

    The groups' curves and at-risk table are written to ``curves`` and ``at_risk`` in ``folder``."""
    t = Tables(spark, data_dir)
    cohort = frozen(C.cv_cohort(t.patients()).join(mean_tils_score(t.tiles()), "SAMPLE_ID"))
    if cutoff is None:
        cut = exact_quantiles(cohort, [], "score", {"cutoff": 0.5}).select("cutoff")
    else:
        cut = literal_rows(spark, [(float(cutoff),)], "cutoff double")
    grouped = assign_risk_groups(cohort, cut, [], strict=False).withColumn("_k", F.lit(0))
    write_parts(spark, folder, curves=kaplan_meier(grouped, ["risk_group"], band=True), at_risk=at_risk_table(grouped, ["risk_group"]))
    surv = survival_at(grouped, ["risk_group"], 60.0, groups=declared_groups(spark, RISK_GROUPS, "risk_group"))
    test = logrank_test(grouped, ["_k"], "risk_group", RISK_GROUPS).select("statistic", "p_value")
    return attach(attach(surv, test), cut).select(
        "risk_group", "cutoff", "subjects", "events", F.col("survival").alias("survival_60"), "statistic", "p_value"
    )


# ---------------------------------------------------------------- univariate analyses

def concordance_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordance of each overall tile statistic and each pattern share with five-year survival."""
    t = Tables(spark, data_dir)
    names = [f"{s}_{m}" for m in MEASURES for s in STATS] + SHARE_FEATURES
    wide = frozen(C.cv_cohort(t.patients()).join(tile_feature_table(t.tiles()).select("SAMPLE_ID", *names), "SAMPLE_ID"))
    # Means are float sums, whose last digits follow the order of the tiles; rounded, equal means tie.
    long = to_long(wide, ["SAMPLE_ID", "time", "event"], names).withColumn("value", F.round("value", 12))
    res = concordance_index(long, ["feature"], "value")
    return res.select("feature", "subjects", "comparable", "concordant", "c_index")


def approx_concordance(spark: SparkSession, data_dir: str, bits: int = 20) -> DataFrame:
    """C-index of the solid-pattern share with survival, the share quantised to 2^-bits.

    Quantising to an integer grid cuts the bit levels of the pair count from 64 to about
    ``bits``; only shares closer than 2^-bits can merge into a tie, and each such pair moves C
    by at most half a pair, so the error stays far below 0.002.
    """
    t = Tables(spark, data_dir)
    wide = C.cv_cohort(t.patients()).join(tile_feature_table(t.tiles()).select("SAMPLE_ID", "Solid_per"), "SAMPLE_ID")
    grid = float(2 ** int(bits))
    wide = wide.filter(F.col("Solid_per").isNotNull()).withColumn("risk", F.round(F.col("Solid_per") * grid).cast("long"))
    return concordance_index(wide, [], "risk").select("subjects", "c_index")


def cox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox model of five-year survival on the solid and micropapillary shares (unscaled)."""
    covs = ["solid_per", "micropapillary_per"]
    p = C.outcome_cohort(Tables(spark, data_dir).patients(), "OS", years=None, drop_zero_followup=True, keep=covs)
    p = p.filter(F.col("solid_per").isNotNull() & F.col("micropapillary_per").isNotNull())
    p = C.censor_at_horizon(p).withColumn("_k", F.lit(0))
    models = fit_models(p, ["_k"], covs)
    return coefficient_table(models, ["_k"], covs).select("covariate", "coef", "se", "hazard_ratio", "loglik", "subjects", "events", "status")


def grade_cox_univariate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard ratio per grade step from a one-covariate Cox model."""
    g = C.graded_cohort(Tables(spark, data_dir).patients()).withColumns({"score": grade_score("grade").cast("double"), "_k": F.lit(0)})
    models = fit_models(g, ["_k"], ["score"])
    c = coefficient_table(models, ["_k"], ["score"])
    return c.select("subjects", "events", "coef", "se", "hazard_ratio", "loglik", "loglik_null", "status")
