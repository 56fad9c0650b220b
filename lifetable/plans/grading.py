"""Grade comparison analyses on the clinical cohort.

Counts, Kaplan-Meier curves, at-risk tables, log-rank tests and concordance by reported grade,
by share-derived grade and one grade against the rest. Every analysis reads the cohort once
and reduces it to per-(group, time) event tables before any ordered work.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifetable.functions.grades import GRADE_GROUPS, KNOWN_GRADES, grade_score, group_score, normalise_grade, one_vs_rest, who_grade
from lifetable.functions.stats import c_index_label, p_value_label
from lifetable.operators import cohort as C
from lifetable.operators.concordance import concordance_index
from lifetable.operators.frames import attach
from lifetable.operators.curves import at_risk_table, cumulative_incidence, kaplan_meier, median_survival, survival_at
from lifetable.operators.logrank import logrank_test
from lifetable.plans.common import declared_groups, literal_rows, zero_fill
from lifetable.session import checkpoint_dir, scratch_path
from lifetable.sources.tables import Tables, read_patients, table_path

PAIRS = [("G1", "G2"), ("G1", "G3"), ("G2", "G3")]
HORIZON_YEARS = [3, 5, 10]


def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).patients()


def _graded(spark: SparkSession, data_dir: str, years=C.DEFAULT_YEARS, keep=None, endpoint: str = "OS") -> DataFrame:
    return C.graded_cohort(_patients(spark, data_dir), endpoint, years, keep=keep)


# ---------------------------------------------------------------- cohort loading and cleaning

def load_cohort(spark: SparkSession, path: str, quarantine_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the cohort with its declared schema (NaN as null), one row per subject, with a
    ``valid`` flag; rows that break basic rules are written to ``quarantine_path`` if given."""
    df = C.distinct_subjects(read_patients(spark, path, fmt)).withColumn("valid", C.valid_flag())
    if quarantine_path:
        df.filter(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)
    return df


def cohort_load(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """The clinical cohort, typed and deduplicated, with its rule-check flag."""
    if quarantine_path is None:
        from lifetable.session import scratch_path

        quarantine_path = scratch_path(spark, "cohort_quarantine")
    return load_cohort(spark, table_path(data_dir, "patients"), quarantine_path)


def endpoint_long_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three rows per subject: each endpoint's time and event flag."""
    return C.endpoint_long(C.distinct_subjects(_patients(spark, data_dir)))


def drop_missing_outcome_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with both an overall-survival time and flag."""
    return C.outcome_cohort(_patients(spark, data_dir), "OS", years=None)


def drop_no_followup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with an outcome, without those censored at time 0."""
    return C.outcome_cohort(_patients(spark, data_dir), "OS", years=None, drop_zero_followup=True)


def censor_at_horizon_query(spark: SparkSession, data_dir: str, years: float = C.DEFAULT_YEARS) -> DataFrame:
    """Overall survival censored at the horizon (default five years)."""
    return C.outcome_cohort(_patients(spark, data_dir), "OS", years=years)


def _distinct_graded(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.with_grade(C.distinct_subjects(_patients(spark, data_dir)))


def filter_graded_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with a known reported grade, normalised."""
    return _distinct_graded(spark, data_dir).select("SAMPLE_ID", "grade")


def recode_grade_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known grades rounded up to G1, G2, G3."""
    return _distinct_graded(spark, data_dir).select("SAMPLE_ID", "grade", "grp")


def one_vs_rest_groups(spark: SparkSession, data_dir: str, targets=("G1", "G3")) -> DataFrame:
    """Target-or-rest labels for each target grade."""
    base = _distinct_graded(spark, data_dir)
    parts = [base.select(F.lit(t).alias("target"), "SAMPLE_ID", one_vs_rest("grade", t).alias("grp")) for t in targets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordinal_grade_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal risk 1, 2, 3 of the reported grade."""
    return _distinct_graded(spark, data_dir).select("SAMPLE_ID", grade_score("grade").alias("score"))


def who_grade_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share-derived grade for every subject."""
    return C.distinct_subjects(_patients(spark, data_dir)).select("SAMPLE_ID", who_grade().alias("who_grade"))


def who_vs_reported_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement table of reported (recoded) against share-derived grade, all nine cells."""
    g = _distinct_graded(spark, data_dir).select(F.col("grp").alias("reported"), who_grade().alias("derived"))
    counts = g.groupBy("reported", "derived").agg(F.count(F.lit(1)).alias("subjects"))
    grid = literal_rows(spark, [(a, b) for a in GRADE_GROUPS for b in GRADE_GROUPS], "reported string, derived string")
    out = zero_fill(grid.join(counts, ["reported", "derived"], "left"), ["subjects"])
    total = out.groupBy().agg(F.sum("subjects").alias("total"))
    return attach(out, total).select(
        "reported", "derived", "subjects", F.try_divide(F.col("subjects").cast("double"), F.col("total")).alias("share")
    )


# ---------------------------------------------------------------- counts and curves

def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects, events and censored per endpoint and grade group, plus 'all'."""
    long = C.graded_endpoints(_patients(spark, data_dir))
    x = long.withColumn("g", F.explode(F.array(F.col("grp"), F.lit("all"))))
    counts = x.groupBy("endpoint", F.col("g").alias("grp")).agg(
        F.count(F.lit(1)).alias("subjects"),
        F.sum(F.when(F.col("event") == 1, 1).otherwise(0)).cast("bigint").alias("events"),
        F.sum(F.when(F.col("event") == 1, 0).otherwise(1)).cast("bigint").alias("censored"),
    )
    grid = literal_rows(spark, [(e, g) for e in C.ENDPOINT_ORDER for g in [*GRADE_GROUPS, "all"]], "endpoint string, grp string")
    return zero_fill(grid.join(counts, ["endpoint", "grp"], "left"), ["subjects", "events", "censored"])


def kaplan_meier_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year overall-survival curve per grade group."""
    return kaplan_meier(_graded(spark, data_dir), ["grp"])


def km_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year curve per grade group with its 95% log-log band."""
    return kaplan_meier(_graded(spark, data_dir), ["grp"], band=True).select("grp", "time", "survival", "ci_lower", "ci_upper")


def at_risk_by_grade(spark: SparkSession, data_dir: str, ticks=None) -> DataFrame:
    """At-risk, censored and event counts at 0, 10, ..., 60 months per grade group."""
    return at_risk_table(_graded(spark, data_dir), ["grp"], ticks, groups=declared_groups(spark, GRADE_GROUPS))


def survival_at_horizon_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """S(60) with its band per grade group; empty groups give zeros and nulls."""
    s = survival_at(_graded(spark, data_dir), ["grp"], 60.0, groups=declared_groups(spark, GRADE_GROUPS))
    return s.select("grp", "subjects", "events", F.col("survival").alias("survival_60"), "ci_lower", "ci_upper")


def median_survival_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median survival per grade group from the curve without horizon censoring."""
    return median_survival(_graded(spark, data_dir, years=None), ["grp"]).select("grp", "subjects", "events", "median_months")


def km_by_endpoint_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curves for every endpoint and grade group in one pass."""
    return kaplan_meier(C.graded_endpoints(_patients(spark, data_dir)), ["endpoint", "grp"])


# ---------------------------------------------------------------- log-rank tests

def one_vs_rest_logrank(cohort: DataFrame, targets=("G1", "G3")) -> DataFrame:
    """Two-sample test of each target grade against the rest (cohort has ``grade``)."""
    parts = [cohort.select(F.lit(t).alias("target"), "time", "event", F.when(one_vs_rest("grade", t) == t, "T").otherwise("R").alias("side")) for t in targets]
    x = parts[0]
    for p in parts[1:]:
        x = x.unionByName(p)
    res = logrank_test(x, ["target"], "side", ["T", "R"])
    return res.select(
        "target",
        F.col("O0").alias("observed"),
        F.col("E0").alias("expected"),
        F.col("V0_0").alias("variance"),
        "statistic",
        "p_value",
    )


def logrank_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """G1 against the rest and G3 against the rest."""
    return one_vs_rest_logrank(_graded(spark, data_dir))


def omnibus_logrank(df: DataFrame, keys: list[str], group: str = "grp", groups=GRADE_GROUPS) -> DataFrame:
    return logrank_test(df, keys, group, list(groups))


def multivariate_logrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Omnibus test across grade groups for each endpoint."""
    res = omnibus_logrank(C.graded_endpoints(_patients(spark, data_dir)), ["endpoint"])
    return res.select("endpoint", "groups", "statistic", "df", "p_value")


def pairwise_logrank_table(cohort: DataFrame, group: str = "grp", pairs=PAIRS) -> DataFrame:
    """Two-sample test for each pair of groups on that pair's subjects."""
    pair_arr = F.array(*[F.struct(F.lit(a).alias("group_a"), F.lit(b).alias("group_b")) for a, b in pairs])
    x = cohort.select("time", "event", group, F.inline(pair_arr))
    x = x.filter((F.col(group) == F.col("group_a")) | (F.col(group) == F.col("group_b")))
    x = x.withColumn("side", F.when(F.col(group) == F.col("group_a"), "a").otherwise("b"))
    res = logrank_test(x, ["group_a", "group_b"], "side", ["a", "b"])
    return res.select("group_a", "group_b", "statistic", "p_value")


def pairwise_logrank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise grade-group log-rank tests without multiplicity correction."""
    return pairwise_logrank_table(_graded(spark, data_dir))


def logrank_by_endpoint(spark: SparkSession, data_dir: str, years=HORIZON_YEARS) -> DataFrame:
    """Omnibus grade test for every endpoint and horizon."""
    long = C.graded_endpoints(_patients(spark, data_dir), years=None)
    x = long.withColumn("years", F.explode(F.array(*[F.lit(int(y)) for y in years])))
    h = (F.col("years") * C.MONTHS_PER_YEAR).cast("double")
    x = x.withColumns({"time": F.when(F.col("time") > h, h).otherwise(F.col("time")), "event": F.when(F.col("time") > h, 0).otherwise(F.col("event"))})
    res = omnibus_logrank(x, ["endpoint", "years"])
    k = len(GRADE_GROUPS)
    return res.select(
        "endpoint",
        "years",
        sum((F.col(f"N{i}") for i in range(k)), F.lit(0)).cast("bigint").alias("subjects"),
        sum((F.col(f"O{i}") for i in range(k)), F.lit(0)).cast("bigint").alias("events"),
        "statistic",
        "df",
        "p_value",
    )


# ---------------------------------------------------------------- concordance

def grade_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harrell's C of the ordinal grade group against five-year survival."""
    df = _graded(spark, data_dir).withColumn("risk", group_score("grp"))
    return concordance_index(df, [], "risk").select("comparable", "concordant", "tied_risk", "c_index")


def who_score():
    g = who_grade()
    return F.when(g == "G1", 1).when(g == "G2", 2).otherwise(3)


def grade_concordance_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordance of reported and share-derived grade per endpoint."""
    long = C.graded_endpoints(_patients(spark, data_dir), keep=C.SHARE_COLUMNS)
    x = long.withColumn("scheme", F.explode(F.array(F.lit("reported"), F.lit("who"))))
    x = x.withColumn("risk", F.when(F.col("scheme") == "reported", grade_score("grade")).otherwise(who_score()))
    res = concordance_index(x, ["endpoint", "scheme"], "risk")
    return res.select("endpoint", "scheme", "comparable", "concordant", "tied_risk", "c_index")


# ---------------------------------------------------------------- labels

def p_value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text labels of the omnibus and pairwise grade p-values."""
    cohort = _graded(spark, data_dir)
    omni = omnibus_logrank(cohort.withColumn("_k", F.lit(0)), ["_k"]).select(F.lit("omnibus").alias("test"), "p_value")
    pairs = pairwise_logrank_table(cohort).select(F.concat_ws("-", "group_a", "group_b").alias("test"), "p_value")
    return omni.unionByName(pairs).withColumn("label", p_value_label("p_value"))


def metric_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot labels: the grade C-index to three decimals and the omnibus statistic to six."""
    cohort = _graded(spark, data_dir).withColumn("_k", F.lit(0))
    c = concordance_index(cohort.withColumn("risk", group_score("grp")), [], "risk").select("c_index")
    s = omnibus_logrank(cohort, ["_k"]).select("statistic")
    return attach(c, s).select("c_index", c_index_label("c_index").alias("c_label"), F.bround("statistic", 6).alias("statistic"))


# ---------------------------------------------------------------- reports

class GroupReport:
    """All parts of a group comparison: the summary plus curve, at-risk, test and label tables.

    The three columns that they need are read once and checkpointed; each part is planned on first
    use. ``cohort`` has time, event and ``group``.
    """

    def __init__(self, cohort: DataFrame, group: str, groups: list[str], risk_of: dict[str, int], pairwise: bool):
        checkpoint_dir(cohort.sparkSession)
        self._cohort = cohort.select("time", "event", F.col(group).alias("grp")).withColumn("_k", F.lit(0)).checkpoint()
        self._groups = groups
        self._risk_of = risk_of
        self._pairwise = pairwise

    @cached_property
    def _grid(self) -> DataFrame:
        return declared_groups(self._cohort.sparkSession, self._groups)

    @cached_property
    def _metrics(self) -> DataFrame:
        """One row: omnibus log-rank statistic, df and p, and the C-index of the group scores."""
        test = logrank_test(self._cohort, ["_k"], "grp", self._groups).select("statistic", "df", "p_value")
        risk = F.create_map(*[x for g, r in self._risk_of.items() for x in (F.lit(g), F.lit(r))])
        scored = self._cohort.withColumn("risk", F.element_at(risk, F.col("grp")))
        return attach(test, concordance_index(scored, [], "risk").select("c_index"))

    @cached_property
    def summary(self) -> DataFrame:
        """Per group: counts, S(60) and the one-row test metrics."""
        surv = survival_at(self._cohort, ["grp"], 60.0, groups=self._grid)
        return attach(surv, self._metrics).select(
            "grp",
            "subjects",
            "events",
            "censored",
            F.col("survival").alias("survival_60"),
            F.col("statistic").alias("logrank_statistic"),
            F.col("df").alias("logrank_df"),
            F.col("p_value").alias("logrank_p"),
            "c_index",
        )

    @cached_property
    def curves(self) -> DataFrame:
        return kaplan_meier(self._cohort, ["grp"], band=True)

    @cached_property
    def at_risk(self) -> DataFrame:
        return at_risk_table(self._cohort, ["grp"], groups=self._grid)

    @cached_property
    def pairwise(self) -> DataFrame | None:
        if not self._pairwise:
            return None
        g = self._groups
        return pairwise_logrank_table(self._cohort, "grp", [(a, b) for i, a in enumerate(g) for b in g[i + 1:]])

    @cached_property
    def labels(self) -> DataFrame:
        return self._metrics.select(
            p_value_label("p_value").alias("p_label"), c_index_label("c_index").alias("c_label"), F.bround("statistic", 6).alias("statistic")
        )

    def write(self, folder: str | None = None) -> DataFrame:
        """Write every part as Parquet under ``folder`` (default: a new one) and return the summary."""
        spark = self._cohort.sparkSession
        folder = folder or scratch_path(spark, "group_report")
        for name in ("summary", "curves", "at_risk", "pairwise", "labels"):
            part = getattr(self, name)
            if part is not None:
                part.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")
        return spark.read.parquet(f"{folder.rstrip('/')}/summary")


def group_report(cohort: DataFrame, group: str, groups: list[str], risk_of: dict[str, int], pairwise: bool) -> GroupReport:
    """Counts, S(60), omnibus log-rank and concordance per group, with curves, band, at-risk
    table, pairwise tests and labels. ``cohort`` has time, event and ``group``."""
    return GroupReport(cohort, group, groups, risk_of, pairwise)


def grade_report(spark: SparkSession, data_dir: str, endpoint: str = "OS", years: float = C.DEFAULT_YEARS) -> GroupReport:
    """Reported grades G1, G2, G3 within ``years``."""
    return group_report(_graded(spark, data_dir, years, endpoint=endpoint), "grp", GRADE_GROUPS, {"G1": 1, "G2": 2, "G3": 3}, pairwise=True)


def grade_survival_report(spark: SparkSession, data_dir: str, folder: str | None = None, **options) -> DataFrame:
    """The reported-grade comparison: all parts written to ``folder``, the summary returned.

    ``options`` are the endpoint and the horizon in years."""
    return grade_report(spark, data_dir, **options).write(folder).withColumnRenamed("grp", "grade")


def who_grade_report(spark: SparkSession, data_dir: str) -> GroupReport:
    """Share-derived grades on subjects that have a reported grade."""
    cohort = _graded(spark, data_dir, keep=C.SHARE_COLUMNS).withColumn("who", who_grade())
    return group_report(cohort, "who", GRADE_GROUPS, {"G1": 1, "G2": 2, "G3": 3}, pairwise=True)


def who_grade_survival_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The share-derived grade comparison: all parts written to ``folder``, the summary returned."""
    return who_grade_report(spark, data_dir).write(folder).withColumnRenamed("grp", "grade")


def one_vs_rest_report(spark: SparkSession, data_dir: str, target: str, endpoint: str = "OS", years: float = C.DEFAULT_YEARS) -> GroupReport:
    """Target grade against all other graded subjects."""
    cohort = _graded(spark, data_dir, years, endpoint=endpoint).withColumn("side", one_vs_rest("grade", target))
    risk = {"G1": 1, "Rest": 2} if target == "G1" else {"G3": 2, "Rest": 1}
    return group_report(cohort, "side", [target, "Rest"], risk, pairwise=False)


def _two_group_summary(rep: GroupReport, folder: str | None) -> DataFrame:
    return rep.write(folder).select(
        "grp", "subjects", "events", "censored", "survival_60", "logrank_statistic", "logrank_p", "c_index"
    )


def g1_vs_rest_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """G1 against the rest: all parts written to ``folder``, the summary returned."""
    return _two_group_summary(one_vs_rest_report(spark, data_dir, "G1"), folder)


def g3_vs_rest_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """G3 (with G2-G3) against the rest: all parts written to ``folder``, the summary returned."""
    return _two_group_summary(one_vs_rest_report(spark, data_dir, "G3"), folder)


# ---------------------------------------------------------------- audit

def cohort_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows affected by each cleaning rule; all checks present."""
    raw = Tables(spark, data_dir).patients_raw()
    repeats = raw.groupBy().agg((F.count(F.lit(1)) - F.count_distinct("SAMPLE_ID")).alias("repeat"))
    d = C.distinct_subjects(raw)
    os_time = F.nanvl(F.col("OSTime"), F.lit(None).cast("double"))
    g = F.regexp_replace(F.col("grade"), r"\s+", "")
    gn = normalise_grade("grade")
    checks = {
        "os_missing": os_time.isNull() | F.col("OS").isNull(),
        "no_followup": (os_time == 0) & (F.col("OS") == 0),
        "event_at_zero": (os_time == 0) & (F.col("OS") == 1),
        "past_horizon": os_time > 60.0,
        "grade_sentinel": g == "-",
        "grade_null": F.col("grade").isNull(),
        "grade_unknown": F.col("grade").isNotNull() & (g != "-") & ~gn.isin(KNOWN_GRADES),
        "grade_not_canonical": gn.isin(KNOWN_GRADES) & ~F.col("grade").isin(KNOWN_GRADES),
    }
    all_null = F.lit(True)
    any_nan = F.lit(False)
    for s in C.SHARE_COLUMNS:
        all_null = all_null & F.col(s).isNull()
        any_nan = any_nan | F.coalesce(F.isnan(F.col(s)), F.lit(False))
    checks["shares_all_null"] = all_null
    checks["share_nan"] = any_nan
    counts = d.groupBy().agg(*[F.count_if(c).alias(n) for n, c in checks.items()])
    both = attach(repeats, counts)
    names = ["repeat", *checks.keys()]
    return both.select(F.inline(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("subjects")) for n in names])))


def competing_deaths_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative incidence of deaths from the tumour and of other deaths over five years, by reported grade."""
    cohort = C.graded_cohort(Tables(spark, data_dir).patients(), keep=["DSS"]).filter(F.col("DSS").isNotNull())
    cause = F.when(F.col("event") == 1, F.when(F.col("DSS") == 1, "disease").otherwise("other"))
    return cumulative_incidence(cohort.withColumn("cause", cause), ["grp"], ["disease", "other"])
