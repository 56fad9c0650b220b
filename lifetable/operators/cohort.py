"""Cohort cleaning: repeats, endpoints, missing outcomes, zero follow-up and horizon censoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.functions.grades import KNOWN_GRADES, normalise_grade, recode_grade

# Endpoint name -> (time column, event column) in the clinical table.
ENDPOINTS = {"OS": ("OSTime", "OS"), "DSS": ("DSSTime", "DSS"), "PFI": ("PFITime", "PFI")}
ENDPOINT_ORDER = ["OS", "DSS", "PFI"]
MONTHS_PER_YEAR = 12
DEFAULT_YEARS = 5
SHARE_COLUMNS = ["lepidic_per", "acinar_per", "papillary_per", "micropapillary_per", "solid_per"]


def distinct_subjects(patients: DataFrame) -> DataFrame:
    """One row per subject. Rows with equal ids are whole-row copies, so a whole-row distinct
    is exact. It plans as a hash aggregate with a map-side partial step that drops copies before
    the shuffle; de-duplicating on the key alone would need ``first()`` buffers for string
    columns, which Spark runs as a sort aggregate over every row."""
    return patients.distinct()


def select_endpoint(df: DataFrame, endpoint: str = "OS", keep: list[str] | None = None) -> DataFrame:
    """Project an endpoint's time and flag as ``time`` and ``event`` (plus ``keep`` columns)."""
    if endpoint not in ENDPOINTS:
        raise ValueError(f"unknown endpoint {endpoint!r}")
    tcol, ecol = ENDPOINTS[endpoint]
    keep = keep or []
    return df.select(
        "SAMPLE_ID", *keep,
        F.nanvl(F.col(tcol), F.lit(None).cast("double")).alias("time"),
        F.col(ecol).cast("int").alias("event"),
    )


def endpoint_long(df: DataFrame, endpoints: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per subject and endpoint with its ``time`` and ``event``; a narrow map-side explode."""
    endpoints = endpoints or ENDPOINT_ORDER
    keep = keep or []
    structs = [
        F.struct(
            F.lit(e).alias("endpoint"),
            F.nanvl(F.col(ENDPOINTS[e][0]), F.lit(None).cast("double")).alias("time"),
            F.col(ENDPOINTS[e][1]).cast("int").alias("event"),
        )
        for e in endpoints
    ]
    return df.select("SAMPLE_ID", *keep, F.inline(F.array(*structs)))


def drop_missing_outcome(df: DataFrame, time: str = "time", event: str = "event") -> DataFrame:
    """Keep rows whose time is neither null nor NaN and whose event flag is present."""
    return df.filter(F.col(time).isNotNull() & ~F.isnan(F.col(time)) & F.col(event).isNotNull())


def drop_no_followup(df: DataFrame, time: str = "time", event: str = "event") -> DataFrame:
    """Drop subjects censored at time 0 (no follow-up); events at time 0 stay."""
    return df.filter(~((F.col(time) == 0) & (F.col(event) == 0)))


def censor_at_horizon(df: DataFrame, years: float = DEFAULT_YEARS, time: str = "time", event: str = "event") -> DataFrame:
    """Administrative censoring at 12 x ``years`` months: a longer time becomes the horizon with
    event 0. Both columns are rewritten in one projection so each sees the original time."""
    horizon = float(MONTHS_PER_YEAR * years)
    past = F.col(time) > F.lit(horizon)
    return df.withColumns(
        {
            time: F.when(past, F.lit(horizon)).otherwise(F.col(time)),
            event: F.when(past, F.lit(0)).otherwise(F.col(event)),
        }
    )


def with_grade(df: DataFrame, source: str = "grade") -> DataFrame:
    """Add ``grade`` (normalised, known labels only; others dropped) and its three-level ``grp``."""
    g = normalise_grade(source)
    return (
        df.withColumn("grade", g)
        .filter(F.col("grade").isin(KNOWN_GRADES))
        .withColumn("grp", recode_grade("grade"))
    )


def outcome_cohort(
    patients: DataFrame,
    endpoint: str = "OS",
    years: float | None = DEFAULT_YEARS,
    drop_zero_followup: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Distinct subjects with a present outcome, optionally without zero follow-up, censored at
    the horizon (``years=None`` keeps full follow-up). Columns: SAMPLE_ID, keep..., time, event.

    Repeated ids are whole-row copies, so projecting and filtering before de-duplicating gives
    the same rows while the filters reach the Parquet scan and the shuffle carries fewer columns.
    """
    df = select_endpoint(patients, endpoint, keep)
    df = drop_missing_outcome(df)
    if drop_zero_followup:
        df = drop_no_followup(df)
    df = distinct_subjects(df)
    if years is not None:
        df = censor_at_horizon(df, years)
    return df


def cv_cohort(patients: DataFrame, years: float = DEFAULT_YEARS, keep: list[str] | None = None, endpoint: str = "OS") -> DataFrame:
    """The cross-validation cohort: one endpoint, no zero follow-up, censored at the horizon."""
    return outcome_cohort(patients, endpoint, years, drop_zero_followup=True, keep=keep)


def graded_cohort(
    patients: DataFrame,
    endpoint: str = "OS",
    years: float | None = DEFAULT_YEARS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Subjects with an outcome and a known reported grade: SAMPLE_ID, keep..., time, event,
    grade (normalised) and grp (G1, G2, G3)."""
    keep = list(keep or [])
    df = outcome_cohort(patients, endpoint, years, keep=["grade", *keep])
    return with_grade(df)


def graded_endpoints(patients: DataFrame, years: float | None = DEFAULT_YEARS, keep: list[str] | None = None) -> DataFrame:
    """All three endpoints in long form for graded subjects, cleaned and censored per endpoint."""
    keep = list(keep or [])
    df = endpoint_long(patients, keep=["grade", *keep])
    df = distinct_subjects(drop_missing_outcome(df))
    if years is not None:
        df = censor_at_horizon(df, years)
    return with_grade(df)


def valid_flag():
    """True unless a time is negative, a flag is outside {0, 1} or a share lies outside 0..1.
    Nulls never make a row invalid."""
    bad = F.lit(False)
    for e in ENDPOINT_ORDER:
        tcol, ecol = ENDPOINTS[e]
        bad = bad | F.coalesce(F.col(tcol) < 0, F.lit(False))
        bad = bad | F.coalesce(~F.col(ecol).isin(0, 1), F.lit(False))
    for s in SHARE_COLUMNS:
        bad = bad | F.coalesce((F.col(s) < 0) | (F.col(s) > 1), F.lit(False))
    return ~bad
