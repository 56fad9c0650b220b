"""Kaplan-Meier curves, log-log Greenwood bands and at-risk tables.

Subjects are first reduced to an event table with one row per key and distinct time (a partial +
final aggregate, so it is cheap however large the cohort). Running risk sets and the product-limit
estimate are windows over that table, partitioned by the keys: a window partition holds one key's
distinct times, never its subject rows. Where times are so fine that even these are many, ``time_block``
cuts a key into blocks of so many units of time, which spread over tasks; the curve is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifetable.operators.scans import blocked_scan

Z95 = 1.959964  # two-sided 95% normal quantile used for the band
HALF = 0.5 + 1e-12  # a running product may end just above one half where the exact curve reaches it
DEFAULT_TICKS = [0.0, 10.0, 20.0, 30.0, 40.0, 50.0, 60.0]


def event_table(df: DataFrame, keys: list[str], time: str = "time", event: str = "event") -> DataFrame:
    """keys..., time, n (subjects with that time), n_event, n_censored."""
    return df.groupBy(*keys, F.col(time).alias("time")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col(event) == 1, 1).otherwise(0)).cast("bigint").alias("n_event"),
        F.sum(F.when(F.col(event) == 1, 0).otherwise(1)).cast("bigint").alias("n_censored"),
    )


def _with_risk_sets(et: DataFrame, keys: list[str], time_block: float | None = None) -> DataFrame:
    """Add n_risk = subjects with time >= t, from one ascending window over the event table."""
    if time_block:
        return blocked_scan(et, keys, "time", {"n_risk": (F.sum, "n")}, time_block, descending=True)
    asc = Window.partitionBy(*keys).orderBy("time")
    before = asc.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    return et.withColumn(
        "n_risk", (F.sum("n").over(whole) - F.coalesce(F.sum("n").over(before), F.lit(0))).cast("bigint")
    )


def kaplan_meier(
    df: DataFrame,
    keys: list[str],
    time: str = "time",
    event: str = "event",
    origin: bool = True,
    band: bool = False,
    time_block: float | None = None,
) -> DataFrame:
    """Product-limit curve per key: one row per distinct time, censor-only times included.

    Columns: keys..., time, n_risk, n_event, n_censored, survival (and ci_lower, ci_upper with
    ``band``). With ``origin``, a key with no subject at time 0 gets a row (0, n_risk = size,
    zero counts, survival 1). Survival uses a running product, so it can reach 0.
    """
    et = _with_risk_sets(event_table(df, keys, time, event), keys, time_block)
    asc = Window.partitionBy(*keys).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    step = F.lit(1.0) - F.col("n_event") / F.col("n_risk")
    greenwood = F.try_divide(F.col("n_event").cast("double"), F.col("n_risk") * (F.col("n_risk") - F.col("n_event")))
    steps = {"survival": (F.product, step), "gw": (F.sum, F.coalesce(greenwood, F.lit(0.0))), "gw_inf": (F.max, F.when(F.col("n_risk") == F.col("n_event"), 1).otherwise(0))}
    if time_block:
        et = et.withColumns({f"_{name}": value for name, (_, value) in steps.items()})
        curve = blocked_scan(et, keys, "time", {name: (f, f"_{name}") for name, (f, _) in steps.items()}, time_block).drop(*[f"_{name}" for name in steps])
    else:
        curve = et.withColumns({name: f(value).over(asc) for name, (f, value) in steps.items()})
    if origin:
        first = curve.groupBy(*keys).agg(F.min("time").alias("t0"), F.sum("n").alias("size"))
        extra = first.filter(F.col("t0") > 0).select(
            *keys,
            F.lit(0.0).alias("time"),
            F.col("size").alias("n"),
            F.lit(0).cast("bigint").alias("n_event"),
            F.lit(0).cast("bigint").alias("n_censored"),
            F.col("size").cast("bigint").alias("n_risk"),
            F.lit(1.0).alias("survival"),
            F.lit(0.0).alias("gw"),
            F.lit(0).alias("gw_inf"),
        )
        curve = curve.unionByName(extra)
    out = [*keys, "time", "n_risk", "n_event", "n_censored", "survival"]
    if band:
        curve = with_band(curve)
        out += ["ci_lower", "ci_upper"]
    return curve.select(*out)


def cumulative_incidence(df: DataFrame, keys: list[str], causes: list[str], time: str = "time", cause: str = "cause") -> DataFrame:
    """Share of subjects lost to each of several competing causes by each distinct time, per key.

    ``cause`` names what ended a subject's follow-up, null if it was censored. Columns: keys..., time, n_risk, per cause
    c its events ``c_deaths``, the Kaplan-Meier ``survival`` of all causes, and ``c_incidence``: the sum over times so far
    of the survival just before, times the share of those at risk lost to c. Survival and incidences add up to 1.
    """
    counts = [F.count_if(F.col(cause) == c).alias(f"{c}_deaths") for c in causes]
    at = _with_risk_sets(df.groupBy(*keys, F.col(time).alias("time")).agg(F.count(F.lit(1)).alias("n"), *counts), keys)
    order = Window.partitionBy(*keys).orderBy("time")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    lost = sum((F.col(f"{c}_deaths") for c in causes), F.lit(0))
    curve = at.withColumn("survival", F.product(1 - lost / F.col("n_risk")).over(running))
    curve = curve.withColumn("_before", F.lag("survival", 1, 1.0).over(order))
    curve = curve.withColumns({f"{c}_incidence": F.sum(F.col("_before") * F.col(f"{c}_deaths") / F.col("n_risk")).over(running) for c in causes})
    return curve.select(*keys, "time", "n_risk", *[f"{c}_deaths" for c in causes], "survival", *[f"{c}_incidence" for c in causes])


def with_band(curve: DataFrame, survival: str = "survival", variance: str = "gw") -> DataFrame:
    """95% log-log band: c = z sqrt(v) / |ln S|, band [S^exp(c), S^exp(-c)]; [1, 1] while S = 1
    and [0, 0] once S = 0."""
    s = F.col(survival)
    c = F.lit(Z95) * F.sqrt(F.col(variance)) / F.abs(F.log(s))
    lower = F.when(s >= 1.0, 1.0).when(s <= 0.0, 0.0).otherwise(F.pow(s, F.exp(c)))
    upper = F.when(s >= 1.0, 1.0).when(s <= 0.0, 0.0).otherwise(F.pow(s, F.exp(-c)))
    return curve.withColumns({"ci_lower": lower, "ci_upper": upper})


def survival_at(
    df: DataFrame,
    keys: list[str],
    at: float,
    time: str = "time",
    event: str = "event",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Per key: subjects, events and S(at) with its band, from the curve row at the last time <= at.

    ``groups`` (a DataFrame of the declared keys) makes empty keys appear with zero counts and
    null estimates.
    """
    curve = kaplan_meier(df, keys, time, event, origin=True, band=True)
    est = (
        curve.filter(F.col("time") <= F.lit(float(at)))
        .groupBy(*keys)
        .agg(
            F.max_by(F.struct("survival", "ci_lower", "ci_upper"), F.col("time")).alias("s"),
        )
        .select(*keys, F.col("s.survival").alias("survival"), F.col("s.ci_lower").alias("ci_lower"), F.col("s.ci_upper").alias("ci_upper"))
    )
    counts = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("subjects"),
        F.sum(F.when(F.col(event) == 1, 1).otherwise(0)).cast("bigint").alias("events"),
        F.sum(F.when(F.col(event) == 1, 0).otherwise(1)).cast("bigint").alias("censored"),
    )
    res = counts.join(est, keys, "left")
    if groups is not None:
        res = groups.join(res, keys, "left").withColumns(
            {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("subjects", "events", "censored")}
        )
    return res


def median_survival(df: DataFrame, keys: list[str], time: str = "time", event: str = "event") -> DataFrame:
    """Per key: subjects, events and the smallest time with S(t) <= 0.5 (null if never reached)."""
    curve = kaplan_meier(df, keys, time, event, origin=False)
    med = curve.groupBy(*keys).agg(
        F.min(F.when(F.col("survival") <= HALF, F.col("time"))).alias("median_months"),
        F.sum(F.col("n_event") + F.col("n_censored")).cast("bigint").alias("subjects"),
        F.sum("n_event").cast("bigint").alias("events"),
    )
    return med


def at_risk_table(
    df: DataFrame,
    keys: list[str],
    ticks: list[float] | None = None,
    time: str = "time",
    event: str = "event",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Counts at the end of each tick: at_risk (time > tick), censored and events (time <= tick).

    Computed on the event table exploded by the few ticks. ``groups`` lists the declared keys so
    that every (key, tick) row is present, zeros included.
    """
    ticks = [float(t) for t in (ticks or DEFAULT_TICKS)]
    et = event_table(df, keys, time, event)
    tick_arr = F.array(*[F.lit(t) for t in ticks])
    x = et.withColumn("tick", F.explode(tick_arr))
    agg = x.groupBy(*keys, "tick").agg(
        F.sum(F.when(F.col("time") > F.col("tick"), F.col("n")).otherwise(0)).cast("bigint").alias("at_risk"),
        F.sum(F.when(F.col("time") <= F.col("tick"), F.col("n_censored")).otherwise(0)).cast("bigint").alias("censored"),
        F.sum(F.when(F.col("time") <= F.col("tick"), F.col("n_event")).otherwise(0)).cast("bigint").alias("events"),
    )
    if groups is not None:
        grid = groups.withColumn("tick", F.explode(tick_arr))
        agg = grid.join(agg, [*keys, "tick"], "left").withColumns(
            {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("at_risk", "censored", "events")}
        )
    return agg
