"""Follow-up feed: the current record per subject and endpoint, and upserts into the cohort.

The feed arrives late, repeated and out of order. The current record of a key is the one with
the latest recorded_at; ties prefer an event, then the longer time. That rule is a max over a
struct, so it is one partial + final aggregate per key with no window, and applying the same
feed again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifetable.operators.cohort import ENDPOINTS, distinct_subjects
from lifetable.sources.publishing import exists, write_text
from lifetable.sources.tables import PATIENTS_SCHEMA

LATE_DAYS = 90


def canonical_endpoint(c="endpoint"):
    e = F.upper(F.trim(F.col(c)))
    return F.when(e.isin(list(ENDPOINTS)), e)


def clean_followups(followups: DataFrame) -> DataFrame:
    """Rows with a canonical endpoint, a time and an event flag; identical repeats once."""
    f = followups.withColumn("endpoint", canonical_endpoint("endpoint"))
    f = f.filter(F.col("endpoint").isNotNull() & F.col("time_months").isNotNull() & ~F.isnan("time_months") & F.col("event").isNotNull())
    return f.dropDuplicates()


def _rank_key():
    """Struct ordered like the currency rule: recorded_at, then event, then time."""
    return F.struct(F.col("recorded_at"), F.col("event"), F.col("time_months"))


def current_followup(followups: DataFrame) -> DataFrame:
    """Per SAMPLE_ID and endpoint: the current time_months, event, recorded_at, source, and updates."""
    f = clean_followups(followups)
    return latest_records(f, F.count(F.lit(1)).cast("bigint").alias("updates"))


def latest_records(records: DataFrame, *counts) -> DataFrame:
    """The current one of each subject and endpoint's records, whatever their order or repeats."""
    best = F.max(F.struct(_rank_key().alias("k"), F.col("source")))
    return records.groupBy("SAMPLE_ID", "endpoint").agg(best.alias("b"), *counts).select(
        "SAMPLE_ID",
        "endpoint",
        F.col("b.k.time_months").alias("time_months"),
        F.col("b.k.event").alias("event"),
        F.col("b.k.recorded_at").alias("recorded_at"),
        F.col("b.source").alias("source"),
        *(["updates"] if counts else []),
    )


def load_year() -> Column:
    """The calendar year (UTC) of ``loaded_at``, whatever the session's time zone."""
    return F.year(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int")))


def yearly_states(followups: DataFrame, endpoint: str = "OS") -> DataFrame:
    """(SAMPLE_ID, time, event, since, until): what was known of each subject from one year's end to the next change.

    ``until`` is the first year in which the state no longer holds, null for the last. A subject's records are
    first reduced to the best one per year of arrival, and the best so far is carried over these few rows.
    """
    f = followups.filter((canonical_endpoint() == endpoint) & F.col("time_months").isNotNull() & ~F.isnan("time_months") & F.col("event").isNotNull())
    arrived = f.select("SAMPLE_ID", load_year().alias("since"), _rank_key().alias("record")).groupBy("SAMPLE_ID", "since").agg(F.max("record").alias("record"))
    years = Window.partitionBy("SAMPLE_ID").orderBy("since")
    best = F.max("record").over(years.rowsBetween(Window.unboundedPreceding, 0))
    return arrived.select("SAMPLE_ID", "since", F.lead("since").over(years).alias("until"), best.alias("record")).select(
        "SAMPLE_ID", F.col("record.time_months").alias("time"), F.col("record.event").alias("event"), "since", "until"
    )


def apply_current(patients: DataFrame, current: DataFrame) -> DataFrame:
    """Replace each endpoint's time and flag by the current follow-up where one exists."""
    wide = current.groupBy("SAMPLE_ID").agg(
        *[
            F.max(F.when(F.col("endpoint") == e, F.struct(F.col("time_months"), F.col("event")))).alias(f"_{e}")
            for e in ENDPOINTS
        ]
    )
    p = distinct_subjects(patients).join(wide, "SAMPLE_ID", "left")
    cols = {}
    for e, (tcol, ecol) in ENDPOINTS.items():
        cols[tcol] = F.when(F.col(f"_{e}").isNotNull(), F.col(f"_{e}.time_months")).otherwise(F.col(tcol))
        cols[ecol] = F.when(F.col(f"_{e}").isNotNull(), F.col(f"_{e}.event")).otherwise(F.col(ecol)).cast("int")
    return p.withColumns(cols).select(*[f.name for f in PATIENTS_SCHEMA.fields])


def quarantine_rows(patients: DataFrame, followups: DataFrame) -> DataFrame:
    """Follow-ups of unknown subjects or with unknown endpoints."""
    ids = patients.select("SAMPLE_ID").distinct()
    unknown_subject = followups.join(ids, "SAMPLE_ID", "left_anti").withColumn("reason", F.lit("unknown_subject"))
    unknown_endpoint = followups.filter(canonical_endpoint("endpoint").isNull()).withColumn("reason", F.lit("unknown_endpoint"))
    return unknown_subject.unionByName(unknown_endpoint)


def kept_aside(followups: DataFrame, registrations: DataFrame) -> DataFrame:
    """Follow-ups whose subject or endpoint the cohort did not know when they arrived, once each.

    ``registrations`` (code, kind, registered_at) tells since when it knows them; the first time counts.
    ``reason`` is what was unknown and ``resolved_at`` the moment from which both are known, if ever.
    """
    def known(kind: str, code: Column, name: str) -> DataFrame:
        return registrations.filter(F.col("kind") == kind).groupBy(code.alias(name)).agg(F.min("registered_at").alias(f"{kind}_since"))

    plain = F.upper(F.trim("endpoint")).alias("endpoint")
    usable = followups.filter(F.col("time_months").isNotNull() & ~F.isnan("time_months") & F.col("event").isNotNull())
    rows = usable.select("SAMPLE_ID", plain, "time_months", "event", "recorded_at", "loaded_at", "source").distinct()
    rows = rows.join(known("subject", F.col("code"), "SAMPLE_ID"), "SAMPLE_ID", "left").join(known("endpoint", F.upper(F.trim("code")), "endpoint"), "endpoint", "left")
    unknown = {k: F.coalesce(F.col(f"{k}_since") > F.col("loaded_at"), F.lit(True)) for k in ("subject", "endpoint")}
    reason = F.when(unknown["subject"] & unknown["endpoint"], "both").when(unknown["subject"], "subject").when(unknown["endpoint"], "endpoint")
    resolved = F.when(F.col("subject_since").isNotNull() & F.col("endpoint_since").isNotNull(), F.greatest("subject_since", "endpoint_since"))
    return rows.select("SAMPLE_ID", "endpoint", "time_months", "event", "recorded_at", "loaded_at", "source", reason.alias("reason"), resolved.alias("resolved_at")).filter("reason IS NOT NULL")


def refresh_table(spark: SparkSession, patients: DataFrame, followups: DataFrame, target: str) -> DataFrame:
    """Merge a feed into the cohort table at ``target``, keyed by SAMPLE_ID, and return the cohort.

    The table keeps the current record of each subject and endpoint beside the cohort, so feeds may come
    in any order, in part or again: the result is that of one feed with all their rows. Each merge
    writes a new version and then points ``target/latest`` to it in one step, so a merge that breaks off leaves
    the old one. Subjects absent from ``patients`` stay. Follow-ups of unknown subjects or
    endpoints are kept under the version's ``quarantine``, those of earlier feeds included; a record
    whose subject turns up later then counts.
    """
    base = target.rstrip("/")
    usable = followups.filter(canonical_endpoint().isNotNull() & F.col("time_months").isNotNull() & ~F.isnan("time_months") & F.col("event").isNotNull())
    records = usable.select("SAMPLE_ID", canonical_endpoint().alias("endpoint"), "time_months", "event", "recorded_at", "source")
    aside = quarantine_rows(patients, followups)
    earlier = _current_version(spark, base)
    if earlier is not None:
        known = spark.read.parquet(f"{earlier}/cohort")
        patients = patients.unionByName(known.join(patients.select("SAMPLE_ID"), "SAMPLE_ID", "left_anti"))
        records = records.unionByName(spark.read.parquet(f"{earlier}/records"))
        aside = aside.unionByName(spark.read.parquet(f"{earlier}/quarantine")).distinct()
    path = f"{base}/v{_next_version(spark, base)}"
    latest_records(records).write.mode("overwrite").parquet(f"{path}/records")
    apply_current(patients, spark.read.parquet(f"{path}/records")).write.mode("overwrite").parquet(f"{path}/cohort")
    aside.write.mode("overwrite").parquet(f"{path}/quarantine")
    write_text(spark, path, f"{base}/latest")
    return spark.read.parquet(f"{path}/cohort")


def current_table(spark: SparkSession, target: str, name: str = "cohort") -> DataFrame:
    """The ``cohort``, ``records`` or ``quarantine`` as the last merge into ``target`` left it."""
    return spark.read.parquet(f"{_current_version(spark, target.rstrip('/'))}/{name}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _current_version(spark: SparkSession, base: str) -> str | None:
    for pointer in ("latest", "current"):  # tables of earlier releases have ``current``
        if exists(spark, f"{base}/{pointer}"):
            return spark.read.text(f"{base}/{pointer}").first()[0]
    return None


def has_table(spark: SparkSession, target: str) -> bool:
    """Whether a feed was merged into ``target`` before."""
    return _current_version(spark, target.rstrip("/")) is not None


def _next_version(spark: SparkSession, base: str) -> int:
    p, fs = _fs(spark, base)
    if not fs.exists(p):
        return 0
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    nums = [int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit()]
    return max(nums, default=-1) + 1


def latency_audit(followups: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per endpoint and source: rows, late (loaded > late_days after recorded), out_of_order
    (loaded after another row of the key with a later recorded_at) and superseded rows."""
    f = clean_followups(followups)
    # One row of a key is current, even among rows that tie in all that decides.
    order = F.struct(_rank_key(), F.col("source"), F.col("loaded_at"), F.xxhash64("note"))
    cur = f.groupBy("SAMPLE_ID", "endpoint").agg(F.max(order).alias("_best"))
    x = f.join(cur, ["SAMPLE_ID", "endpoint"])
    # out_of_order: some row of the key with a later recorded_at was loaded earlier than this one.
    from lifetable.operators.splits import max_before

    x = max_before(x.withColumn("_loaded_us", F.unix_micros("loaded_at")), ["SAMPLE_ID", "endpoint"], "_loaded_us", "recorded_at", "_max_rec_before")
    late = F.col("loaded_at") > F.col("recorded_at") + F.expr(f"INTERVAL {int(late_days)} DAYS")
    ooo = F.coalesce(F.col("_max_rec_before") > F.col("recorded_at"), F.lit(False))
    sup = ~order.eqNullSafe(F.col("_best"))
    return x.groupBy("endpoint", "source").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late"),
        F.sum(F.when(ooo, 1).otherwise(0)).cast("bigint").alias("out_of_order"),
        F.sum(F.when(sup, 1).otherwise(0)).cast("bigint").alias("superseded"),
    )
