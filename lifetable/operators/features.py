"""Tile roll-ups: per-pattern and overall statistics of TILs, sTILs and necrosis, and pattern shares.

Repeated tiles (same tile_id) are removed with one shuffle on tile_id, which spreads evenly.
All 65 features of a subject then come from a single groupBy on SAMPLE_ID made of conditional,
algebraic aggregates (count, min, max, sum, sample variance), so Spark combines map-side and a
subject holding a large share of all tiles never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.functions.grades import FEATURE_PATTERNS, TUMOUR_PATTERNS

MEASURES = ["TILs", "sTILs", "necro"]
STATS = ["min", "max", "avg", "std"]
NON_TUMOUR = "Non-tumour"


def pattern_feature_names(patterns=FEATURE_PATTERNS) -> list[str]:
    """The 48 per-pattern features in model order: min and max of TILs and sTILs, then the
    necrosis extremes, then mean and sd the same way (Lepidic_min_TILs first, Solid_std_necro last)."""
    names = []
    for lo, hi in (("min", "max"), ("avg", "std")):
        for stat in (lo, hi):
            names += [f"{p}_{stat}_{m}" for p in patterns for m in ("TILs", "sTILs")]
        names += [f"{p}_{stat}_necro" for p in patterns for stat in (lo, hi)]
    return names


PATTERN_FEATURES = pattern_feature_names()
OVERALL_FEATURES = [f"{s}_{m}" for m in MEASURES for s in STATS]
SHARE_FEATURES = [f"{p}_per" for p in TUMOUR_PATTERNS]
MODEL_SHARES = [f"{p}_per" for p in FEATURE_PATTERNS]
ALL_FEATURES = PATTERN_FEATURES + OVERALL_FEATURES + SHARE_FEATURES

FEATURE_SETS = {
    "pattern": PATTERN_FEATURES,
    "pattern_shares": PATTERN_FEATURES + MODEL_SHARES,
    "overall_shares": [f"{s}_{m}" for s in STATS for m in MEASURES] + MODEL_SHARES,
}


def canonical_pattern(c="pattern"):
    """Canonical pattern name when the label matches one after trimming and ignoring case."""
    raw = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    expr = F.lit(None).cast("string")
    for p in [*TUMOUR_PATTERNS, NON_TUMOUR]:
        expr = F.when(raw == p.lower(), F.lit(p)).otherwise(expr)
    return expr


def clean_tiles(tiles: DataFrame) -> DataFrame:
    """Distinct tiles with canonical ``pattern`` and NaN measures as null."""
    # Equal tile ids are whole-row copies, so a distinct over the used columns removes repeats
    # as a hash aggregate (no per-column first() buffers) and shuffles by an even hash.
    t = tiles.select("tile_id", "SAMPLE_ID", "pattern", *MEASURES).distinct().select(
        "SAMPLE_ID",
        canonical_pattern("pattern").alias("pattern"),
        *[F.nanvl(F.col(m), F.lit(None).cast("double")).alias(m) for m in MEASURES],
    )
    return t


def subject_statistics(tiles: DataFrame) -> DataFrame:
    """One row per subject: for every feature pattern p and measure m the columns p|m|n,
    p|m|min, p|m|max, p|m|avg, p|m|std; the same over all tiles as |m|...; tile counts per
    tumour pattern (tiles|p) and in total (tiles).

    The heavy pass is one grouping-sets aggregate over (SAMPLE_ID, pattern) and (SAMPLE_ID) with
    16 aggregates, which keeps whole-stage code generation and combines map-side; its output (a
    few rows per subject) is then pivoted to wide form by a second, small aggregate.
    """
    t = clean_tiles(tiles)
    aggs = [F.count(F.lit(1)).alias("tiles")]
    for m in MEASURES:
        aggs += [
            F.count(m).alias(f"{m}|n"), F.min(m).alias(f"{m}|min"), F.max(m).alias(f"{m}|max"),
            F.avg(m).alias(f"{m}|avg"), F.stddev_samp(m).alias(f"{m}|std"),
        ]
    # Two grouping sets (per pattern, per subject) instead of a rollup, whose grand total would
    # expand every tile a third time only to be filtered away.
    sets = [[F.col("SAMPLE_ID"), F.col("pattern")], [F.col("SAMPLE_ID")]]
    rolled = t.groupingSets(sets, "SAMPLE_ID", "pattern").agg(*aggs, F.grouping_id().alias("_gid"))
    per_pattern = (F.col("_gid") == 0)
    overall = F.col("_gid") == 1
    wide = []
    for p in FEATURE_PATTERNS:
        for m in MEASURES:
            for s in ("n", *STATS):
                wide.append(F.max(F.when(per_pattern & (F.col("pattern") == p), F.col(f"`{m}|{s}`"))).alias(f"{p}|{m}|{s}"))
    for m in MEASURES:
        for s in ("n", *STATS):
            wide.append(F.max(F.when(overall, F.col(f"`{m}|{s}`"))).alias(f"|{m}|{s}"))
    for p in TUMOUR_PATTERNS:
        wide.append(F.coalesce(F.max(F.when(per_pattern & (F.col("pattern") == p), F.col("tiles"))), F.lit(0)).alias(f"tiles|{p}"))
    wide.append(F.max(F.when(overall, F.col("tiles"))).alias("tiles"))
    out = rolled.groupBy("SAMPLE_ID").agg(*wide)
    zero_n = {f"{p}|{m}|n": F.coalesce(F.col(f"`{p}|{m}|n`"), F.lit(0)) for p in FEATURE_PATTERNS for m in MEASURES}
    return out.withColumns(zero_n)


def _with_features(stats: DataFrame) -> DataFrame:
    tumour = sum((F.col(f"`tiles|{p}`") for p in TUMOUR_PATTERNS), F.lit(0))
    cols = {"tumour_tiles": tumour.cast("bigint")}
    for p in FEATURE_PATTERNS:
        for m in MEASURES:
            for s in STATS:
                cols[f"{p}_{s}_{m}"] = F.col(f"`{p}|{m}|{s}`")
    for m in MEASURES:
        for s in STATS:
            cols[f"{s}_{m}"] = F.col(f"`|{m}|{s}`")
    for p in TUMOUR_PATTERNS:
        cols[f"{p}_per"] = F.when(tumour > 0, F.col(f"`tiles|{p}`") / tumour)
    return stats.select("SAMPLE_ID", "tiles", *[c.alias(n) for n, c in cols.items()])


def tile_feature_table(tiles: DataFrame) -> DataFrame:
    """SAMPLE_ID, tiles, tumour_tiles and the 65 features (48 per pattern, 12 overall, 5 shares)."""
    return _with_features(subject_statistics(tiles)).select("SAMPLE_ID", "tiles", "tumour_tiles", *ALL_FEATURES)


def pattern_features_long(tiles: DataFrame) -> DataFrame:
    """Long form: one row per subject, feature pattern and measure with n, min, max, avg, std."""
    st = subject_statistics(tiles)
    rows = [
        F.struct(
            F.lit(p).alias("pattern"),
            F.lit(m).alias("measure"),
            F.col(f"`{p}|{m}|n`").cast("bigint").alias("n"),
            *[F.col(f"`{p}|{m}|{s}`").alias(s) for s in STATS],
        )
        for p in FEATURE_PATTERNS
        for m in MEASURES
    ]
    return st.select("SAMPLE_ID", F.inline(F.array(*rows)))


def overall_features(tiles: DataFrame) -> DataFrame:
    """Per subject: min, max, mean and sample sd of each measure over all its tiles."""
    return tile_feature_table(tiles).select("SAMPLE_ID", *[f"{s}_{m}" for m in MEASURES for s in STATS])


def pattern_shares(tiles: DataFrame) -> DataFrame:
    """Per subject: tumour tile count and the share of each tumour pattern."""
    return tile_feature_table(tiles).select("SAMPLE_ID", "tumour_tiles", *SHARE_FEATURES)


def mean_tils_score(tiles: DataFrame) -> DataFrame:
    """SAMPLE_ID, score: mean TILs over the subject's distinct tiles (null and NaN ignored)."""
    t = tiles.select("tile_id", "SAMPLE_ID", "TILs").distinct()
    return t.groupBy("SAMPLE_ID").agg(F.avg(F.nanvl(F.col("TILs"), F.lit(None).cast("double"))).alias("score")).filter(
        F.col("score").isNotNull()
    )


def slide_features(tiles: DataFrame) -> DataFrame:
    """(SAMPLE_ID, slide_id, feature, value): each slide's mean measures and pattern shares, where it has them."""
    t = tiles.select("tile_id", "SAMPLE_ID", "slide_id", "pattern", *MEASURES).distinct().withColumn("pattern", canonical_pattern("pattern"))
    means = [F.avg(F.nanvl(F.col(m), F.lit(None).cast("double"))).alias(m) for m in MEASURES]
    counts = [F.count_if(F.col("pattern") == p).alias(f"{p}_per") for p in TUMOUR_PATTERNS]
    slides = t.groupBy("SAMPLE_ID", "slide_id").agg(*means, *counts)
    tumour = sum((F.col(p) for p in SHARE_FEATURES), F.lit(0))
    values = {m: F.col(m) for m in MEASURES} | {p: F.try_divide(F.col(p).cast("double"), tumour) for p in SHARE_FEATURES}
    cells = F.array(*[F.struct(F.lit(f).alias("feature"), v.alias("value")) for f, v in values.items()])
    return slides.select("SAMPLE_ID", "slide_id", F.inline(cells)).filter("value IS NOT NULL")


def agreement_within(values: DataFrame, unit: str, feature: str = "feature", value: str = "value") -> DataFrame:
    """Per feature, how well the values of one ``unit`` agree: units, values, mean squares and intraclass correlation.

    One-way analysis of variance over units with two values or more, of unequal numbers; null where undefined.
    """
    per_unit = values.groupBy(feature, unit).agg(F.count(value).alias("k"), F.avg(value).alias("m"), F.var_pop(value).alias("v")).filter("k > 1")
    whole = per_unit.groupBy(feature).agg((F.sum(F.col("k") * F.col("m")) / F.sum("k")).alias("grand"))
    x = per_unit.join(whole, feature).groupBy(feature).agg(
        F.count(F.lit(1)).alias("units"), F.sum("k").alias("values"), F.sum(F.col("k") * F.col("k")).alias("squares"),
        F.sum(F.col("k") * F.pow(F.col("m") - F.col("grand"), 2)).alias("between"), F.sum(F.col("k") * F.col("v")).alias("within"),
    )
    x = x.withColumns({
        "between_ms": F.try_divide(F.col("between"), F.col("units") - 1), "within_ms": F.try_divide(F.col("within"), F.col("values") - F.col("units")),
        "k0": F.try_divide(F.col("values") - F.col("squares") / F.col("values"), F.col("units") - 1),
    })
    icc = F.try_divide(F.col("between_ms") - F.col("within_ms"), F.col("between_ms") + (F.col("k0") - 1) * F.col("within_ms"))
    return x.select(feature, "units", "values", "between_ms", "within_ms", icc.alias("icc"))


QUALITY_CHECKS = [
    "repeat", "unknown_subject", "pattern_null", "pattern_unrecognised", "pattern_not_canonical",
    "TILs_null", "sTILs_null", "necro_null", "TILs_nan", "measure_out_of_range",
]


def tile_flags(tiles: DataFrame, subject_ids: DataFrame) -> DataFrame:
    """Tile rows with one boolean column per row-level check (all but 'repeat')."""
    known = subject_ids.select("SAMPLE_ID").distinct().withColumn("_known", F.lit(True))
    t = tiles.join(known, "SAMPLE_ID", "left")
    canon = canonical_pattern("pattern")
    written = F.col("pattern").isin([*TUMOUR_PATTERNS, NON_TUMOUR])

    def out(c, lo, hi=None):
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        bad = F.col(c) < lo if hi is None else (F.col(c) < lo) | (F.col(c) > hi)
        return ok & bad

    return t.withColumns(
        {
            "unknown_subject": F.col("_known").isNull(),
            "pattern_null": F.col("pattern").isNull(),
            "pattern_unrecognised": F.col("pattern").isNotNull() & canon.isNull(),
            "pattern_not_canonical": canon.isNotNull() & ~written,
            "TILs_null": F.col("TILs").isNull(),
            "sTILs_null": F.col("sTILs").isNull(),
            "necro_null": F.col("necro").isNull(),
            "TILs_nan": F.coalesce(F.isnan(F.col("TILs")), F.lit(False)),
            "measure_out_of_range": out("TILs", 0.0) | out("sTILs", 0.0, 1.0) | out("necro", 0.0, 1.0),
        }
    ).drop("_known")


def tile_quality_audit(tiles: DataFrame, subject_ids: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Rows flagged by each check (all ten present); flagged distinct tiles optionally written
    to ``quarantine_path`` with the names of their checks."""
    flagged = tile_flags(tiles, subject_ids)
    row_checks = QUALITY_CHECKS[1:]
    counts = flagged.groupBy().agg(
        (F.count(F.lit(1)) - F.count_distinct("tile_id")).cast("bigint").alias("repeat"),
        *[F.count_if(F.col(c)).alias(c) for c in row_checks],
    )
    if quarantine_path:
        repeats = tiles.groupBy("tile_id").count().filter("count > 1").select("tile_id", F.lit(True).alias("repeat"))
        names = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in QUALITY_CHECKS]))
        q = flagged.join(repeats, "tile_id", "left").withColumn("checks", names).filter(F.size("checks") > 0).dropDuplicates(["tile_id"])
        q.select(*tiles.columns, "checks").write.mode("overwrite").parquet(quarantine_path)
    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("tile_rows")) for c in QUALITY_CHECKS])))
