"""Per-fold feature scaling fitted on training rows only, in long form.

Features are unpivoted to (fold, role, SAMPLE_ID, feature, value) so that training statistics
are one groupBy on (fold, feature), a table of folds x features that is broadcast back. Validation
rows never reach the statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, id_cols: list[str], features: list[str]) -> DataFrame:
    """Unpivot wide feature columns to (id_cols..., feature, value), keeping nulls."""
    return df.select(*id_cols, F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])))


def standard_scale(long: DataFrame, keys: list[str] | None = None, train_role: str = "train") -> DataFrame:
    """(x - mean) / sd with the training mean and population sd over non-null values; sd 0 or
    undefined counts as 1; null stays null."""
    keys = keys or ["fold"]
    stats = long.filter(F.col("role") == train_role).groupBy(*keys, "feature").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_sd")
    )
    sd = F.when(F.col("_sd").isNull() | (F.col("_sd") == 0), F.lit(1.0)).otherwise(F.col("_sd"))
    out = long.join(F.broadcast(stats), [*keys, "feature"], "left")
    return out.withColumn("value", (F.col("value") - F.col("_mean")) / sd).drop("_mean", "_sd")


def minmax_scale(long: DataFrame, keys: list[str] | None = None, train_role: str = "train") -> DataFrame:
    """(x - min) / (max - min) with training extremes, unclipped; null when x is null, the
    training range is empty or max = min."""
    keys = keys or ["fold"]
    stats = long.filter(F.col("role") == train_role).groupBy(*keys, "feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    out = long.join(F.broadcast(stats), [*keys, "feature"], "left")
    return out.withColumn("value", F.try_divide(F.col("value") - F.col("_lo"), F.col("_hi") - F.col("_lo"))).drop("_lo", "_hi")


def fill_missing(long: DataFrame, value: float = 0.0) -> DataFrame:
    """Missing scaled values become ``value`` (0 imputes the training mean after standard scaling)."""
    return long.withColumn("value", F.coalesce(F.col("value"), F.lit(float(value))))


def training_stat_arrays(
    df: DataFrame, features: list[str], keys: list[str], stats: dict[str, object], train_role: str = "train"
) -> DataFrame:
    """Per key, one array per statistic over the training rows, in ``features`` order.

    ``stats`` maps an output name to an aggregate function of a column (``F.avg``,
    ``F.stddev_pop``, ...). Training rows are unpivoted to (keys..., i, value) and aggregated on
    (keys..., i): a few small aggregates whose partial step combines map-side, where one wide
    aggregate of two statistics per feature would generate a very large method. The result has
    keys x 1 rows with arrays as long as ``features``, so it is safe to broadcast.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("_i"), F.col(f).cast("double").alias("_v")) for i, f in enumerate(features)])
    long = df.filter(F.col("role") == train_role).select(*keys, F.inline(cells))
    per_feature = long.groupBy(*keys, "_i").agg(*[fn("_v").alias(name) for name, fn in stats.items()])
    packed = per_feature.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_i", *stats))).alias("_s"))
    return packed.select(*keys, *[F.col(f"_s.{name}").alias(name) for name in stats])


def _standard_parts(df: DataFrame, features: list[str], keys: list[str], train_role: str):
    """The input joined to its key's training means and sds, and per feature the scaled value
    (sd 0 or undefined counts as 1; null when the value or the key's statistics are missing)."""
    stats = training_stat_arrays(df, features, keys, {"_mu": F.avg, "_sd": F.stddev_pop}, train_role)
    joined = df.join(F.broadcast(stats), keys, "left")
    scaled = []
    for i, f in enumerate(features):
        mu, sd = F.get(F.col("_mu"), i), F.get(F.col("_sd"), i)
        sd = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        scaled.append((F.col(f).cast("double") - mu) / sd)
    return joined, scaled


def standard_scale_wide(df: DataFrame, features: list[str], keys: list[str] | None = None, train_role: str = "train") -> DataFrame:
    """Wide-form standard scaling: per key, training mean and population sd of each feature,
    broadcast back; sd 0 or undefined counts as 1."""
    keys = keys or ["fold"]
    joined, scaled = _standard_parts(df, features, keys, train_role)
    return joined.withColumns(dict(zip(features, scaled))).drop("_mu", "_sd")


def minmax_scale_wide(df: DataFrame, features: list[str], keys: list[str] | None = None, train_role: str = "train") -> DataFrame:
    """Wide-form min-max scaling with training extremes, unclipped; null for an empty range."""
    keys = keys or ["fold"]
    stats = training_stat_arrays(df, features, keys, {"_lo": F.min, "_hi": F.max}, train_role)
    joined = df.join(F.broadcast(stats), keys, "left")
    scaled = {}
    for i, f in enumerate(features):
        lo, hi = F.get(F.col("_lo"), i), F.get(F.col("_hi"), i)
        scaled[f] = F.try_divide(F.col(f).cast("double") - lo, hi - lo)
    return joined.withColumns(scaled).drop("_lo", "_hi")


def minmax_scaled_array(df: DataFrame, features: list[str], keys: list[str] | None = None, train_role: str = "train", out: str = "x", fill: float = 0.0) -> DataFrame:
    """Like ``standard_scaled_array``, scaled by the training minimum and maximum."""
    scaled = minmax_scale_wide(df, features, keys, train_role)
    kept = [c for c in df.columns if c not in set(features)]
    return scaled.select(*kept, F.array(*[F.coalesce(f, F.lit(float(fill))) for f in features]).alias(out))


def standard_scaled_array(
    df: DataFrame, features: list[str], keys: list[str] | None = None, train_role: str = "train",
    out: str = "x", fill: float = 0.0,
) -> DataFrame:
    """Standard-scale ``features`` with per-key training statistics, fill missing values with
    ``fill`` and pack them, in order, into one array column ``out`` (one projection)."""
    keys = keys or ["fold"]
    joined, scaled = _standard_parts(df, features, keys, train_role)
    kept = [c for c in df.columns if c not in set(features)]
    return joined.select(*kept, F.array(*[F.coalesce(v, F.lit(float(fill))) for v in scaled]).alias(out))
