"""Small DataFrame helpers shared by operators and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, one_row: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Add the columns of a one-row (or empty) result to every row of ``df``.

    Planned as one scalar subquery returning a struct, not as a join, so no product of the two
    sides is formed; an empty ``one_row`` gives nulls.
    """
    cols = cols or one_row.columns
    packed = one_row.select(F.struct(*[F.col(c) for c in cols]).alias("_attach")).scalar()
    return df.withColumn("_attach", packed).select("*", *[F.col(f"_attach.{c}").alias(c) for c in cols]).drop("_attach")


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``; with no keys, ``right`` must be a one-row result and is attached."""
    if keys:
        return left.join(right, keys, how)
    return attach(left, right)
