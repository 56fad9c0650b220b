"""Shared helpers for the analysis plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_rows(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A tiny literal relation (declared groups, ticks, pairs, one-row parameters) for joins.

    Built from literal structs in the JVM, so reading it starts no Python worker; a relation made
    with ``createDataFrame`` from a Python list is a parallelised Python RDD that every action
    would unpickle again.
    """
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in struct.fields])
    cells = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, struct.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*cells)))


def declared_groups(spark: SparkSession, groups: list[str], name: str = "grp") -> DataFrame:
    return literal_rows(spark, [(g,) for g in groups], f"{name} string")


def zero_fill(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in cols})
