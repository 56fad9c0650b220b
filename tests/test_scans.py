"""Curves, tests and concordance in blocks of time give what one window gives."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lifetable.operators.concordance import concordance_index
from lifetable.operators.curves import kaplan_meier
from lifetable.operators.logrank import logrank_test


@pytest.fixture(scope="module")
def cohort(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "b", None]), round(rng.choice([0.0, 7.0, rng.uniform(0, 30)]), 2), rng.randrange(2), rng.randrange(6)) for _ in range(900)]
    return spark.createDataFrame(rows, "g string, time double, event int, risk int").withColumn("k", F.lit(1)).persist()


def same(one, other):
    one, other = (sorted(df.collect(), key=str) for df in (one, other))
    assert len(one) == len(other) > 0
    for a, b in zip(one, other):
        assert [v for v in a if isinstance(v, str)] == [v for v in b if isinstance(v, str)]
        assert [v for v in a if not isinstance(v, str)] == pytest.approx([v for v in b if not isinstance(v, str)], rel=1e-12, abs=1e-15)


@pytest.mark.parametrize("width", [1.0, 7.5, 1000.0])
def test_blocks_of_time_change_nothing(cohort, width):
    curve = lambda **options: kaplan_meier(cohort, ["g"], band=True, **options).fillna("none", ["g"])
    same(curve(), curve(time_block=width))
    same(logrank_test(cohort, ["k"], "g", ["a", "b"]), logrank_test(cohort, ["k"], "g", ["a", "b"], time_block=width))
    same(concordance_index(cohort, ["k"], "risk"), concordance_index(cohort, ["k"], "risk", time_block=width))


def test_a_million_distinct_times(spark):
    n = 1_000_000
    rows = spark.range(n).select((F.col("id") * 60 / n).alias("time"), (F.xxhash64("id") % 2 == 0).cast("int").alias("event"), F.lit("all").alias("g"))
    curve = kaplan_meier(rows, ["g"], time_block=1.0)
    got = curve.agg(F.count("*").alias("n"), F.min("survival").alias("low"), F.sum("survival").alias("area"), F.sum("n_risk").alias("at_risk")).first()
    event = rows.select("event").toPandas()["event"].to_numpy()
    survival = np.cumprod(1 - event / np.arange(n, 0, -1))
    assert got["n"] == n and got["at_risk"] == n * (n + 1) // 2
    assert (got["low"], got["area"]) == pytest.approx((survival.min(), survival.sum()), rel=1e-9)
