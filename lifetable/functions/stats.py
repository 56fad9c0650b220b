"""Statistical tails and the text labels used in reports."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chi2_sf(statistic, df) -> Column:
    """Upper tail P(X >= x) of the chi-square distribution with ``df`` degrees of freedom.

    Evaluated on the JVM by the regularized upper incomplete gamma function Q(df/2, x/2) of the
    commons-math library bundled with Spark. 1 at x <= 0; null when either input is null.
    """
    x = _c(statistic).cast("double")
    k = _c(df).cast("double")
    q = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        k / F.lit(2.0),
        x / F.lit(2.0),
    ).cast("double")
    return F.when(x.isNull() | k.isNull() | (k <= 0), F.lit(None).cast("double")).when(x <= 0, F.lit(1.0)).otherwise(q)


def p_value_label(p) -> Column:
    """'p < 0.0001' below 1e-4, else 'p = ' and p rounded half-even to 4 decimals, no trailing zeros."""
    p = _c(p)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < F.lit(0.0001), F.lit("p < 0.0001"))
        .otherwise(F.concat(F.lit("p = "), F.call_function("format_number", p, F.lit("0.0###"))))
    )


def c_index_label(c) -> Column:
    """'c-index = ' and the value with exactly three decimals, rounded half-even."""
    c = _c(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("c-index = "), F.call_function("format_number", c, F.lit(3)))
    )


@F.pandas_udf(T.StringType())
def _general_format(values: pd.Series, digits: pd.Series) -> pd.Series:
    return pd.Series(
        [format(float("nan") if pd.isna(v) else float(v), f".{int(d)}") for v, d in zip(values, digits)],
        dtype=object,
    )


def general_format(value, digits: int) -> Column:
    """``value`` with ``digits`` significant digits in Python's general format ('0.59', '1.2e-05');
    a missing value is written 'nan', as Python writes a float NaN.

    Applied to one-row summaries only, so the Arrow round trip is negligible.
    """
    return _general_format(_c(value).cast("double"), F.lit(digits))
