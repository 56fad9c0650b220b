"""Grade rules as native column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reported grade labels, in order; '-' in the source means "not reported".
KNOWN_GRADES = ["G1", "G1-G2", "G2", "G2-G3", "G3"]
# The three groups that mixed grades are rounded up to.
GRADE_GROUPS = ["G1", "G2", "G3"]
# Growth patterns recognised in tile classifications, and the four used for per-pattern features.
TUMOUR_PATTERNS = ["Lepidic", "Acinar", "Papillary", "Micropapillary", "Solid"]
FEATURE_PATTERNS = ["Lepidic", "Acinar", "Papillary", "Solid"]
# Share-derived grading threshold: micropapillary + solid share at or above this gives G3.
HIGH_GRADE_SHARE = 0.2


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_grade(c) -> Column:
    """Remove all white space and upper-case: ' g1 - g2 ' becomes 'G1-G2'."""
    return F.upper(F.regexp_replace(_c(c), r"\s+", ""))


def known_grade(c) -> Column:
    """The normalised grade when it is one of the known labels, else null."""
    g = normalise_grade(c)
    return F.when(g.isin(KNOWN_GRADES), g)


def recode_grade(c) -> Column:
    """Round mixed grades up: G1-G2 becomes G2 and G2-G3 becomes G3. Expects a normalised grade."""
    g = _c(c)
    return (
        F.when(g == "G1", F.lit("G1"))
        .when(g.isin("G1-G2", "G2"), F.lit("G2"))
        .when(g.isin("G2-G3", "G3"), F.lit("G3"))
    )


def grade_score(c) -> Column:
    """Ordinal risk 1, 2, 3 of a normalised (possibly mixed) grade; mixed grades round up."""
    g = _c(c)
    return (
        F.when(g == "G1", F.lit(1))
        .when(g.isin("G1-G2", "G2"), F.lit(2))
        .when(g.isin("G2-G3", "G3"), F.lit(3))
    )


def group_score(c) -> Column:
    """Ordinal risk 1, 2, 3 of a three-level group G1, G2, G3."""
    g = _c(c)
    return F.when(g == "G1", F.lit(1)).when(g == "G2", F.lit(2)).when(g == "G3", F.lit(3))


def one_vs_rest(c, target: str) -> Column:
    """Target label or 'Rest' for a normalised grade.

    G1 against the rest keeps G1-G2 in the rest; G3 against the rest counts G2-G3 as G3.
    """
    g = _c(c)
    if target == "G1":
        return F.when(g == "G1", F.lit("G1")).otherwise(F.lit("Rest"))
    if target == "G3":
        return F.when(g.isin("G3", "G2-G3"), F.lit("G3")).otherwise(F.lit("Rest"))
    raise ValueError(f"one-vs-rest target must be 'G1' or 'G3', not {target!r}")


def who_grade(
    lepidic="lepidic_per",
    acinar="acinar_per",
    papillary="papillary_per",
    micropapillary="micropapillary_per",
    solid="solid_per",
) -> Column:
    """Grade from growth-pattern shares.

    G3 when micropapillary + solid >= 0.2; else G1 when lepidic is strictly above both acinar and
    papillary; else G2. Shares must already have NaN as null; a comparison with null is false, so a
    subject with no shares is G2.
    """
    lep, aci, pap, mic, sol = (_c(x) for x in (lepidic, acinar, papillary, micropapillary, solid))
    return (
        F.when(mic + sol >= F.lit(HIGH_GRADE_SHARE), F.lit("G3"))
        .when((lep > aci) & (lep > pap), F.lit("G1"))
        .otherwise(F.lit("G2"))
    )
