"""Harrell's concordance index without forming pairs.

Pair (i, j) is comparable when i has an event and T_i < T_j, or T_i = T_j with j censored.
Counting runs in the order (time descending, event ascending), where "j is later than event i"
is exactly "j comes strictly before i's cell":

* comparable: per key, a running count over the event table (one row per distinct time);
* tied risk: the same count per key and risk value;
* concordant (risk_i > risk_j): continuous risks are replaced by their dense rank within the
  key (integer risks are used as offsets from the key's minimum) and split by bit level b. Two risks first differ at exactly one level; within the group that shares the
  bits above b, every event whose bit b is 1 is concordant with each later row whose bit b is 0.
  Each level is again a running count over per-(group, time) cells.

Every window partition holds distinct times of one (key, level, prefix), never subject rows, and
the total work is O(n x levels), with levels = log2 of the number of distinct risks (or of the
integer spread), computed per key inside the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lifetable.operators.frames import join_on
from lifetable.operators.scans import blocked_scan
from lifetable.session import checkpoint_dir

ROWS = 1 << 15  # rows of distinct risk and time whose levels a task counts


def _later_counts(cells: DataFrame, part: list[str], value: str, time_block: float | None = None) -> DataFrame:
    """Add ``_later`` = sum of ``value`` over strictly later (greater) times in the partition."""
    if time_block:
        cells = blocked_scan(cells, part, "time", {"_later": (F.sum, value)}, time_block, descending=True, own=False)
        return cells.withColumn("_later", F.coalesce("_later", F.lit(0)))
    w = Window.partitionBy(*part).orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return cells.withColumn("_later", F.coalesce(F.sum(value).over(w), F.lit(0)))


def _with_levels(base: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_lv``, the bit length of the key's spread of ``_u`` (0 when all risks are equal),
    computed in the plan: levels above it share all bits and decide no pair."""
    spread = base.groupBy(*keys).agg((F.max("_u") - F.min("_u")).alias("_spread"))
    spread = spread.withColumn("_lv", F.when(F.col("_spread") > 0, F.length(F.bin("_spread"))).otherwise(F.lit(0))).drop("_spread")
    return join_on(base, F.broadcast(spread) if keys else spread, keys)


def _dense_rank(base: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``risk`` by ``_u``, its 0-based dense rank within the key (distributed numbering)."""
    from lifetable.operators.splits import positions

    distinct = base.select(*keys, "risk").distinct()
    ranked = positions(distinct, keys, [F.col("risk")]).select(*keys, "risk", F.col("pos").alias("_u"))
    return base.join(ranked, [*keys, "risk"])


def _dealt_ranks(base: DataFrame, keys: list[str]) -> DataFrame:
    """``base`` with dense ranks, dealt by time to tasks of at most some ``ROWS`` rows.

    A row later grows into one per level. Dealt like this, these are counted where they arise, and what a task holds
    does not grow with the cohort; dealt by key, a task would hold every level of a key.
    """
    checkpoint_dir(base.sparkSession)
    base = base.checkpoint(eager=True)
    tasks = max(int(base.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-base.count() // ROWS))
    return _dense_rank(base, keys).repartition(tasks, *keys, "time", "_u").checkpoint(eager=True)


def concordance_index(
    df: DataFrame,
    keys: list[str],
    risk: str,
    time: str = "time",
    event: str = "event",
    time_block: float | None = None,
) -> DataFrame:
    """Per key: subjects, comparable, concordant, tied_risk and c_index (null without comparable pairs).

    Higher risk should fail earlier. Rows with a null or NaN risk, time or event are left out.
    ``time_block`` spreads a key with very many distinct times over tasks, in blocks of so many units of time.
    """
    dtype = df.schema[risk].dataType
    base = df.filter(F.col(risk).isNotNull() & F.col(time).isNotNull() & F.col(event).isNotNull())
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        base = base.filter(~F.isnan(F.col(risk)))
    base = base.select(*keys, F.col(time).cast("double").alias("time"), F.col(event).cast("int").alias("event"), F.col(risk).alias("risk"))
    # Subjects of equal risk and time count together from here on, so a risk that most of a key's
    # subjects share is no more work than any other.
    dead = F.count_if(F.col("event") == 1)
    base = base.groupBy(*keys, "risk", "time").agg(F.count(F.lit(1)).alias("_all"), dead.alias("_dead")).withColumn("_alive", F.col("_all") - F.col("_dead"))
    integral = isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
    if integral:
        span = base.groupBy(*keys).agg(F.min("risk").cast("long").alias("_lo"), F.max("risk").cast("long").alias("_hi"))
        base = join_on(base, span, keys).withColumn("_u", F.col("risk").cast("long") - F.col("_lo")).drop("_lo", "_hi")
    else:
        base = _dealt_ranks(base, keys)
    base = _with_levels(base, keys)

    def pair_counts(part: list[str], name: str) -> DataFrame:
        cells = base.groupBy(*part, "time").agg(
            F.sum("_all").alias("_n"), F.sum("_dead").alias("_d"), F.sum("_alive").alias("_c")
        )
        cells = _later_counts(cells, part, "_n", time_block)
        return cells.groupBy(*keys).agg(F.sum(F.col("_d") * (F.col("_later") + F.col("_c"))).cast("bigint").alias(name))

    comparable = pair_counts(keys, "comparable")
    tied = pair_counts([*keys, "_u"], "tied_risk")

    subjects = base.groupBy(*keys).agg(F.sum("_all").alias("subjects"))
    levels = F.sequence(F.lit(0), F.col("_lv") - 1)
    x = base.filter(F.col("_lv") > 0).select(*keys, "time", "_all", "_dead", "_alive", F.col("_u").alias("_v"), "_lv").withColumn(
        "_b", F.explode(levels)
    )
    x = x.withColumns(
        {
            "_g": F.expr("shiftright(_v, _b + 1)"),
            "_bit": F.expr("shiftright(_v, _b)").bitwiseAND(F.lit(1)),
        }
    )
    cells = x.groupBy(*keys, "_b", "_g", "time").agg(
        F.sum(F.when(F.col("_bit") == 1, F.col("_dead")).otherwise(0)).alias("_d1"),
        F.sum(F.when(F.col("_bit") == 0, F.col("_all")).otherwise(0)).alias("_n0"),
        F.sum(F.when(F.col("_bit") == 0, F.col("_alive")).otherwise(0)).alias("_c0"),
    )
    cells = _later_counts(cells, [*keys, "_b", "_g"], "_n0", time_block)
    concordant = cells.groupBy(*keys).agg(
        F.sum(F.col("_d1") * (F.col("_later") + F.col("_c0"))).cast("bigint").alias("concordant")
    )
    res = join_on(join_on(join_on(subjects, comparable, keys, "left"), concordant, keys, "left"), tied, keys, "left")
    res = res.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("comparable", "concordant", "tied_risk")})
    return res.withColumn(
        "c_index",
        F.when(F.col("comparable") > 0, (F.col("concordant") + F.lit(0.5) * F.col("tied_risk")) / F.col("comparable")),
    )
