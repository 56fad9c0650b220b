"""Running totals over keys that are too large for one task.

A window function holds a key's rows in one task. Here the rows of a key are cut into blocks of their order
column. Each block is totalled, the totals of earlier blocks are added up over this small table, and what a
block carries in joins its rows as one more row in front, so no key is ever gathered and no join is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def blocked_scan(
    df: DataFrame, keys: list[str], order: str, totals: dict[str, tuple[Callable[[str], Column], str]], width: float,
    descending: bool = False, own: bool = True,
) -> DataFrame:
    """Add running totals of ``df`` along ``order`` within ``keys``; ``order`` must not repeat within a key.

    ``totals`` maps each new column to an aggregate that can be applied to its own results (``F.sum``, ``F.max``,
    ``F.product``) and its input column. Blocks are ``width`` units of ``order`` wide. ``own`` tells whether a
    row's own value counts. Where nothing comes before, a total without own values is null.
    """
    direction = (lambda c: F.col(c).desc()) if descending else (lambda c: F.col(c).asc())
    rows = df.withColumns({"_block": F.floor(F.col(order) / width), "_row": F.lit(1)})
    blocks = rows.groupBy(*keys, "_block").agg(*[f(c).alias(out) for out, (f, c) in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy(direction("_block")).rowsBetween(Window.unboundedPreceding, -1)
    inputs: dict[str, Column] = {}
    for out, (f, c) in totals.items():
        inputs[c] = f(out).over(earlier)
    if len(inputs) < len(totals):
        raise ValueError("each total needs an input column of its own")
    carried = blocks.select(*keys, "_block", F.lit(0).alias("_row"), *[v.cast(df.schema[c].dataType).alias(c) for c, v in inputs.items()])
    both = rows.unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_block").orderBy("_row", direction(order)).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    scanned = both.withColumns({out: f(c).over(so_far) for out, (f, c) in totals.items()})
    return scanned.filter(F.col("_row") == 1).drop("_row", "_block")
