"""How deep tiles lie in the tumour: their distance to the nearest tile outside it, on the same slide.

Tiles are first summed up by place. Slides are cut into large square cells, and most lie in one. From cells alone follows
which others may hold the nearest outside tile of a cell; only their outside places are sent there. So distances are
exact, a task holds one cell's places at a time however many tiles they have, and work grows with the number of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifetable.operators.features import NON_TUMOUR, canonical_pattern
from lifetable.session import checkpoint_dir, ship_library

CELL = 512
SLIDE = ["SAMPLE_ID", "slide_id"]
FEW = 1 << 16  # pairs of places that are simply compared


def squared_distances(x: np.ndarray, y: np.ndarray, ox: np.ndarray, oy: np.ndarray) -> np.ndarray:
    """From each place (x, y) to the nearest of the places (ox, oy).

    Among many places, rows of the others are searched from the nearest on, until none can be closer.
    """
    if len(x) * len(ox) <= FEW:
        return ((x[:, None] - ox) ** 2 + (y[:, None] - oy) ** 2).min(axis=1)
    order = np.lexsort((ox, oy))
    rows, starts = np.unique(oy[order], return_index=True)
    others, found = np.split(ox[order], starts[1:]), np.empty(len(x), np.int64)
    by_row = np.argsort(y, kind="stable")
    for at in np.split(by_row, np.flatnonzero(np.diff(y[by_row])) + 1):
        px, best = x[at], np.full(len(at), np.iinfo(np.int64).max)
        apart = np.abs(rows - y[at[0]])
        for k in np.argsort(apart, kind="stable"):
            if apart[k] ** 2 >= best.max():
                break
            right = np.searchsorted(others[k], px)
            across = np.minimum(np.abs(px - others[k][np.maximum(right - 1, 0)]), np.abs(px - others[k][np.minimum(right, len(others[k]) - 1)]))
            best = np.minimum(best, across**2 + apart[k] ** 2)
        found[at] = best
    return found


def _cells(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole cells from rows sorted by ``keys``, with the row at which each cell starts and the end."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        for k in keys:
            new[1:] |= pc.not_equal(batch[k][1:], batch[k][:-1]).to_numpy(zero_copy_only=False)
            new[0] |= bool(held) and held[-1][k][-1] != batch[k][0]
        starts = np.flatnonzero(new)
        if len(starts):
            before = sum(b.num_rows for b in held)
            whole = pa.Table.from_batches([*held, batch.slice(0, starts[-1])])
            yield whole, np.unique([0, *(starts + before)])
            held = []
            batch = batch.slice(starts[-1])
        held.append(batch)
    if held:
        yield (last := pa.Table.from_batches(held)), np.array([0, last.num_rows])


def _cells_in_reach(places: DataFrame, cell: int) -> DataFrame:
    """(SLIDE, cx, cy, ex, ey): for each cell with tumour, the other cells that may hold its nearest outside tile."""
    cells = places.groupBy(*SLIDE, "cx", "cy").agg(F.bool_or(F.col("tiles") > 0).alias("tumour"), F.bool_or("outside").alias("outside"))
    outer = cells.filter("outside").select(*SLIDE, F.col("cx").alias("ex"), F.col("cy").alias("ey"))
    across, down = F.abs(F.col("cx") - F.col("ex")) * cell, F.abs(F.col("cy") - F.col("ey")) * cell

    def squared(by: int):
        return sum(F.greatest(d + by, F.lit(0)).cast("double") ** 2 for d in (across, down))

    pairs = cells.filter("tumour").drop("tumour", "outside").join(outer, SLIDE).withColumns({"_least": squared(1 - cell), "_most": squared(cell - 1)})
    pairs = pairs.withColumn("_most", F.min("_most").over(Window.partitionBy(*SLIDE, "cx", "cy")))
    return pairs.filter("_least <= _most AND (cx != ex OR cy != ey)").drop("_least", "_most")


def tile_depths(tiles: DataFrame, measures: list[str], cell: int = CELL) -> DataFrame:
    """SAMPLE_ID, slide_id, x, y, depth, tiles and per measure m the m_n, m_sum, m_squares, m_min and m_max of its tumour tiles.

    One row per place with tumour on a slide that has an outside tile. Rows of equal tile_id are copies and count once;
    null and NaN measures are skipped.
    """
    spark = tiles.sparkSession
    ship_library(spark)
    checkpoint_dir(spark)
    values = {m: F.nanvl(F.col(m).cast("double"), F.lit(None).cast("double")) for m in measures}
    once = tiles.select(*SLIDE, "x", "y", "tile_id", canonical_pattern().alias("pattern"), *[v.alias(m) for m, v in values.items()])
    once = once.filter("pattern IS NOT NULL").dropna(subset=[*SLIDE, "x", "y"])
    # Dealt by place, copies meet and are summed up where they are.
    once = once.repartition(*SLIDE, "x", "y").distinct()
    tumour = F.col("pattern") != NON_TUMOUR
    sums = []
    for m in measures:
        value = F.when(tumour, F.col(m))
        sums += [f(v).alias(f"{m}_{name}") for name, f, v in (("n", F.count, value), ("sum", F.sum, value), ("squares", F.sum, value * value), ("min", F.min, value), ("max", F.max, value))]
    places = once.groupBy(*SLIDE, "x", "y").agg(F.count_if(tumour).alias("tiles"), F.bool_or(~tumour).alias("outside"), *sums)
    places = places.withColumns({"cx": F.floor(F.col("x") / cell), "cy": F.floor(F.col("y") / cell)}).checkpoint(eager=True)

    outside = places.filter("outside").select(*SLIDE, F.col("cx").alias("ex"), F.col("cy").alias("ey"), "x", "y", "outside", F.lit(0).cast("long").alias("tiles"))
    sent = outside.join(_cells_in_reach(places, cell), [*SLIDE, "ex", "ey"]).drop("ex", "ey")
    keys = [*SLIDE, "cx", "cy"]
    met = places.unionByName(sent, allowMissingColumns=True).repartition(*keys).sortWithinPartitions(*keys)
    kept = [c for c in places.columns if c not in ("outside", "cx", "cy")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _cells(batches, keys):
            x, y = (table[c].to_numpy().astype(np.int64) for c in ("x", "y"))
            inside, outer = table["tiles"].to_numpy() > 0, table["outside"].to_numpy()
            depth = np.full(len(x), np.nan)
            for start, end in zip(bounds[:-1], bounds[1:]):
                i, o = start + np.flatnonzero(inside[start:end]), start + np.flatnonzero(outer[start:end])
                if len(i) and len(o):
                    depth[i] = np.sqrt(squared_distances(x[i], y[i], x[o], y[o]))
            found = table.select(kept).append_column("depth", pa.array(depth)).filter(pa.array(~np.isnan(depth)))
            yield from found.to_batches()

    schema = ", ".join(f"`{n}` {kind}" for n, kind in places.select(*kept).dtypes) + ", depth double"
    return met.mapInArrow(measure, schema)


def depth_correlations(depths: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Per subject: slides, tumour_tiles, mean_depth, and each measure's correlation with depth, named as ``measures`` says.

    A correlation is null where depth or measure has fewer than two distinct values among the tiles that have both.
    """
    d, sums, result = F.col("depth"), [], []
    for m, name in measures.items():
        n = F.col(f"{m}_n")
        measured = F.when(n > 0, d)
        terms = {"n": n, "d": n * d, "dd": n * d * d, "m": F.col(f"{m}_sum"), "mm": F.col(f"{m}_squares"), "dm": d * F.col(f"{m}_sum")}
        sums += [F.sum(v).alias(f"_{m}_{k}") for k, v in terms.items()]
        sums.append(((F.min(measured) < F.max(measured)) & (F.min(f"{m}_min") < F.max(f"{m}_max"))).alias(f"_{m}_varies"))
        s = {k: F.col(f"_{m}_{k}") for k in terms}
        spread = F.sqrt(s["n"] * s["dd"] - s["d"] * s["d"]) * F.sqrt(s["n"] * s["mm"] - s["m"] * s["m"])
        result.append(F.when(F.col(f"_{m}_varies"), (s["n"] * s["dm"] - s["d"] * s["m"]) / spread).alias(name))
    sums += [F.count_distinct("slide_id").alias("slides"), F.sum("tiles").alias("tumour_tiles"), F.sum(F.col("tiles") * d).alias("_deep")]
    return depths.groupBy("SAMPLE_ID").agg(*sums).select("SAMPLE_ID", "slides", "tumour_tiles", (F.col("_deep") / F.col("tumour_tiles")).alias("mean_depth"), *result)
