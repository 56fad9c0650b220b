"""Connected components of a link table, on Spark at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifetable.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Alternates two steps that keep the components and pull nodes towards their smallest member:
    each node's larger neighbours, then its smaller ones, are linked to its smallest neighbour.
    The number of rounds grows with the logarithm of the longest chain. A node with very many
    neighbours is one side of a join on its id, which adaptive execution splits; its neighbours
    are never gathered. Links are checkpointed in the shared folder after each round. Nulls and
    links of a node to itself are ignored.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("big"), F.least("a", "b").alias("small")).distinct().checkpoint()
    before = None
    while True:
        both = edges.select(F.col("big").alias("u"), F.col("small").alias("v")).union(edges.select("small", "big"))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("big"), F.col("m").alias("small")).distinct()
        nearest = edges.groupBy("big").agg(F.min("small").alias("m"))
        joined = edges.join(nearest, "big")
        edges = joined.select(F.col("small").alias("big"), F.col("m").alias("small")).filter("big != small").union(joined.select("big", "m")).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("big", "small").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("big").alias("node"), F.col("small").alias("component")).union(edges.select("small", "small")).distinct()
