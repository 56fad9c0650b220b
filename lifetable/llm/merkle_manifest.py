"""Merkle trees over a dataset's rows, with a proof for every row.

Each group of rows (a language, say) has a tree over its leaves in order, and a tree over the group
roots gives the dataset's root. A tree is rolled up from nested structs: a leaf's rank is written in
binary digits, and grouping the digits away one after the other nests each node's children in it. Ranks
are cut into blocks of 2^``DIGITS`` leaves, which meet in one shuffle, so a group of any size spreads
over many tasks. The roots of the blocks are the leaves of the next, far smaller tier.

Proofs come from the nested structs: going down, every node passes its siblings' digests on to its
children, and the leaves are exploded with what they were passed. What a block's root was passed in the
tier above reaches the block as one more row of its group, so no join is needed.

Defined results: a null field is written as ``-``. Rows that tie in the order rank by their digest; as copies
have equal digests, their places don't matter. A group of one row has that row's digest as its root. An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifetable.operators.splits import positions
from lifetable.session import checkpoint_dir

DIGITS = 5  # of a block: 32 leaves; deeper nesting takes Spark longer to plan than a further tier
# Digests that stand before and after one's own in the run that is hashed on the next level.
PROOF = "array<struct<before: string, after: string>>"


def digest(*parts: Column | str) -> Column:
    """Lowercase hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def field_text(value: Column | str) -> Column:
    """A field as it is hashed: its length in bytes, a colon and its text; ``-`` if null."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*fields: Column | str) -> Column:
    return digest(*[field_text(f) for f in fields])


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings in its ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda own, level: digest(level["before"], own, level["after"]))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["node"]["digest"]), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row (tree, block, node) per block of ``nodes`` (tree, rank, digest, item).

    A first node without a right sibling has no others beside it: it is its tree's root, which the levels above
    pass on unchanged.
    """
    digits = [f"d{k}" for k in range(DIGITS)]
    level = nodes.select(
        "tree", F.shiftright("rank", DIGITS).alias("block"),
        *[F.shiftright("rank", k).bitwiseAND(F.lit(1)).alias(d) for k, d in enumerate(digits)],
        F.struct("digest", "item").alias("node"),
    ).repartition("tree", "block")
    for k, d in enumerate(digits):
        higher = ["block", *digits[k + 1 :]]
        level = level.groupBy("tree", *higher).agg(F.array_sort(F.collect_list(F.struct(F.col(d).alias("digit"), "node"))).alias("children"))
        is_root = reduce(Column.__and__, [F.col(h) == 0 for h in higher], F.size("children") == 1)
        own = F.when(is_root, F.col("children")[0]["node"]["digest"]).otherwise(F.sha2(_joined(F.col("children")), 256))
        level = level.select("tree", *higher, F.struct(own.alias("digest"), "children").alias("node"))
    return level


def _leaves(node: Column, first: Column, passed: Column, level: int = DIGITS) -> Column:
    """(item, digest, proof) of every leaf under ``node``; ``passed`` is the proof of the node itself and
    ``first`` tells whether it is the first of its level."""
    if level == 0:
        return F.array(F.struct(node["item"].alias("item"), node["digest"].alias("digest"), passed.alias("proof")))
    children = node["children"]

    def down(child: Column, k: Column) -> Column:
        before, after = _joined(F.slice(children, 1, k)), _joined(F.slice(children, k + 2, F.size(children)))
        siblings = F.array(F.struct(before.alias("before"), after.alias("after")))
        own = F.when(first & (F.size(children) == 1), F.array().cast(PROOF)).otherwise(siblings)
        return _leaves(child["node"], first & (child["digit"] == 0), F.concat(own, passed), level - 1)

    return F.flatten(F.transform(children, down))


def _prove(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(tree, item, digest, proof, subroot, root) of every one of ``nodes`` (tree, rank, digest, item).

    ``crown`` takes the trees' roots (tree, digest) and returns what they are passed: (tree, proof, subroot, root).
    """
    tiers = []
    while True:
        tiers.append(_blocks(nodes).checkpoint())
        if not tiers[-1].agg(F.max("block")).first()[0]:
            break
        nodes = tiers[-1].select("tree", F.col("block").alias("rank"), "node.digest", F.struct("block").alias("item"))
    passed = crown(tiers[-1].select("tree", "node.digest")).withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(tiers):
        facts = F.struct("proof", "subroot", "root").alias("passed")
        arriving = passed.select("tree", "block", F.lit(None).cast(blocks.schema["node"].dataType).alias("node"), facts)
        both = blocks.select("tree", "block", "node", F.lit(None).cast(arriving.schema["passed"].dataType).alias("passed")).union(arriving)
        met = both.groupBy("tree", "block").agg(F.first("node", ignorenulls=True).alias("node"), F.first("passed", ignorenulls=True).alias("passed"))
        leaves = met.select("tree", "passed", F.explode(_leaves(F.col("node"), F.col("block") == 0, F.col("passed.proof"))).alias("leaf"))
        leaves = leaves.select("tree", "leaf.*", "passed.subroot", "passed.root")
        if blocks is not tiers[0]:
            passed = leaves.select("tree", "item.block", "proof", "subroot", "root")
    return leaves


def prove_rows(rows: DataFrame, group: str, order: list[str], leaf: str, keep: list[str]) -> DataFrame:
    """(keep..., leaf, subroot, root, proof) of every row of ``rows``.

    ``leaf`` is the column with each row's digest, ``order`` ranks the rows of a ``group``, and groups are ordered
    by their text, null first. ``fold_proof`` of a leaf and its proof gives the root.
    """
    checkpoint_dir(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null comes first and is a group
    leaves = rows.select(tree.alias("tree"), F.struct(*order).alias("order"), F.col(leaf).alias("digest"), F.struct(*keep).alias("item"))
    ranked = positions(leaves, ["tree"], [F.col("order"), F.col("digest")]).select("tree", F.col("pos").alias("rank"), "digest", "item")

    def dataset_root(roots: DataFrame) -> DataFrame:
        nothing = F.array().cast(PROOF).alias("proof")
        return roots.select("tree", nothing, F.col("digest").alias("subroot"), F.col("digest").alias("root"))

    def group_roots(roots: DataFrame) -> DataFrame:
        named = roots.select(F.lit("").alias("tree"), F.struct("tree").alias("item"), "digest")
        above = positions(named, ["tree"], [F.col("item")]).select("tree", F.col("pos").alias("rank"), "digest", "item")
        return _prove(above, dataset_root).select("item.tree", "proof", F.col("digest").alias("subroot"), "root")

    proven = _prove(ranked, group_roots)
    return proven.select("item.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def document_manifest(docs: DataFrame) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof) of every document, with one tree per language."""
    rows = docs.select("doc_id", "lang", leaf_digest(*FIELDS).alias("leaf"))
    return prove_rows(rows, "lang", ["doc_id"], "leaf", ["doc_id"])


def check_manifest(docs: DataFrame, claimed: Column) -> DataFrame:
    """The manifest of ``docs`` and what it says of changed documents.

    ``claimed`` is the leaf digest of each document as it is found later, null where it is unchanged.
    ``folded_root`` follows from it and the original proof, and ``verified`` tells whether it is the root.
    """
    rows = docs.select("doc_id", "lang", leaf_digest(*FIELDS).alias("leaf"), claimed.alias("claimed"))
    proven = prove_rows(rows, "lang", ["doc_id"], "leaf", ["doc_id", "claimed"])
    folded = F.when(F.col("claimed").isNull(), F.col("leaf")).otherwise(F.col("claimed"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), fold_proof(folded, F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
