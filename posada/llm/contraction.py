"""Subtree totals of a forest by parallel tree contraction.

Rounds of joins shrink the tree (Miller and Reif 1985). One half of a round rakes:
every leaf hands its total to its parent and goes. The other half compresses: of a
chain of nodes with one child each, about every third goes and leaves its own part
with its child. Both remove a fixed share of the nodes on average, so the number of
rounds grows with the logarithm of the nodes, however deep the tree is. Then the
rounds are undone in reverse, and each compressed node gets its total from its child.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.session import checkpoint_root

NODE = "struct<a: bigint, b: bigint>"


def _combined(rows: list[DataFrame], values: list[str]) -> DataFrame:
    """The nodes among ``rows`` with all that their neighbours sent them. Only a
    node's own row has a ``parent`` or ``edge_``; a message may have a new parent in
    ``lifted``, and the node in between in ``spliced``."""
    filled = []
    for part in rows:
        have = set(part.columns)
        filled.append(part.select(
            "node", *((F.col(c) if c in have else F.lit(None).cast(NODE)).alias(c)
                      for c in ("parent", "lifted", "spliced")),
            *((F.col(c) if c in have else F.lit(0).cast("long")).alias(c)
              for c in ("children", "a", "b", *(f"{kind}_{v}" for v in values for kind in ("own", "edge", "passed", "gave"))))))
    sums = [F.sum(f"{kind}_{v}").alias(f"{kind}_{v}") for v in values for kind in ("own", "edge", "passed", "gave")]
    return (reduce(DataFrame.unionAll, filled).groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("lifted").alias("lifted"),
        F.max("spliced").alias("spliced"), F.sum("children").alias("children"), F.bit_xor("a").alias("a"),
        F.bit_xor("b").alias("b"), *sums))


def _raked(tree: DataFrame, values: list[str]) -> DataFrame:
    """``tree`` without its leaves, whose totals their parents have."""
    kept = tree.filter("children > 0")
    sent = tree.filter("children = 0 AND parent IS NOT NULL").select(
        F.col("parent").alias("node"), F.lit(-1).cast("long").alias("children"), F.col("node.a").alias("a"),
        F.col("node.b").alias("b"), *((F.col(f"own_{v}") + F.col(f"edge_{v}")).alias(f"own_{v}") for v in values))
    return _combined([_state(kept, values), sent], values)


def _state(tree: DataFrame, values: list[str]) -> DataFrame:
    """The columns of a node that last from round to round."""
    return tree.select("node", "parent", "children", "a", "b",
                       *(f"{kind}_{v}" for v in values for kind in ("own", "edge")))


def _compressed(tree: DataFrame, values: list[str], turn: int) -> DataFrame:
    """``tree`` without some nodes of its chains. A node goes if it has one child
    and its hash is less than those of its child and parent, so no two neighbours
    go. Its child gets its parent, and its id and own value for the way back."""
    def rank(node: Column) -> Column:
        return F.xxhash64(node, F.lit(turn))

    child = F.struct("a", "b")
    goes = F.coalesce((F.col("children") == 1) & F.col("parent").isNotNull() & (rank(F.col("node")) < rank(child))
                      & (rank(F.col("node")) < rank(F.col("parent"))), F.lit(False))
    marked = _state(tree, values).withColumn("goes", goes)
    going = marked.filter("goes")
    to_child = going.select(child.alias("node"), F.col("parent").alias("lifted"), F.col("node").alias("spliced"),
                            *(F.col(f"own_{v}").alias(f"gave_{v}") for v in values),
                            *((F.col(f"own_{v}") + F.col(f"edge_{v}")).alias(f"passed_{v}") for v in values))
    to_parent = going.select(F.col("parent").alias("node"), F.col("a").bitwiseXOR(F.col("node.a")).alias("a"),
                             F.col("b").bitwiseXOR(F.col("node.b")).alias("b"))
    joined = _combined([marked.filter("NOT goes").drop("goes"), to_child, to_parent], values)
    # What the node in between adds to its child's total: its own value and what waited on the child's edge.
    return joined.withColumn("parent", F.coalesce("lifted", "parent")).withColumns(
        {f"gave_{v}": F.col(f"gave_{v}") + F.col(f"edge_{v}") for v in values}).withColumns(
        {f"edge_{v}": F.col(f"edge_{v}") + F.col(f"passed_{v}") for v in values})


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """For every node the sum of each of ``values`` over its subtree, itself
    included, in columns of the same names.

    ``nodes`` has one row per node: node and parent (structs of two bigints a and b,
    which are digests or other ids without order), n_children, and the values
    (bigint). A root's parent is NULL. An empty table gives no rows. Each round is
    checkpointed in the session's shared checkpoint folder; a node with very many
    children costs a partial sum."""
    checkpoint_root(nodes.sparkSession)
    links = nodes.select(F.col("parent").alias("node"), F.col("node.a").alias("a"), F.col("node.b").alias("b")).filter("node IS NOT NULL")
    own = nodes.select("node", "parent", F.col("n_children").cast("long").alias("children"),
                       *(F.col(v).cast("long").alias(f"own_{v}") for v in values))
    rounds = [_combined([own, links], values).checkpoint()]
    while not rounds[-1].filter("children > 0").isEmpty():
        rounds.append(_compressed(_raked(rounds[-1], values), values, len(rounds)).checkpoint())

    def leaves(tree: DataFrame) -> DataFrame:
        return tree.filter("children = 0").select("node", *(F.col(f"own_{v}").alias(v) for v in values))

    totals = leaves(rounds[-1])
    for before, after in zip(rounds[-2::-1], rounds[:0:-1]):
        spliced = after.filter("spliced IS NOT NULL").select("node", "spliced", *(f"gave_{v}" for v in values))
        itself = F.struct("node", *values)
        between = F.struct(F.col("spliced").alias("node"), *((F.col(v) + F.col(f"gave_{v}")).alias(v) for v in values))
        found = totals.join(spliced, "node", "left").select(F.inline(
            F.when(F.col("spliced").isNull(), F.array(itself)).otherwise(F.array(itself, between))))
        totals = found.unionAll(leaves(before))
    return totals
