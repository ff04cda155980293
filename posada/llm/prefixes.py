"""The trie of conversation prefixes: which conversations begin alike, and how much
text they share.

A node is a distinct sequence of first turns. Its id is the exclusive or of a digest
of each turn and its place, so running totals give it, and taking the last turn out
again gives the parent's. Totals of subtrees come from tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.llm.contraction import NODE, subtree_totals
from posada.llm.running import with_places, with_running
from posada.session import checkpoint_root

ENDS = "a bigint, b bigint, ends_sha256 string"


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids that end at each node, from rows in order of
    node and id. Only the hash is kept of however many ids."""
    node, digest = None, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.string())], ["a", "b", "ends_sha256"])

    for batch in batches:
        done = []
        for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) == node:
                digest.update(b",%d" % conv_id)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(b"%d" % conv_id)
        yield batch_of(done)
    if node is not None:
        yield batch_of([(*node, digest.hexdigest())])


def _node(a: Column | str, b: Column | str) -> Column:
    return F.struct(F.col(a).alias("a") if isinstance(a, str) else a.alias("a"),
                    F.col(b).alias("b") if isinstance(b, str) else b.alias("b"))


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn as the end of a prefix: conv_id, depth (1 for the first turn), node,
    parent (ids of the prefix with and without the turn) and chars of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("said"), F.xxhash64(F.lit("again"), role, text).alias("also"),
        F.length(text).cast("long").alias("chars"))
    placed = with_places(said, "conv_id", ["turn", "said", "also"]).withColumns({
        "said": F.xxhash64("place", "said", "also"), "also": F.xxhash64("also", "place", "said")})
    found = with_running(placed, "conv_id", ["place"], xors={"a": F.col("said"), "b": F.col("also")})
    return found.select("conv_id", F.col("place").alias("depth"), _node("a", "b").alias("node"),
                        _node(F.col("a").bitwiseXOR(F.col("said")), F.col("b").bitwiseXOR(F.col("also"))).alias("parent"), "chars")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node: conv_id (its least member), depth, parent_conv_id (NULL for
    the root), n_convs, n_children, n_leaves, saved_tokens and ends_sha256.

    ``turns`` has conv_id, turn, role and text, and is ordered by turn, with NULLs
    first. Ties have a fixed order by content. NULL roles and texts count as empty,
    repeated rows are turns of their own, other columns are ignored.
    ``conversations`` names in conv_id all that count, also those without a turn.
    NULL ids belong to none. Without conversations there is no node, otherwise at
    least the root.

    Members of a node start with its turns. saved_tokens adds up over the subtree the
    characters of each node's last text, once for each member but one. ends_sha256
    digests the ids of the members that end at the node, ascending, joined by commas."""
    checkpoint_root(turns.sparkSession)
    nowhere = F.lit(0).cast("long")
    starts = conversations.select("conv_id").unionByName(turns.select("conv_id")).filter("conv_id IS NOT NULL").distinct().select(
        "conv_id", nowhere.alias("depth"), _node(nowhere, nowhere).alias("node"), F.lit(None).cast(NODE).alias("parent"),
        nowhere.alias("chars"))
    members = starts.unionByName(conversation_prefixes(turns)).checkpoint()
    ends = (members.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).select("node.a", "node.b", "conv_id")
            .repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_end_digests, ENDS)
            .select(_node("a", "b").alias("node"), "ends_sha256"))
    nodes = members.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
                                        F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    tree = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", nowhere)).checkpoint()
    totals = subtree_totals(tree.select("node", "parent", "n_children", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    parents = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (tree.join(parents, "parent", "left").join(totals, "node").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
