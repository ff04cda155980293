"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.session import checkpoint_root


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every vertex to the least vertex among them and
    itself: the larger neighbours, or the smaller ones with the vertex."""
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        linked = around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        linked = (edges.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .unionByName(least.select("a", F.col("least").alias("b"))))
    return linked.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex that has an edge to another vertex with the least
    vertex of its component.

    ``edges`` has two columns of one orderable type, in any direction and with
    repeats; edges with a NULL and loops count for nothing. The result has the
    columns vertex and component.

    Two steps alternate (large-star and small-star, Kiveris et al. 2014): each
    keeps the components and never adds edges, and they end when every vertex
    is linked to its component's least vertex alone. The number of rounds grows
    with the logarithm of the longest path. A vertex with many edges costs a
    partial minimum and a join that adaptive execution can split. Each round is
    checkpointed in the session's shared checkpoint folder."""
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns[:2])
    links = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint())
    digest = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003))
    before = links.agg(digest).first()
    while before[0][0]:
        links = _hook(_hook(links, larger=True), larger=False).checkpoint()
        after = links.agg(digest).first()
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct())
