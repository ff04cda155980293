"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found by covering locality-sensitive
hashing: structured bit masks that leave no such pair without a common bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.llm.words import with_results
from posada.operators.components import connected_components
from posada.session import scratch_folder

BITS = 64
# A bucket with more fingerprints than this is divided by a second set of masks.
LARGE_BUCKET = 4096


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a whole UTF-8 text: ASCII capitals are lowered, and
    a bit is set if it is set in more than half of the XXH64 hashes (seed 42) of
    all word shingles. Fewer words form one shingle; no words give 0."""
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = list(zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(spans), 1 << 16):
        part = spans[at:at + (1 << 16)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in part), np.uint64, len(part))
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans), bitorder="little").tobytes(), "little", signed=True)


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """Bit masks such that any two fingerprints at most ``radius`` bits apart
    agree on all bits of some mask (Pagh 2016). Each bit gets a nonzero vector
    of radius + 1 binary digits, and each nonzero vector v a mask of the bits
    whose vectors have an odd product with it: some v is orthogonal to the
    vectors of any ``radius`` bits. ``turn`` deals the vectors out differently."""
    vectors = (1 << (radius + 1)) - 1
    of_bit = [(bit * (2 * turn + 1) + turn * (bit // vectors)) % vectors + 1 for bit in range(BITS)]
    masks = [sum(1 << bit for bit in range(BITS) if (v & of_bit[bit]).bit_count() % 2) for v in range(1, vectors + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def link_within(fingerprints: np.ndarray, distance: int) -> np.ndarray:
    """For each of the fingerprints, the first one that a chain of links of at
    most ``distance`` bits reaches. Every chain is followed from its start, and
    what it has reached is not looked at again."""
    values = np.asarray(fingerprints, np.int64).view(np.uint64)
    first, rest = np.arange(len(values)), np.arange(len(values))
    while rest.size:
        start, rest, reached = rest[0], rest[1:], [rest[0]]
        while reached and rest.size:
            near = np.bitwise_count(values[rest] ^ values[reached.pop()]) <= distance
            first[rest[near]] = start
            reached.extend(rest[near].tolist())
            rest = rest[~near]
    return np.asarray(fingerprints, np.int64)[first]


def _agreements(fingerprint: Column, masks: list[int]) -> Column:
    return F.array(*(F.struct(F.lit(i).alias("mask"), fingerprint.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(masks)))


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links a, b between distinct fingerprints (column fingerprint) that join
    exactly those that steps of at most ``distance`` bits connect.

    Buckets hold the fingerprints that agree on a mask. Members of a bucket are
    linked as a tree, never as all pairs. A large bucket is divided by a second
    set of masks: what it holds then agrees on 41 bits or more, so no bucket can
    outgrow a task's memory."""
    keyed = fingerprints.select("fingerprint", F.explode(
        _agreements(F.col("fingerprint"), covering_masks(distance))).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    parts = F.when(F.col("members") > LARGE_BUCKET,
                   _agreements(F.col("fingerprint"), covering_masks(distance, turn=1))).otherwise(
        F.array(F.struct(F.lit(-1).alias("mask"), F.lit(0).cast("long").alias("bits"))))

    @F.pandas_udf("array<bigint>")
    def first_linked(members: pd.Series) -> pd.Series:
        return members.map(lambda x: link_within(x, distance))

    buckets = (keyed.join(shared, "bucket").withColumn("part", F.explode(parts))
               .groupBy("bucket", "part").agg(F.collect_list("fingerprint").alias("a")).filter(F.size("a") > 1))
    return (buckets.select("a", first_linked("a").alias("b"))
            .select(F.explode(F.arrays_zip("a", "b")).alias("link")).select("link.a", "link.b")
            .filter("a != b").distinct())


def _fingerprinted(docs: DataFrame, text: str, doc_id: str, shingle_words: int) -> DataFrame:
    """``docs`` as ``row``, written once with fingerprint, id, a hash of the text and
    a number for each row."""
    spark, folder = docs.sparkSession, scratch_folder(docs.sparkSession, "simhash")

    @F.pandas_udf("bigint")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    hashed = docs.select(F.struct("*").alias("row"), fingerprint(F.col(text).cast("binary")).alias("fingerprint"),
                         F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.monotonically_increasing_id().alias("number"))
    hashed.write.parquet(folder)
    return spark.read.schema(hashed.schema).parquet(folder)


def _components(rows: DataFrame, distance: int) -> DataFrame:
    """The component of each distinct fingerprint, and the least id in it."""
    least = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    components = connected_components(fingerprint_links(least.select("fingerprint"), distance))
    labelled = least.join(components.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    return labelled.join(smallest, "component").select("fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3,
                    distance: int = 3, with_text: bool = True) -> DataFrame:
    """Every row of ``docs`` with fingerprint (bigint) and component_id, the
    least ``doc_id`` among the documents that links of at most ``distance``
    differing bits reach from it.

    A NULL text counts as empty; empty texts have fingerprint 0, linked like any
    other. Equal texts and repeated rows share a fingerprint, which is compared
    only once. A NULL id is ignored in component_id unless the component has no
    other. An empty table gives no rows. Columns of ``docs`` that are named like a
    result give way to it. The rows are written to the session's scratch folder with
    their fingerprints, so each text is hashed once. Without ``with_text`` the texts
    are left out, and none is shuffled."""
    rows = _fingerprinted(docs, text, doc_id, shingle_words)
    kept = [F.col(f"row.`{name}`") for name in docs.columns if with_text or name != text]
    found = rows.select(F.struct(*kept).alias("row"), "fingerprint").join(_components(rows, distance), "fingerprint")
    return with_results(found, ["fingerprint", "component", "component_id"])


def one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3,
                distance: int = 3) -> DataFrame:
    """One row of ``docs`` from each component of :func:`near_duplicates`, unchanged:
    the one with the least id, and of several such the least text hash. NULL ids come
    last. The rows to keep are chosen by ids and fingerprints, however many there are
    in a component; only then are texts joined to them."""
    rows = _fingerprinted(docs, text, doc_id, shingle_words)
    order = F.struct(F.col("id").isNull(), "id", "text_hash", "number")
    first = (rows.select("fingerprint", "id", "text_hash", "number").join(_components(rows, distance), "fingerprint")
             .groupBy("component").agg(F.min_by("number", order).alias("number")))
    return rows.select("row", "number").join(first, "number").select("row.*")
