"""Running totals over groups of any size, divided over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posada.session import scratch_folder


def in_ranges(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` written in ranges of ``group`` and ``order``, with the number of the
    range in ``range``. A large group lies in several ranges."""
    spark, folder = rows.sparkSession, scratch_folder(rows.sparkSession, "ranges")
    ranged = rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id())
    ranged.write.parquet(folder)
    return spark.read.schema(ranged.schema).parquet(folder)


def with_running(ranged: DataFrame, group: str, order: list[str], sums: dict[str, Column] | None = None,
                 xors: dict[str, Column] | None = None) -> DataFrame:
    """Add to rows from :func:`in_ranges` the sum or exclusive or of a column over
    all rows of the group up to this one, under the given names.

    Each range is added up by itself. What groups bring along from earlier ranges
    is joined to it: one row at most for each range."""
    totals = {name: (F.sum, column) for name, column in (sums or {}).items()} | {
        name: (F.bit_xor, column) for name, column in (xors or {}).items()}
    so_far = Window.partitionBy("range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranges = Window.partitionBy(group).orderBy("range")
    before = ranges.rowsBetween(Window.unboundedPreceding, -1)
    brought = (ranged.groupBy("range", group).agg(*(total(column).alias(name) for name, (total, column) in totals.items()))
               .select("range", group, F.row_number().over(ranges).alias("part"),
                       *(total(name).over(before).alias(f"before_{name}") for name, (total, _) in totals.items()))
               .filter("part > 1").drop("part"))
    here = ranged.withColumns({name: total(column).over(so_far) for name, (total, column) in totals.items()})
    joined = here.join(brought, ["range", group], "left")
    earlier = {name: F.coalesce(f"before_{name}", F.lit(0)) for name in totals}
    return joined.select(*ranged.columns, *((F.col(name) + earlier[name]).alias(name) for name in sums or {}),
                         *(F.col(name).bitwiseXOR(earlier[name]).alias(name) for name in xors or {}))


def with_places(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, a row's number in its group from 1, and ``range``."""
    return with_running(in_ranges(rows, group, order), group, order, sums={"place": F.lit(1)})
