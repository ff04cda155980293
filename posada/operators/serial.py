"""Consecutive serial keys 1..N by a unique sort key, as a database sequence
gives on insert, without numbering everything in one partition.

Rows are divided into key ranges of about equal size and written with the number
of their range. A small table of running counts gives each range its first key,
and rows are numbered within their range. The result depends only on the key
values, never on how the input happens to be partitioned or ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.session import scratch_folder


def assign_serial_keys(df: DataFrame, order_by: str, start: int = 1, ranges: int | None = None,
                       id_col: str = "serial_id") -> DataFrame:
    """Add ``id_col`` = position in ascending ``order_by`` order + start - 1.

    ``order_by`` must be unique. The ranges (as many as shuffle partitions, unless
    given) are written to the session's scratch folder, so that they stay the same
    when rows are counted and numbered."""
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = scratch_folder(spark, "ranges")
    ranged = df.repartitionByRange(ranges, order_by).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(folder)
    written = spark.read.schema(ranged.schema).parquet(folder)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = written.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("_range").orderBy(order_by)
    numbered = written.withColumn(id_col, F.row_number().over(within)).join(firsts, "_range")
    return numbered.withColumn(id_col, (F.col(id_col) + F.col("_first") + (start - 1)).cast("bigint")).drop("_range", "_first")


# DuckDB reference SQL: employees numbered by id.
EMPLOYEE_SERIALS_SQL = """
SELECT row_number() OVER (ORDER BY id_empleado) AS serial_id, id_empleado AS employee_id FROM empleados
"""
