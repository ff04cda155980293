"""Stored tables that change in place: an update rewrites only the partitions that it
touches, and replaced files are removed by the write itself, so a table doesn't grow
with its updates.

An update is first written whole beside the table. If the job dies while the
partitions are being replaced, the next update finds it there and replaces them again.
One job at a time may update a table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
# Rows that a task writes, about. It sorts them by partition first, so this bounds its memory.
TASK_ROWS = 250_000


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """The partition of a row by the hash of its key, for tables without a natural one."""
    return F.pmod(F.hash(key), F.lit(buckets)).alias("bucket")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _replace(rows: DataFrame, table: str, partition: str) -> None:
    """Write the partitions. Many rows are first dealt out by ranges of partitions, the
    rows of a large one over several tasks."""
    tasks = -(-rows.count() // TASK_ROWS)
    if tasks > 1:
        rows = rows.repartitionByRange(tasks, F.col(partition), F.xxhash64(*rows.columns))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(table)


def _mark(spark: SparkSession, table: str, pending: bool) -> None:
    spark.createDataFrame([(pending,)], "pending boolean").coalesce(1).write.mode("overwrite").parquet(f"{table}_state")


def open_table(spark: SparkSession, table: str, schema: str, partition: str) -> DataFrame:
    """The rows of a stored table, after finishing an update that broke off."""
    table = table.rstrip("/")
    if read_or_empty(spark, f"{table}_state", "pending boolean").filter("pending").count():
        _replace(spark.read.schema(schema).parquet(f"{table}_next"), table, partition)
        _mark(spark, table, False)
    return read_or_empty(spark, table, schema)


def replace_partitions(rows: DataFrame, table: str, partition: str) -> None:
    """Replace each partition of the table that occurs in ``rows``, which may read from
    the table, and leave the files of the others as they are."""
    spark, table = rows.sparkSession, table.rstrip("/")
    rows.write.mode("overwrite").parquet(f"{table}_next")
    _mark(spark, table, True)
    _replace(spark.read.schema(rows.schema).parquet(f"{table}_next"), table, partition)
    _mark(spark, table, False)


def touched(table: DataFrame, changes: DataFrame, partition: str) -> DataFrame:
    """The rows of those partitions that ``changes`` has rows for. Only these are read."""
    values = [r[0] for r in changes.select(partition).distinct().collect()]
    return table.filter(F.col(partition).isin(values))
