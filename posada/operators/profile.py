"""Column profiles: rows, NULLs and distinct values of every column of any number
of tables, in one aggregation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(datasets: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset and column: row_count, null_count and distinct_count of
    its non-NULL values, compared exactly. An empty table has zeros.

    Every row becomes one row per column, which counts per value reduce before the
    shuffle. So each table is read once, and a column in which one value prevails is
    no burden."""
    spark = next(iter(datasets.values())).sparkSession
    columns = spark.createDataFrame([(name, c) for name, df in datasets.items() for c in df.columns],
                                    "dataset string, column_name string")
    values = [df.select(F.lit(name).alias("dataset"), F.inline(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns))))
        for name, df in datasets.items()]
    counts = (reduce(DataFrame.unionAll, values).groupBy("dataset", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("dataset", "column_name").agg(
                  F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
                  F.count("value").alias("distinct_count")))
    return columns.join(counts, ["dataset", "column_name"], "left").na.fill(0)
