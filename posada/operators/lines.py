"""Counting raw comma-separated booking export lines by one field (the
arrival date), a map-and-combine count expressed as one aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_field(lines: DataFrame, column: str = "linea", index: int = 2) -> DataFrame:
    """Lines counted by their ``index``-th (0-based) comma-separated field.

    Trailing commas are removed first, so ``a,b,`` has two fields and is
    skipped, while ``a,b,,d`` counts under the empty string. Quotes and
    headers get no special treatment. The split and count stay in one stage
    with a map-side combine before the shuffle."""
    fields = F.split(F.regexp_replace(F.col(column), r",+\z", ""), ",")
    return (lines.select(F.get(fields, index).alias("field"))
            .filter(F.col("field").isNotNull())
            .groupBy("field").agg(F.count(F.lit(1)).alias("line_count")))


# DuckDB reference SQL over the raw table ``lineas_reservas``.
LINES_BY_THIRD_FIELD_SQL = r"""
SELECT f[3] AS field, count(*) AS line_count
FROM (SELECT string_split(regexp_replace(linea, ',+$', ''), ',') AS f FROM lineas_reservas) s
WHERE len(f) >= 3
GROUP BY 1
"""
