"""The reservation patterns mart, stored by arrival month and updated file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.functions.dates import month_start
from posada.operators.reservations import parse_reservation_blocks
from posada.plans.marts import reservation_patterns
from posada.plans.tables import HotelTables
from posada.session import scratch_folder
from posada.sources.partitions import open_table, replace_partitions, touched

MART_SCHEMA = ("reservation_id bigint, customer_id bigint, arrival_date date, departure_date date, room_type string, "
               "meal_preference string, room_id bigint, restaurant_id bigint, dish_name string, source_file string, "
               "delivery string, stay_nights int, arrivals_that_day bigint, month date")


def add_delivery(reservations: DataFrame, delivery: str, mart: str) -> None:
    """Add a delivery's reservations to the mart. Only the months in which some of them
    arrive are read and rewritten, with that month's daily counts. Rows that an earlier
    try of the same delivery left are replaced."""
    staged = scratch_folder(reservations.sparkSession, "delivery")
    dated = reservations.filter("arrival_date IS NOT NULL").withColumns(
        {"delivery": F.lit(delivery), "month": month_start(F.col("arrival_date"))})
    dated.write.parquet(staged)
    new = reservations.sparkSession.read.schema(dated.schema).parquet(staged)
    stored = open_table(reservations.sparkSession, mart, MART_SCHEMA, "month")
    others = touched(stored, new, "month").filter(F.col("delivery") != delivery).select(*new.columns)
    replace_partitions(reservation_patterns(others.unionByName(new)), mart, "month")


def month_summary(mart: DataFrame) -> DataFrame:
    """One row per month of the mart, with the number of deliveries that wrote it."""
    return mart.groupBy("month").agg(
        F.count(F.lit(1)).alias("reservation_count"), F.coalesce(F.sum("stay_nights"), F.lit(0)).alias("stay_nights"),
        F.max("arrivals_that_day").alias("busiest_day_arrivals"), F.count_distinct("delivery").alias("times_written"))


def refresh_patterns_by_month(spark: SparkSession, folder: str, last_of_first: str = "reservas_2025-09.txt") -> DataFrame:
    """Build the mart from the files up to ``last_of_first`` in one delivery, then add
    every later file as it would arrive, and sum the months up."""
    mart, blocks = f"{scratch_folder(spark, 'patterns')}/mart", HotelTables(spark, folder).reservation_blocks()
    late = sorted(r[0] for r in blocks.filter(F.col("archivo") > last_of_first).select("archivo").distinct().collect())
    add_delivery(parse_reservation_blocks(blocks.filter(F.col("archivo") <= last_of_first)), "", mart)
    for name in late:
        add_delivery(parse_reservation_blocks(blocks.filter(F.col("archivo") == name)), name, mart)
    return month_summary(open_table(spark, mart, MART_SCHEMA, "month"))


# DuckDB reference SQL over the parsed reservations.
PATTERNS_BY_MONTH_SQL = """
SELECT date_trunc('month', arrival_date)::date AS month, count(*) AS reservation_count, coalesce(sum(stay_nights), 0)::bigint AS stay_nights,
       max(that_day) AS busiest_day_arrivals, count(DISTINCT delivery) AS times_written
FROM (SELECT *, departure_date - arrival_date AS stay_nights, count(*) OVER (PARTITION BY arrival_date) AS that_day,
             CASE WHEN source_file > 'reservas_2025-09.txt' THEN source_file ELSE '' END AS delivery
      FROM reservations WHERE arrival_date IS NOT NULL) r GROUP BY 1
"""
