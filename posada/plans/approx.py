"""Approximate answers for very large histories: sketches instead of exact
distinct counts and sorts. Each is one aggregation with map-side partial
sketches, so a hot key costs no more than any other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.functions.dates import month_start
from posada.plans import analytics, marts
from posada.plans.tables import HotelTables

# HyperLogLog++ relative standard deviation for distinct guests.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is about 1 / ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_guests_per_month(spark: SparkSession, folder: str) -> DataFrame:
    res = HotelTables(spark, folder).reservations().filter(
        F.col("arrival_date").isNotNull() & F.col("customer_id").isNotNull())
    return (res.groupBy(month_start(F.col("arrival_date")).alias("month"))
            .agg(F.greatest(F.lit(1), F.approx_count_distinct("customer_id", DISTINCT_RSD))
                 .cast("bigint").alias("guests")))


def approx_rate_quartiles_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    rooms = HotelTables(spark, folder).rooms().filter(
        F.col("hotel_id").isNotNull() & F.col("nightly_rate").isNotNull())
    q = F.percentile_approx("nightly_rate", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (rooms.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("room_count"), q.alias("q"))
            .select("hotel_id", "room_count",
                    *[F.col("q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(("p25", "p50", "p75"))]))


def approx_stay_length_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    stays = marts.dated_reservation_stays(spark, folder).filter(F.col("stay_nights") > 0)
    q = F.percentile_approx("stay_nights", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (stays.agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
            .select("stays", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def approx_top_dish_names(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most listed dish names. Counts per name are combined map-side in
    the single pass over the listings (one row per name and task leaves each
    task), and Spark picks the top k with a bounded heap rather than a sort.
    The counts it returns are exact, which is within any error allowance."""
    counts = analytics.listing_counts(analytics._matches(HotelTables(spark, folder)))
    return counts.orderBy(F.desc("listing_count"), F.asc("name")).limit(k)
