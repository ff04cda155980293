"""Hotel and guest KPIs: monthly occupancy/ADR/RevPAR, guest summaries,
preference lift per restaurant and the stay-length distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posada.functions.dates import days_in_month, month_start
from posada.plans import marts
from posada.plans.tables import HotelTables
from posada.session import checkpoint_root
from posada.streaming.customers import LATEST_PROFILES_SQL


def _count() -> F.Column:
    return F.count(F.lit(1))


def monthly_room_nights(reservations: DataFrame) -> DataFrame:
    """Occupied nights per (room_id, month). A stay is split at month
    boundaries (a few rows per stay, not one per night) and summed per room
    and month before any join."""
    stays = reservations.filter(
        F.col("arrival_date").isNotNull() & F.col("departure_date").isNotNull()
        & (F.col("departure_date") > F.col("arrival_date"))
    ).select("room_id", "arrival_date", "departure_date")
    months = F.sequence(month_start(F.col("arrival_date")),
                        month_start(F.date_sub(F.col("departure_date"), 1)),
                        F.expr("INTERVAL 1 MONTH"))
    split = stays.withColumn("month", F.explode(months))
    nights = F.datediff(F.least(F.col("departure_date"), F.add_months(F.col("month"), 1)),
                        F.greatest(F.col("arrival_date"), F.col("month")))
    return split.groupBy("room_id", "month").agg(F.sum(nights.cast("bigint")).alias("nights"))


def hotel_month_figures(reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    rooms = rooms.filter(F.col("hotel_id").isNotNull())
    per_room = monthly_room_nights(reservations).join(rooms.select("room_id", "hotel_id", "nightly_rate"), "room_id")
    rated = F.when(F.col("nightly_rate").isNotNull(), F.col("nights"))
    per_hotel = per_room.groupBy("hotel_id", "month").agg(
        F.sum("nights").alias("occupied_nights"),
        F.coalesce(F.sum(F.col("nights").cast("decimal(20,0)") * F.col("nightly_rate")), F.lit(0))
        .cast("decimal(22,2)").alias("revenue"),
        F.sum(rated).alias("rated_nights"))
    room_count = rooms.groupBy("hotel_id").agg(_count().alias("room_count"))
    available = F.col("room_count") * days_in_month(F.col("month"))
    return (per_hotel.join(room_count, "hotel_id")
            .select("hotel_id", "month", "occupied_nights", "room_count", "revenue",
                    (F.col("occupied_nights") / available).alias("occupancy_rate"),
                    (F.col("revenue").cast("double") / F.col("rated_nights")).alias("adr"),
                    (F.col("revenue").cast("double") / available).alias("revpar")))


def guest_summary(reservations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per customer id: reservations, positive nights, first and last arrival,
    and the current name. The agency's many rows are combined map-side."""
    nights = F.datediff("departure_date", "arrival_date")
    per_guest = (reservations.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        _count().alias("reservation_count"),
        F.coalesce(F.sum(F.when(nights > 0, nights.cast("bigint"))), F.lit(0)).cast("bigint").alias("stay_nights"),
        F.min("arrival_date").alias("first_arrival"),
        F.max("arrival_date").alias("last_arrival")))
    return (per_guest.join(profiles.select("customer_id", "name"), "customer_id", "left")
            .select("customer_id", "reservation_count", "stay_nights", "first_arrival", "last_arrival", "name"))


def preference_lift(reservations: DataFrame) -> DataFrame:
    """Share and lift of each preference at each restaurant: lift is
    n_rp * n / (n_r * n_p). Margins come from the (restaurant, preference)
    counts, which are checkpointed once (a small table: restaurants times
    preferences) so the three uses read it instead of re-reading the
    reservations. The grand total is a window over the per-preference margin,
    one row per preference value."""
    base = reservations.filter(F.col("restaurant_id").isNotNull() & F.col("meal_preference").isNotNull())
    checkpoint_root(reservations.sparkSession)
    cells = base.groupBy("restaurant_id", "meal_preference").agg(_count().alias("reservation_count")).checkpoint()
    by_restaurant = cells.groupBy("restaurant_id").agg(F.sum("reservation_count").alias("n_r"))
    by_preference = (cells.groupBy("meal_preference").agg(F.sum("reservation_count").alias("n_p"))
                     .withColumn("n", F.sum("n_p").over(Window.partitionBy())))
    return (cells.join(by_restaurant, "restaurant_id").join(by_preference, "meal_preference")
            .select("restaurant_id", "meal_preference", "reservation_count",
                    (F.col("reservation_count") / F.col("n_r")).alias("share"),
                    (F.col("reservation_count").cast("double") * F.col("n")
                     / (F.col("n_r").cast("double") * F.col("n_p"))).alias("lift")))


def stay_length_distribution(patterns: DataFrame) -> DataFrame:
    """Reservations per stay length and their share. The total is a window over
    the per-length counts, one row per distinct length (a few hundred at most
    for real stays), so the reservations are read once."""
    stays = patterns.filter(F.col("stay_nights").isNotNull())
    counts = stays.groupBy("stay_nights").agg(_count().alias("reservation_count"))
    return counts.select("stay_nights", "reservation_count",
                         (F.col("reservation_count") / F.sum("reservation_count").over(Window.partitionBy()))
                         .alias("share"))


# Queries over a folder of raw tables ---------------------------------------

def hotel_month_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = HotelTables(spark, folder)
    return hotel_month_figures(t.reservations(), t.rooms())


def guest_stay_summary(spark: SparkSession, folder: str) -> DataFrame:
    from posada.streaming.customers import latest_profiles, decode_customer_messages
    t = HotelTables(spark, folder)
    profiles = latest_profiles(decode_customer_messages(t.raw("clientes_stream")))
    return guest_summary(t.reservations(), profiles)


def preference_restaurant_lift(spark: SparkSession, folder: str) -> DataFrame:
    return preference_lift(HotelTables(spark, folder).reservations())


def length_of_stay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return stay_length_distribution(marts.dated_reservation_stays(spark, folder))


# DuckDB reference SQL (reads the shared tables of posada.reference_sql).
HOTEL_MONTH_KPIS_SQL = """
SELECT hotel_id, month, occupied_nights, room_count, revenue,
       occupied_nights / (room_count * days) AS occupancy_rate,
       CAST(revenue AS DOUBLE) / nullif(rated_nights, 0) AS adr,
       CAST(revenue AS DOUBLE) / (room_count * days) AS revpar
FROM (
  SELECT o.hotel_id, CAST(date_trunc('month', n.night) AS DATE) AS month, count(*) AS occupied_nights,
         CAST(coalesce(sum(o.nightly_rate), 0) AS DECIMAL(22,2)) AS revenue,
         count(o.nightly_rate) AS rated_nights,
         day(last_day(date_trunc('month', n.night))) AS days
  FROM (SELECT room_id, unnest(generate_series(arrival_date, departure_date - 1, INTERVAL 1 DAY)) AS night
        FROM reservations WHERE departure_date > arrival_date) n
  JOIN rooms o ON n.room_id = o.room_id
  WHERE o.hotel_id IS NOT NULL
  GROUP BY ALL) m
JOIN (SELECT hotel_id, count(*) AS room_count FROM rooms WHERE hotel_id IS NOT NULL GROUP BY ALL) c USING (hotel_id)
"""

PREFERENCE_RESTAURANT_LIFT_SQL = """
SELECT restaurant_id, meal_preference, n_rp AS reservation_count, n_rp / n_r AS share,
       CAST(n_rp AS DOUBLE) * n / (CAST(n_r AS DOUBLE) * n_p) AS lift
FROM (SELECT restaurant_id, meal_preference, count(*) AS n_rp,
             sum(count(*)) OVER (PARTITION BY restaurant_id) AS n_r,
             sum(count(*)) OVER (PARTITION BY meal_preference) AS n_p,
             sum(count(*)) OVER () AS n
      FROM reservations WHERE restaurant_id IS NOT NULL AND meal_preference IS NOT NULL
      GROUP BY restaurant_id, meal_preference) x
"""

LENGTH_OF_STAY_DISTRIBUTION_SQL = """
SELECT stay_nights, count(*) AS reservation_count, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT CAST(datediff('day', arrival_date, departure_date) AS INTEGER) AS stay_nights
      FROM reservations WHERE arrival_date IS NOT NULL) s
WHERE stay_nights IS NOT NULL GROUP BY ALL
"""

GUEST_STAY_SUMMARY_SQL = """
SELECT r.customer_id, count(*) AS reservation_count,
       coalesce(sum(CASE WHEN datediff('day', arrival_date, departure_date) > 0
                         THEN datediff('day', arrival_date, departure_date) END), 0) AS stay_nights,
       min(arrival_date) AS first_arrival, max(arrival_date) AS last_arrival, any_value(p.name) AS name
FROM reservations r LEFT JOIN (""" + LATEST_PROFILES_SQL + """) p ON r.customer_id = p.customer_id
WHERE r.customer_id IS NOT NULL GROUP BY r.customer_id
"""
