"""The four reporting marts and the base aggregations they are built from.

Each mart is a DataFrame; ``posada.plans.jobs.load_marts`` writes all four to
the reporting database. Aggregations run with map-side partial aggregation, so
a hot key (a wholesale agency, a flagship restaurant) is combined inside each
task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.functions.dates import stay_nights
from posada.operators.entities import link_employees_to_hotels, link_reservations_to_hotels
from posada.plans.tables import HotelTables

# Table names of the marts in the reporting database.
MART_TABLES = {
    "mart_meal_preferences": "preferencias_comida",
    "mart_restaurant_performance": "rendimiento_restaurante",
    "mart_reservation_patterns": "patrones_reserva",
    "mart_staff_occupancy": "gestion_empleados_ocupacion",
}


def _mean_double(c: str) -> F.Column:
    """Mean of the non-NULL values as a double: exact decimal sum over count."""
    return F.sum(c).cast("double") / F.count(c)


# DataFrame-level building blocks -------------------------------------------

def avg_price_by_restaurant(menus: DataFrame) -> DataFrame:
    return menus.groupBy("restaurant_id").agg(_mean_double("price").alias("avg_price"))


def menu_counts_by_restaurant(menus: DataFrame) -> DataFrame:
    return menus.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("menu_count"),
        F.count_if(F.coalesce(F.col("available"), F.lit(False))).alias("available_menu_count"))


def restaurant_performance(menus: DataFrame) -> DataFrame:
    """Mean price, menu count and available-menu count per restaurant in one
    aggregation (no self join); menus without a restaurant are left out."""
    return (menus.filter(F.col("restaurant_id").isNotNull())
            .groupBy("restaurant_id")
            .agg(_mean_double("price").alias("avg_price"),
                 F.count(F.lit(1)).alias("menu_count"),
                 F.count_if(F.coalesce(F.col("available"), F.lit(False))).alias("available_menu_count")))


def arrivals_by_date(reservations: DataFrame) -> DataFrame:
    return reservations.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("arrivals_that_day"))


def dated_stays(reservations: DataFrame) -> DataFrame:
    """The rows of the reservation patterns mart without ``arrivals_that_day``:
    every dated reservation with its stay length. The mart's join to the daily
    counts keeps every dated row exactly once, so questions that only need
    stay lengths or dates read this and skip that join (and its second pass
    over the reservations)."""
    return (reservations.filter(F.col("arrival_date").isNotNull())
            .withColumn("stay_nights", stay_nights(F.col("arrival_date"), F.col("departure_date"))))


def reservation_patterns(reservations: DataFrame) -> DataFrame:
    """Dated reservations with their stay length and that day's arrivals.

    The daily counts are aggregated first and joined back, so the wide
    reservation rows are never shuffled by date; the per-date side is bounded
    by the calendar, and adaptive execution broadcasts it once measured."""
    dated = reservations.filter(F.col("arrival_date").isNotNull())
    daily = arrivals_by_date(dated)
    return (dated.join(daily, "arrival_date")
            .select(*[c for c in reservations.columns],
                    stay_nights(F.col("arrival_date"), F.col("departure_date")).alias("stay_nights"),
                    "arrivals_that_day"))


def employees_by_hotel(links: DataFrame) -> DataFrame:
    """Headcount per hotel; the links are already distinct pairs."""
    return links.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("employee_count"))


def reservations_by_hotel_room_type(located: DataFrame) -> DataFrame:
    return located.groupBy("hotel_id", "room_type").agg(F.count(F.lit(1)).alias("reservation_count"))


def staff_occupancy(reservation_counts: DataFrame, headcounts: DataFrame) -> DataFrame:
    return (reservation_counts.join(headcounts, "hotel_id")
            .select("hotel_id", "employee_count", "room_type", "reservation_count"))


def _located(t: HotelTables) -> DataFrame:
    return link_reservations_to_hotels(t.reservations(), t.rooms())


def _staff_links(t: HotelTables) -> DataFrame:
    return link_employees_to_hotels(t.hotels(), t.employees())


# Queries over a folder of raw tables ---------------------------------------

def mart_meal_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Every reservation's meal preference, duplicates kept."""
    return HotelTables(spark, folder).reservations().select("meal_preference")


def mart_restaurant_performance(spark: SparkSession, folder: str) -> DataFrame:
    return restaurant_performance(HotelTables(spark, folder).menus())


def mart_reservation_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return reservation_patterns(HotelTables(spark, folder).reservations())


def dated_reservation_stays(spark: SparkSession, folder: str) -> DataFrame:
    return dated_stays(HotelTables(spark, folder).reservations())


def mart_staff_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    t = HotelTables(spark, folder)
    return staff_occupancy(reservations_by_hotel_room_type(_located(t)), employees_by_hotel(_staff_links(t)))


def avg_menu_price(spark: SparkSession, folder: str) -> DataFrame:
    return avg_price_by_restaurant(HotelTables(spark, folder).menus())


def menus_per_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return menu_counts_by_restaurant(HotelTables(spark, folder).menus())


def arrivals_per_date(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals_by_date(HotelTables(spark, folder).reservations())


def employees_per_hotel(spark: SparkSession, folder: str) -> DataFrame:
    return employees_by_hotel(_staff_links(HotelTables(spark, folder)))


def reservations_per_hotel_room_type(spark: SparkSession, folder: str) -> DataFrame:
    return reservations_by_hotel_room_type(_located(HotelTables(spark, folder)))


def link_employees(spark: SparkSession, folder: str) -> DataFrame:
    return _staff_links(HotelTables(spark, folder))


def link_reservations(spark: SparkSession, folder: str) -> DataFrame:
    return _located(HotelTables(spark, folder))


def mart_tables(spark: SparkSession, folder: str, reservations: DataFrame | None = None) -> dict[str, DataFrame]:
    """All four marts keyed by their reporting-database table name. Pass
    already-parsed ``reservations`` (for example the landed table) to build
    every mart from them instead of parsing the raw text for each mart."""
    t = HotelTables(spark, folder)
    res = reservations if reservations is not None else t.reservations()
    located = link_reservations_to_hotels(res, t.rooms())
    return {
        MART_TABLES["mart_meal_preferences"]: res.select("meal_preference"),
        MART_TABLES["mart_restaurant_performance"]: restaurant_performance(t.menus()),
        MART_TABLES["mart_reservation_patterns"]: reservation_patterns(res),
        MART_TABLES["mart_staff_occupancy"]: staff_occupancy(reservations_by_hotel_room_type(located),
                                                             employees_by_hotel(_staff_links(t))),
    }


# DuckDB reference SQL (reads the shared tables of posada.reference_sql).
MEAL_PREFERENCES_MART_SQL = "SELECT meal_preference FROM reservations"

RESTAURANT_PERFORMANCE_SQL = """
SELECT restaurant_id, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price, count(*) AS menu_count,
       count(*) FILTER (WHERE available) AS available_menu_count
FROM menus_typed WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
"""

RESERVATION_PATTERNS_SQL = """
SELECT r.*, CAST(datediff('day', arrival_date, departure_date) AS INTEGER) AS stay_nights,
       count(*) OVER (PARTITION BY arrival_date) AS arrivals_that_day
FROM reservations r WHERE arrival_date IS NOT NULL
"""

STAFF_OCCUPANCY_SQL = """
SELECT c.hotel_id, h.employee_count, c.room_type, c.reservation_count
FROM (SELECT hotel_id, room_type, count(*) AS reservation_count FROM located GROUP BY ALL) c
JOIN (SELECT hotel_id, count(*) AS employee_count FROM staff_links GROUP BY ALL) h ON c.hotel_id = h.hotel_id
"""

AVG_MENU_PRICE_SQL = """
SELECT restaurant_id, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price FROM menus_typed GROUP BY ALL
"""

MENUS_PER_RESTAURANT_SQL = """
SELECT restaurant_id, count(*) AS menu_count, count(*) FILTER (WHERE available) AS available_menu_count
FROM menus_typed GROUP BY ALL
"""

ARRIVALS_PER_DATE_SQL = "SELECT arrival_date, count(*) AS arrivals_that_day FROM reservations GROUP BY ALL"

EMPLOYEES_PER_HOTEL_SQL = "SELECT hotel_id, count(DISTINCT employee_id) AS employee_count FROM staff_links GROUP BY ALL"

RESERVATIONS_PER_HOTEL_ROOM_TYPE_SQL = """
SELECT hotel_id, room_type, count(*) AS reservation_count FROM located GROUP BY ALL
"""
