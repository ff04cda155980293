"""Answers to the business questions: preferences, restaurant performance,
stays, staffing, occupancy and revenue, menus, customer behaviour, quality and
market comparison.

Global figures (a maximum, a minimum) are scalar subqueries, computed once by
a partial aggregation and inlined as a constant, never joined to every row.
Results are sorted as the questions ask, ties broken by the group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.functions.dates import arrival_month
from posada.functions.lists import explode_list
from posada.functions.text import collapse_spaces
from posada.operators.graph import match_menu_dishes, resolve_edges
from posada.plans import marts
from posada.plans.tables import HotelTables
from posada.session import checkpoint_root


def _count() -> F.Column:
    return F.count(F.lit(1))


def _matches(t: HotelTables) -> DataFrame:
    menus, dishes = t.menus(), t.dishes()
    return match_menu_dishes(resolve_edges(t.relations(), menus, dishes), menus, dishes)


# DataFrame-level building blocks -------------------------------------------

def occupancy_by_room_type(reservation_counts: DataFrame, rooms: DataFrame) -> DataFrame:
    """100 x reservations / rooms of that hotel and type, over the whole period.
    Capacity counts typed room rows; pairs with a NULL hotel or type drop out."""
    capacity = (rooms.filter(F.col("hotel_id").isNotNull() & F.col("room_type").isNotNull())
                .groupBy("hotel_id", "room_type").agg(_count().alias("capacity")))
    booked = reservation_counts.filter(F.col("hotel_id").isNotNull() & F.col("room_type").isNotNull())
    return (booked.join(capacity, ["hotel_id", "room_type"])
            .select("hotel_id", "room_type",
                    (F.lit(100.0) * F.col("reservation_count") / F.col("capacity")).alias("occupancy_index")))


def pair_rates_with_occupancy(occupancy: DataFrame, rooms: DataFrame) -> DataFrame:
    return (occupancy.join(rooms.select("hotel_id", "room_type", "room_id", "nightly_rate"),
                           ["hotel_id", "room_type"])
            .select("hotel_id", "room_type", "room_id", "occupancy_index", "nightly_rate"))


def estimate_revenue(occupancy_rates: DataFrame) -> DataFrame:
    """Sum over rooms of index / 100 x rate. Rates are first summed exactly per
    hotel and type (they share one index), then scaled once."""
    per_type = (occupancy_rates.groupBy("hotel_id", "room_type")
                .agg(F.first("occupancy_index").alias("occupancy_index"),
                     F.sum("nightly_rate").alias("rate_sum")))
    return (per_type.groupBy("hotel_id")
            .agg(F.sum(F.col("occupancy_index") * F.col("rate_sum").cast("double") / 100.0)
                 .alias("estimated_revenue")))


def listing_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy("name").agg(_count().alias("listing_count"))


# Queries over a folder of raw tables ---------------------------------------

def common_meal_preferences(spark: SparkSession, folder: str) -> DataFrame:
    return (marts.mart_meal_preferences(spark, folder)
            .groupBy("meal_preference").agg(_count().alias("reservation_count"))
            .orderBy(F.desc("reservation_count"), F.asc("meal_preference")))


def priciest_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Top-1 by mean price; Spark plans this as a top-k, not a full sort."""
    return (marts.mart_restaurant_performance(spark, folder)
            .filter(F.col("avg_price").isNotNull())
            .orderBy(F.desc("avg_price"), F.asc("restaurant_id"))
            .select("restaurant_id", "avg_price")
            .limit(1))


def menu_availability_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return (marts.mart_restaurant_performance(spark, folder)
            .groupBy("restaurant_id")
            .agg(F.avg("menu_count").alias("avg_menu_count"),
                 F.avg("available_menu_count").alias("avg_available_menu_count"))
            .orderBy(F.desc("avg_menu_count"), F.asc("restaurant_id")))


def avg_stay_length(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dated_reservation_stays(spark, folder).agg(
        F.avg(F.col("stay_nights").cast("double")).alias("avg_stay_nights"))


def peak_arrival_dates(spark: SparkSession, folder: str) -> DataFrame:
    return (marts.dated_reservation_stays(spark, folder)
            .groupBy("arrival_date").agg(_count().alias("reservation_count"))
            .orderBy(F.desc("reservation_count"), F.asc("arrival_date")))


def avg_employees_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    return (marts.mart_staff_occupancy(spark, folder)
            .groupBy("hotel_id")
            .agg(F.avg(F.col("employee_count").cast("double")).alias("avg_employees")))


def occupancy_index(spark: SparkSession, folder: str) -> DataFrame:
    t = HotelTables(spark, folder)
    return occupancy_by_room_type(marts.reservations_per_hotel_room_type(spark, folder), t.rooms())


def join_occupancy_rates(spark: SparkSession, folder: str) -> DataFrame:
    return pair_rates_with_occupancy(occupancy_index(spark, folder), HotelTables(spark, folder).rooms())


def estimated_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return estimate_revenue(join_occupancy_rates(spark, folder))


def dish_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return (listing_counts(_matches(HotelTables(spark, folder)))
            .orderBy(F.desc("listing_count"), F.asc("name")))


def common_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    items = explode_list(HotelTables(spark, folder).dishes(), "ingredients", "ingredient")
    return (items.groupBy("ingredient").agg(_count().alias("mention_count"))
            .orderBy(F.desc("mention_count"), F.asc("ingredient")))


def common_allergens(spark: SparkSession, folder: str) -> DataFrame:
    items = explode_list(HotelTables(spark, folder).dishes(), "allergens", "allergen")
    return (items.groupBy("allergen").agg(_count().alias("mention_count"))
            .orderBy(F.desc("mention_count"), F.asc("allergen")))


def seasonal_preferences(spark: SparkSession, folder: str) -> DataFrame:
    return (HotelTables(spark, folder).reservations()
            .groupBy(arrival_month(F.col("arrival_date")).alias("arrival_month"), "meal_preference")
            .agg(_count().alias("reservation_count"))
            .orderBy(F.desc("reservation_count"), F.asc("arrival_month"), F.asc("meal_preference")))


def preferences_by_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    return (HotelTables(spark, folder).reservations()
            .groupBy("restaurant_id", "meal_preference").agg(_count().alias("reservation_count"))
            .orderBy(F.desc("reservation_count"), F.asc("restaurant_id"), F.asc("meal_preference")))


def hotel_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return (HotelTables(spark, folder).rooms().groupBy("hotel_id")
            .agg((F.sum("nightly_rate").cast("double") / F.count("nightly_rate")).alias("avg_rate")))


def nightly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Stays in progress per night. Each positive stay expands to its nights
    and is counted by a partial aggregation in the same stage, so only one row
    per (task, night) is shuffled."""
    stays = HotelTables(spark, folder).reservations().filter(
        F.col("arrival_date").isNotNull() & F.col("departure_date").isNotNull()
        & (F.col("departure_date") > F.col("arrival_date")))
    nights = stays.select(F.explode(F.sequence(
        F.col("arrival_date"), F.date_sub(F.col("departure_date"), 1))).alias("night"))
    return (nights.groupBy("night").agg(_count().alias("active_stays"))
            .orderBy(F.desc("active_stays"), F.asc("night")))


def booked_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Nights x rate per hotel. Stays are first summed per room id, so the join
    to rooms sees one row per room and a popular room is not skewed."""
    t = HotelTables(spark, folder)
    per_room = (t.reservations()
                .filter(F.col("arrival_date").isNotNull() & F.col("departure_date").isNotNull()
                        & (F.col("departure_date") >= F.col("arrival_date")))
                .groupBy("room_id")
                .agg(F.sum(F.datediff("departure_date", "arrival_date").cast("bigint")).alias("nights")))
    rooms = t.rooms().filter(F.col("hotel_id").isNotNull())
    return (per_room.join(rooms, "room_id")
            .groupBy("hotel_id")
            .agg(F.coalesce(F.sum(F.col("nights").cast("decimal(20,0)") * F.col("nightly_rate")),
                            F.lit(0)).cast("decimal(22,2)").alias("booked_revenue")))


def dish_popularity_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Most and least listed dish names. The per-name counts (one row per
    name) are checkpointed once, so the max/min subquery and the final filter
    read them instead of matching menus and dishes twice."""
    t = HotelTables(spark, folder)
    names = t.dishes().filter(F.col("name").isNotNull()).select("name").distinct()
    checkpoint_root(spark)
    counted = (names.join(listing_counts(_matches(t)), "name", "left")
               .select("name", F.coalesce("listing_count", F.lit(0)).cast("bigint").alias("listing_count"))
               .checkpoint())
    bounds = counted.agg(F.struct(F.max("listing_count").alias("most"),
                                  F.min("listing_count").alias("least"))).scalar()
    most, least = bounds["most"], bounds["least"]
    return (counted.filter((F.col("listing_count") == most) | (F.col("listing_count") == least))
            .select("name", "listing_count",
                    (F.col("listing_count") == most).alias("is_most"),
                    (F.col("listing_count") == least).alias("is_least")))


def availability_discrepancies(spark: SparkSession, folder: str) -> DataFrame:
    """Each reservation checked against its restaurant's menus and dishes.

    Menus are reduced to one row per restaurant and one per (restaurant, dish
    name) before joining, so both joins are many-to-one; a busy restaurant is
    a skewed key on the reservation side only, which adaptive execution splits."""
    t = HotelTables(spark, folder)
    menus = t.menus()
    by_restaurant = (menus.filter(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id")
                     .agg(F.bool_or(F.coalesce(F.col("available"), F.lit(False))).alias("any_available")))
    by_dish = (_matches(t).filter(F.col("restaurant_id").isNotNull() & F.col("name").isNotNull())
               .groupBy("restaurant_id", F.col("name").alias("dish_name"))
               .agg(F.bool_or(F.coalesce(F.col("available"), F.lit(False))).alias("dish_available")))
    res = t.reservations().filter(F.col("restaurant_id").isNotNull()).select(
        "reservation_id", "restaurant_id", collapse_spaces(F.col("dish_name")).alias("dish_name"))
    joined = (res.join(by_restaurant, "restaurant_id", "left")
              .join(by_dish, ["restaurant_id", "dish_name"], "left"))
    status = (F.when(F.col("any_available").isNull(), "no_menu")
              .when(~F.col("any_available"), "no_available_menu")
              .when(F.col("dish_name").isNull(), "ok")
              .when(F.col("dish_available").isNull(), "dish_not_offered")
              .when(~F.col("dish_available"), "dish_unavailable")
              .otherwise("ok"))
    return joined.select("reservation_id", "restaurant_id", status.alias("status"))


def room_rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rooms outside their hotel's Tukey fences (1.5 x IQR beyond the
    quartiles). Quartiles are exact, interpolated at p x (n - 1), and computed
    on whole cents so fences and comparisons are exact."""
    rooms = HotelTables(spark, folder).rooms().filter(
        F.col("hotel_id").isNotNull() & F.col("nightly_rate").isNotNull())
    cents = (F.col("nightly_rate") * 100).cast("bigint")
    quartiles = (rooms.groupBy("hotel_id")
                 .agg(F.percentile(cents, F.array(F.lit(0.25), F.lit(0.75))).alias("q")))
    fences = quartiles.select(
        "hotel_id",
        (F.col("q")[0] - 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("lower_c"),
        (F.col("q")[1] + 1.5 * (F.col("q")[1] - F.col("q")[0])).alias("upper_c"))
    return (rooms.withColumn("cents", cents.cast("double"))
            .join(fences, "hotel_id")
            .filter((F.col("cents") < F.col("lower_c")) | (F.col("cents") > F.col("upper_c")))
            .select("hotel_id", "room_id", "nightly_rate",
                    (F.col("lower_c") / 100).alias("lower_fence"),
                    (F.col("upper_c") / 100).alias("upper_fence")))


def mean_staff_across_hotels(spark: SparkSession, folder: str) -> DataFrame:
    t = HotelTables(spark, folder)
    headcount = marts.employees_per_hotel(spark, folder)
    return (t.hotels().select("hotel_id").join(headcount, "hotel_id", "left")
            .agg(F.avg(F.coalesce(F.col("employee_count"), F.lit(0)).cast("double")).alias("avg_employees")))


# DuckDB reference SQL (reads the shared tables of posada.reference_sql).
COMMON_MEAL_PREFERENCES_SQL = """
SELECT meal_preference, count(*) AS reservation_count FROM reservations GROUP BY ALL
ORDER BY reservation_count DESC, meal_preference
"""

PRICIEST_RESTAURANT_SQL = """
SELECT restaurant_id, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM menus_typed WHERE restaurant_id IS NOT NULL GROUP BY ALL HAVING count(price) > 0
ORDER BY avg_price DESC, restaurant_id LIMIT 1
"""

MENU_AVAILABILITY_RANKING_SQL = """
SELECT restaurant_id, CAST(count(*) AS DOUBLE) AS avg_menu_count,
       CAST(count(*) FILTER (WHERE available) AS DOUBLE) AS avg_available_menu_count
FROM menus_typed WHERE restaurant_id IS NOT NULL GROUP BY ALL
"""

AVG_STAY_LENGTH_SQL = """
SELECT avg(datediff('day', arrival_date, departure_date)) AS avg_stay_nights
FROM reservations WHERE arrival_date IS NOT NULL
"""

PEAK_ARRIVAL_DATES_SQL = """
SELECT arrival_date, count(*) AS reservation_count FROM reservations WHERE arrival_date IS NOT NULL GROUP BY ALL
"""

AVG_EMPLOYEES_BY_HOTEL_SQL = """
SELECT c.hotel_id, CAST(h.employee_count AS DOUBLE) AS avg_employees
FROM (SELECT DISTINCT hotel_id FROM located WHERE hotel_id IS NOT NULL) c
JOIN (SELECT hotel_id, count(*) AS employee_count FROM staff_links GROUP BY ALL) h ON c.hotel_id = h.hotel_id
"""

OCCUPANCY_INDEX_SQL = """
SELECT c.hotel_id, c.room_type, 100.0 * c.reservation_count / k.capacity AS occupancy_index
FROM (SELECT hotel_id, room_type, count(*) AS reservation_count FROM located GROUP BY ALL) c
JOIN (SELECT hotel_id, room_type, count(*) AS capacity FROM rooms GROUP BY ALL) k
  ON c.hotel_id = k.hotel_id AND c.room_type = k.room_type
"""

JOIN_OCCUPANCY_RATES_SQL = """
SELECT o.hotel_id, o.room_type, r.room_id, o.occupancy_index, r.nightly_rate
FROM (""" + OCCUPANCY_INDEX_SQL + """) o
JOIN rooms r ON o.hotel_id = r.hotel_id AND o.room_type = r.room_type
"""

ESTIMATED_REVENUE_SQL = """
SELECT hotel_id, sum(occupancy_index / 100.0 * CAST(nightly_rate AS DOUBLE)) AS estimated_revenue
FROM (""" + JOIN_OCCUPANCY_RATES_SQL + """) j GROUP BY ALL
"""

DISH_POPULARITY_SQL = "SELECT name, count(*) AS listing_count FROM matches GROUP BY ALL"

COMMON_INGREDIENTS_SQL = """
SELECT ingredient, count(*) AS mention_count FROM (
  SELECT regexp_replace(unnest(string_split(ingredients, ',')), '^\\s+|\\s+$', '', 'g') AS ingredient FROM dishes) x
WHERE ingredient <> '' GROUP BY ALL
"""

COMMON_ALLERGENS_SQL = """
SELECT allergen, count(*) AS mention_count FROM (
  SELECT regexp_replace(unnest(string_split(allergens, ',')), '^\\s+|\\s+$', '', 'g') AS allergen FROM dishes) x
WHERE allergen <> '' GROUP BY ALL
"""

SEASONAL_PREFERENCES_SQL = """
SELECT CAST(month(arrival_date) AS INTEGER) AS arrival_month, meal_preference, count(*) AS reservation_count
FROM reservations GROUP BY ALL
"""

PREFERENCES_BY_RESTAURANT_SQL = """
SELECT restaurant_id, meal_preference, count(*) AS reservation_count FROM reservations GROUP BY ALL
"""

HOTEL_PRICE_COMPARISON_SQL = """
SELECT hotel_id, CAST(sum(nightly_rate) AS DOUBLE) / count(nightly_rate) AS avg_rate FROM rooms GROUP BY ALL
"""

NIGHTLY_OCCUPANCY_SQL = """
SELECT CAST(night AS DATE) AS night, count(*) AS active_stays FROM (
  SELECT unnest(generate_series(arrival_date, departure_date - 1, INTERVAL 1 DAY)) AS night
  FROM reservations WHERE departure_date > arrival_date) n
GROUP BY ALL
"""

BOOKED_REVENUE_SQL = """
SELECT o.hotel_id,
       CAST(coalesce(sum(datediff('day', r.arrival_date, r.departure_date) * o.nightly_rate), 0) AS DECIMAL(22,2))
         AS booked_revenue
FROM reservations r JOIN rooms o ON r.room_id = o.room_id
WHERE r.departure_date >= r.arrival_date AND o.hotel_id IS NOT NULL
GROUP BY ALL
"""

DISH_POPULARITY_EXTREMES_SQL = """
SELECT name, listing_count, listing_count = max(listing_count) OVER () AS is_most,
       listing_count = min(listing_count) OVER () AS is_least
FROM (SELECT n.name, coalesce(c.listing_count, 0) AS listing_count
      FROM (SELECT DISTINCT name FROM dishes WHERE name IS NOT NULL) n
      LEFT JOIN (SELECT name, count(*) AS listing_count FROM matches GROUP BY ALL) c ON n.name = c.name) x
QUALIFY is_most OR is_least
"""

AVAILABILITY_DISCREPANCIES_SQL = """
SELECT r.reservation_id, r.restaurant_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM menus_typed m WHERE m.restaurant_id = r.restaurant_id) THEN 'no_menu'
            WHEN NOT EXISTS (SELECT 1 FROM menus_typed m WHERE m.restaurant_id = r.restaurant_id AND m.available)
              THEN 'no_available_menu'
            WHEN r.dish_name IS NULL THEN 'ok'
            WHEN NOT EXISTS (SELECT 1 FROM matches x WHERE x.restaurant_id = r.restaurant_id AND x.name = r.dish_name)
              THEN 'dish_not_offered'
            WHEN NOT EXISTS (SELECT 1 FROM matches x WHERE x.restaurant_id = r.restaurant_id
                             AND x.name = r.dish_name AND x.available) THEN 'dish_unavailable'
            ELSE 'ok' END AS status
FROM reservations r WHERE r.restaurant_id IS NOT NULL
"""

ROOM_RATE_OUTLIERS_SQL = """
SELECT r.hotel_id, r.room_id, r.nightly_rate, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence,
       q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
FROM rooms r JOIN (
  SELECT hotel_id, quantile_cont(CAST(nightly_rate AS DOUBLE), 0.25) AS q1,
         quantile_cont(CAST(nightly_rate AS DOUBLE), 0.75) AS q3
  FROM rooms WHERE hotel_id IS NOT NULL AND nightly_rate IS NOT NULL GROUP BY ALL) q ON r.hotel_id = q.hotel_id
WHERE r.nightly_rate < q.q1 - 1.5 * (q.q3 - q.q1) OR r.nightly_rate > q.q3 + 1.5 * (q.q3 - q.q1)
"""

MEAN_STAFF_ACROSS_HOTELS_SQL = """
SELECT avg(coalesce(c.n, 0)) AS avg_employees FROM hoteles h
LEFT JOIN (SELECT hotel_id, count(*) AS n FROM staff_links GROUP BY ALL) c ON h.id_hotel = c.hotel_id
"""
