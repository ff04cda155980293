"""Queries on booked dishes: ingredients to buy, dishes that a guest must not get,
and revenue at the prices of the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posada.functions.dates import month_start
from posada.functions.text import collapse_spaces, composed_lower_key, strip_ws
from posada.plans import ingest
from posada.plans.bookings import apply_reservation_corrections
from posada.plans.tables import HotelTables
from posada.streaming.menus import DECODED_MENU_DISHES_SQL, decode_menu_dish_messages

# The allergen that a meal preference excludes.
EXCLUDED_ALLERGENS = {"Sin gluten": "gluten", "Sin lácteos": "lácteos"}


def _orders(reservations: DataFrame) -> DataFrame:
    """Reservations with a dish and restaurant; the dish is spelt as on the menus."""
    return (reservations.filter("restaurant_id IS NOT NULL AND dish_name IS NOT NULL")
            .withColumn("dish_name", collapse_spaces(F.col("dish_name"))))


def _items(listed: str) -> Column:
    return F.filter(F.transform(F.split(listed, ","), strip_ws), lambda item: item != "")


def kitchen_ingredient_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Booked dishes that need each ingredient, per restaurant and arrival month.

    Orders are counted per dish before the join. On the other side an ingredient
    counts once for a restaurant's dish, however many menus or dishes of that name
    list it."""
    orders = (_orders(HotelTables(spark, folder).reservations()).filter("arrival_date IS NOT NULL")
              .groupBy("restaurant_id", "dish_name", month_start(F.col("arrival_date")).alias("month"))
              .agg(F.count(F.lit(1)).alias("orders")))
    needs = (ingest.match_menu_dishes(spark, folder).select("restaurant_id", F.col("name").alias("dish_name"), "ingredients").distinct()
             .select("restaurant_id", "dish_name", F.explode(F.array_distinct(_items("ingredients"))).alias("ingredient")).distinct())
    return (orders.join(needs, ["restaurant_id", "dish_name"]).groupBy("restaurant_id", "month", "ingredient")
            .agg(F.sum("orders").alias("order_count")))


def dietary_conflict_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations whose dish lists the allergen that the guest's preference excludes."""
    excluded = F.element_at(F.create_map(*(F.lit(x) for pair in EXCLUDED_ALLERGENS.items() for x in pair)), F.col("meal_preference"))
    orders = (_orders(HotelTables(spark, folder).reservations()).filter(F.col("meal_preference").isin(*EXCLUDED_ALLERGENS))
              .select("reservation_id", "restaurant_id", "arrival_date", "dish_name", excluded.alias("allergen")).distinct())
    contains = (ingest.match_menu_dishes(spark, folder).select("restaurant_id", F.col("name").alias("dish_name"), "allergens").distinct()
                .select("restaurant_id", "dish_name", F.explode(_items("allergens")).alias("allergen"))
                .withColumn("allergen", composed_lower_key(F.col("allergen"))).filter(F.col("allergen").isin(*EXCLUDED_ALLERGENS.values()))
                .distinct())
    return orders.join(contains, ["restaurant_id", "dish_name", "allergen"], "left_semi").select(
        "reservation_id", "restaurant_id", "arrival_date", "dish_name", "allergen")


def prices_on(wanted: DataFrame, messages: DataFrame) -> DataFrame:
    """``wanted`` (menu_id, day and more) with published_price: the price in the
    menu's last message before the day began, NULL if there is none.

    ``messages`` has menu_id, published (the price), kafka_timestamp and kafka_offset. Only the last
    of a day can matter, so a menu with very many messages shrinks first. Both sides
    are then read in order, menu by menu, without pairing days and messages."""
    last = (messages.filter("published IS NOT NULL AND menu_id IS NOT NULL")
            .groupBy("menu_id", F.date_add(F.to_date("kafka_timestamp"), 1).alias("day"))
            .agg(F.max_by("published", F.struct("kafka_timestamp", "kafka_offset")).alias("published")))
    both = wanted.withColumn("asks", F.lit(True)).unionByName(last.withColumn("asks", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("menu_id").orderBy("day", "asks").rowsBetween(Window.unboundedPreceding, 0)
    priced = both.withColumn("published_price", F.last("published", ignorenulls=True).over(so_far))
    return priced.filter("asks").select(*wanted.columns, "published_price")


def restaurant_revenue_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and their estimated revenue per restaurant and arrival month. A dish
    costs the mean price of the restaurant's menus that offer it, each at its price
    last published before the guest arrives, or else the one in the menu file."""
    current = _orders(apply_reservation_corrections(spark, folder)).filter("arrival_date IS NOT NULL")
    offers = ingest.match_menu_dishes(spark, folder).select("restaurant_id", F.col("name").alias("dish_name"), "menu_id", "price")
    messages = decode_menu_dish_messages(HotelTables(spark, folder).raw("menus_stream"), keep=("kafka_offset", "kafka_timestamp"))
    return monthly_revenue(current, offers, messages.select("menu_id", F.col("price").alias("published"), "kafka_timestamp", "kafka_offset"))


def monthly_revenue(orders: DataFrame, offers: DataFrame, messages: DataFrame) -> DataFrame:
    """Orders, those without a value and the others' revenue per restaurant and month.

    Orders of a dish and day are valued together and keep their number on the way, so
    they needn't meet their values again: only monthly sums are joined. Orders and offers
    are shuffled by restaurant and dish once, for both their grouping and the join."""
    dish = ["restaurant_id", "dish_name"]
    per_day = orders.repartition(*dish).groupBy("restaurant_id", "dish_name", F.col("arrival_date").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    values = (prices_on(per_day.join(offers.repartition(*dish).distinct(), dish), messages)
              .groupBy("restaurant_id", "dish_name", "day")
              .agg(F.max("orders").alias("orders"), F.avg(F.coalesce("published_price", "price").cast("double")).alias("value")))
    valued = (values.filter("value IS NOT NULL").groupBy("restaurant_id", month_start(F.col("day")).alias("month"))
              .agg(F.sum("orders").alias("valued"), F.sum(F.col("orders") * F.col("value")).alias("revenue")))
    months = orders.groupBy("restaurant_id", month_start(F.col("arrival_date")).alias("month")).agg(F.count(F.lit(1)).alias("order_count"))
    return months.join(valued, ["restaurant_id", "month"], "left").select(
        "restaurant_id", "month", "order_count", (F.col("order_count") - F.coalesce("valued", F.lit(0))).alias("unpriced_orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


# DuckDB reference SQL over the shared tables.
_ORDERS_SQL = """SELECT *, regexp_replace(regexp_replace(dish_name, '^ +| +$', '', 'g'), ' {2,}', ' ', 'g') AS dish
FROM %s WHERE restaurant_id IS NOT NULL AND dish_name IS NOT NULL"""

INGREDIENT_DEMAND_SQL = f"""
SELECT o.restaurant_id, date_trunc('month', arrival_date)::date AS month, ingredient, count(*) AS order_count
FROM ({_ORDERS_SQL % 'reservations'}) o JOIN (
  SELECT DISTINCT restaurant_id, name, ingredient FROM (
    SELECT restaurant_id, name, regexp_replace(unnest(string_split(ingredients, ',')), '^\\s+|\\s+$', '', 'g') AS ingredient FROM matches) x
  WHERE ingredient <> '') n ON n.restaurant_id = o.restaurant_id AND n.name = o.dish
WHERE arrival_date IS NOT NULL GROUP BY 1, 2, 3
"""

DIETARY_CONFLICTS_SQL = f"""
SELECT DISTINCT reservation_id, o.restaurant_id, arrival_date, dish AS dish_name, a.allergen
FROM ({_ORDERS_SQL % 'reservations'}) o JOIN (
  SELECT restaurant_id, name, lower(nfc_normalize(regexp_replace(unnest(string_split(allergens, ',')), '^\\s+|\\s+$', '', 'g'))) AS allergen
  FROM matches) a ON a.restaurant_id = o.restaurant_id AND a.name = o.dish
WHERE (meal_preference, a.allergen) IN (('Sin gluten', 'gluten'), ('Sin lácteos', 'lácteos'))
"""

RESTAURANT_REVENUE_SQL = f"""
WITH orders AS ({_ORDERS_SQL % 'current_reservations'} AND arrival_date IS NOT NULL),
offers AS (SELECT DISTINCT restaurant_id, name, menu_id, price FROM matches),
published AS (SELECT menu_id, price, kafka_timestamp, kafka_offset FROM ({DECODED_MENU_DISHES_SQL}) m
  JOIN menus_stream USING (kafka_offset) WHERE price IS NOT NULL),
valued AS (SELECT d.restaurant_id, d.dish, d.arrival_date, avg(coalesce((
    SELECT arg_max(p.price, (p.kafka_timestamp, p.kafka_offset)) FROM published p
    WHERE p.menu_id = f.menu_id AND p.kafka_timestamp < d.arrival_date), f.price)::double) AS value
  FROM (SELECT DISTINCT restaurant_id, dish, arrival_date FROM orders) d
  JOIN offers f ON f.restaurant_id = d.restaurant_id AND f.name = d.dish GROUP BY ALL)
SELECT o.restaurant_id, date_trunc('month', o.arrival_date)::date AS month, count(*) AS order_count,
       count(*) - count(value) AS unpriced_orders, coalesce(sum(value), 0) AS revenue
FROM orders o LEFT JOIN valued USING (restaurant_id, dish, arrival_date) GROUP BY 1, 2
"""
