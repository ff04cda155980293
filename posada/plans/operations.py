"""Operational questions beyond the marts: the staffing mix of each hotel,
allergen exposure of each restaurant's offer, how many guests return within
a year, and monthly restaurant demand against the menus on offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posada.functions.text import accent_free_key, strip_ws
from posada.plans import analytics, marts
from posada.plans.tables import HotelTables
from posada.session import checkpoint_root

# Staff positions, as stored.
JOB_TITLES = ("recepción", "cocina", "limpieza", "camarero", "mantenimiento", "dirección", "conserjería")


def canonical_job_title(c: F.Column) -> F.Column:
    """One of the positions when equal ignoring case, accents and spaces;
    otherwise the value stripped; NULL stays NULL."""
    key = accent_free_key(c)
    expr = None
    for title in JOB_TITLES:
        cond = key == F.lit(title.translate(str.maketrans("áéíóú", "aeiou")))
        expr = F.when(cond, F.lit(title)) if expr is None else expr.when(cond, F.lit(title))
    return expr.otherwise(strip_ws(c))


def staff_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount per hotel and canonical job title, from the hotels' employee
    lists (unknown ids dropped, as in the headcount)."""
    t = HotelTables(spark, folder)
    titles = t.employees().select("employee_id", canonical_job_title(F.col("job_title")).alias("job_title"))
    return (marts.link_employees(spark, folder).join(titles, "employee_id")
            .groupBy("hotel_id", "job_title").agg(F.count(F.lit(1)).alias("employee_count")))


def allergen_exposure_by_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Per restaurant and allergen: how many distinct dishes on its menus
    contain the allergen, and their share of its distinct listed dishes.

    Dishes are reduced to distinct (restaurant, dish) pairs before the
    allergen lists are exploded, so a dish listed on many menus counts once."""
    offered = (analytics._matches(HotelTables(spark, folder))
               .filter(F.col("restaurant_id").isNotNull())
               .select("restaurant_id", "dish_id", "allergens").distinct())
    per_restaurant = offered.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("dish_count"))
    items = (offered.select("restaurant_id", "dish_id",
                            F.explode(F.split(F.col("allergens"), ",")).alias("allergen"))
             .select("restaurant_id", "dish_id", strip_ws(F.col("allergen")).alias("allergen"))
             .filter(F.col("allergen") != ""))
    exposed = (items.groupBy("restaurant_id", "allergen")
               .agg(F.count_distinct("dish_id").alias("dishes_with_allergen")))
    return (exposed.join(per_restaurant, "restaurant_id")
            .select("restaurant_id", "allergen", "dishes_with_allergen", "dish_count",
                    (F.col("dishes_with_allergen") / F.col("dish_count")).alias("share")))


def repeat_guest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival year: distinct guests, guests with two or more
    reservations that year, and the repeat share. Counts per (year, guest)
    are combined map-side, so a guest with very many bookings is one row."""
    res = HotelTables(spark, folder).reservations().filter(
        F.col("customer_id").isNotNull() & F.col("arrival_date").isNotNull())
    per_guest = (res.groupBy(F.year("arrival_date").alias("arrival_year"), "customer_id")
                 .agg(F.count(F.lit(1)).alias("stays")))
    return (per_guest.groupBy("arrival_year")
            .agg(F.count(F.lit(1)).alias("guests"), F.count_if(F.col("stays") >= 2).alias("repeat_guests"))
            .withColumn("repeat_share", F.col("repeat_guests") / F.col("guests")))


def restaurant_demand_vs_menus(spark: SparkSession, folder: str) -> DataFrame:
    """Per restaurant and arrival month: reservations naming the restaurant,
    its available menus, and reservations per available menu (NULL when it
    has none), to spot kitchens short of offer in busy months. Reservations
    are counted per (restaurant, month) before meeting the one-row-per-
    restaurant menu counts."""
    t = HotelTables(spark, folder)
    demand = (t.reservations().filter(F.col("restaurant_id").isNotNull() & F.col("arrival_date").isNotNull())
              .groupBy("restaurant_id", F.trunc("arrival_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("reservation_count")))
    offer = (t.menus().filter(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id")
             .agg(F.count_if(F.coalesce(F.col("available"), F.lit(False))).alias("available_menus")))
    joined = demand.join(offer, "restaurant_id", "left").withColumn(
        "available_menus", F.coalesce(F.col("available_menus"), F.lit(0)).cast("bigint"))
    return joined.select("restaurant_id", "month", "reservation_count", "available_menus",
                         F.when(F.col("available_menus") > 0,
                                F.col("reservation_count") / F.col("available_menus"))
                         .alias("reservations_per_menu"))


STAY_ORDER = ("room_id", "arrival_date", "reservation_id", "departure_date")


def room_gaps(reservations: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per room: stays, idle nights between consecutive stays, stays that start
    before the room is free again, and the longest gap.

    A stay's gap is its arrival minus the latest departure of all earlier stays
    of the room (ordered by arrival, then reservation and departure); negative
    when it starts while the room is still taken.

    No per-room window: stays are range-partitioned on the full sort key, so a
    room with a huge share of stays is spread over many tasks. Each range
    computes running maxima locally; a one-row-per-range boundary table (its
    size is the number of ranges) carries the latest departure of a room that
    continues from earlier ranges. The ranged stays are checkpointed so both
    uses see the same ranges."""
    spark = reservations.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stays = (reservations
             .filter(F.col("reservation_id").isNotNull() & F.col("room_id").isNotNull()
                     & F.col("arrival_date").isNotNull() & F.col("departure_date").isNotNull()
                     & (F.col("departure_date") > F.col("arrival_date")))
             .select(*STAY_ORDER).distinct())
    checkpoint_root(spark)
    ranged = (stays.repartitionByRange(ranges, *STAY_ORDER)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    in_range = Window.partitionBy("_range", "room_id").orderBy(*STAY_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_prev", F.max("departure_date").over(in_range))
    edges = ranged.groupBy("_range").agg(
        F.min_by("room_id", F.struct(*STAY_ORDER)).alias("first_room"),
        F.max_by("room_id", F.struct(*STAY_ORDER)).alias("last_room"))
    last_room_max = (ranged.join(edges.select("_range", F.col("last_room").alias("room_id")), ["_range", "room_id"])
                     .groupBy("_range").agg(F.max("departure_date").alias("last_room_max")))
    boundary = edges.join(last_room_max, "_range")
    # A room continuing into range p ends every earlier range it appears in, so
    # its latest earlier departure is the maximum over earlier ranges whose last
    # room it is. The boundary table has one row per range.
    carry = (boundary.alias("p").join(boundary.alias("q"),
                                     (F.col("q._range") < F.col("p._range"))
                                     & (F.col("q.last_room") == F.col("p.first_room")))
             .groupBy(F.col("p._range").alias("_range"), F.col("p.first_room").alias("room_id"))
             .agg(F.max("q.last_room_max").alias("_carry")))
    gaps = (local.join(carry, ["_range", "room_id"], "left")
            .withColumn("_prev", F.greatest("_local_prev", "_carry"))
            .withColumn("gap", F.datediff("arrival_date", "_prev")))
    return gaps.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("stay_count"),
        F.coalesce(F.sum(F.when(F.col("gap") > 0, F.col("gap"))), F.lit(0)).cast("bigint").alias("idle_nights"),
        F.count_if(F.col("gap") < 0).alias("overlapping_starts"),
        F.max("gap").alias("longest_gap"))


def room_stay_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return room_gaps(HotelTables(spark, folder).reservations())


# DuckDB reference SQL (reads the shared tables of posada.reference_sql).
STAFF_BY_POSITION_SQL = r"""
SELECT l.hotel_id,
       CASE lower(strip_accents(regexp_replace(e.posicion, '\s+', '', 'g')))
            WHEN 'recepcion' THEN 'recepción' WHEN 'cocina' THEN 'cocina' WHEN 'limpieza' THEN 'limpieza'
            WHEN 'camarero' THEN 'camarero' WHEN 'mantenimiento' THEN 'mantenimiento'
            WHEN 'direccion' THEN 'dirección' WHEN 'conserjeria' THEN 'conserjería'
            ELSE regexp_replace(e.posicion, '^\s+|\s+$', '', 'g') END AS job_title,
       count(*) AS employee_count
FROM staff_links l JOIN empleados e ON l.employee_id = e.id_empleado
GROUP BY 1, 2
"""

ALLERGEN_EXPOSURE_SQL = r"""
SELECT x.restaurant_id, x.allergen, count(DISTINCT x.dish_id) AS dishes_with_allergen, d.dish_count,
       count(DISTINCT x.dish_id) / d.dish_count AS share
FROM (SELECT restaurant_id, dish_id,
             regexp_replace(unnest(string_split(allergens, ',')), '^\s+|\s+$', '', 'g') AS allergen
      FROM (SELECT DISTINCT restaurant_id, dish_id, allergens FROM matches WHERE restaurant_id IS NOT NULL) o) x
JOIN (SELECT restaurant_id, count(*) AS dish_count
      FROM (SELECT DISTINCT restaurant_id, dish_id, allergens FROM matches WHERE restaurant_id IS NOT NULL) o
      GROUP BY 1) d ON x.restaurant_id = d.restaurant_id
WHERE x.allergen <> ''
GROUP BY x.restaurant_id, x.allergen, d.dish_count
"""

REPEAT_GUEST_RATE_SQL = """
SELECT arrival_year, count(*) AS guests, count(*) FILTER (WHERE stays >= 2) AS repeat_guests,
       count(*) FILTER (WHERE stays >= 2) / count(*) AS repeat_share
FROM (SELECT CAST(year(arrival_date) AS INTEGER) AS arrival_year, customer_id, count(*) AS stays
      FROM reservations WHERE customer_id IS NOT NULL AND arrival_date IS NOT NULL GROUP BY 1, 2) g
GROUP BY 1
"""

RESTAURANT_DEMAND_VS_MENUS_SQL = """
SELECT d.restaurant_id, d.month, d.reservation_count, coalesce(o.available_menus, 0) AS available_menus,
       CASE WHEN coalesce(o.available_menus, 0) > 0 THEN d.reservation_count / o.available_menus END
         AS reservations_per_menu
FROM (SELECT restaurant_id, CAST(date_trunc('month', arrival_date) AS DATE) AS month, count(*) AS reservation_count
      FROM reservations WHERE restaurant_id IS NOT NULL AND arrival_date IS NOT NULL GROUP BY 1, 2) d
LEFT JOIN (SELECT restaurant_id, count(*) FILTER (WHERE available) AS available_menus
           FROM menus_typed WHERE restaurant_id IS NOT NULL GROUP BY 1) o ON d.restaurant_id = o.restaurant_id
"""

ROOM_STAY_GAPS_SQL = """
SELECT room_id, count(*) AS stay_count, coalesce(sum(CASE WHEN gap > 0 THEN gap END), 0) AS idle_nights,
       count(*) FILTER (WHERE gap < 0) AS overlapping_starts, CAST(max(gap) AS INTEGER) AS longest_gap
FROM (SELECT room_id, datediff('day', max(departure_date) OVER (PARTITION BY room_id
                ORDER BY arrival_date, reservation_id, departure_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), arrival_date) AS gap
      FROM (SELECT DISTINCT room_id, arrival_date, reservation_id, departure_date FROM reservations
            WHERE reservation_id IS NOT NULL AND room_id IS NOT NULL AND arrival_date IS NOT NULL
              AND departure_date > arrival_date) s) g
GROUP BY room_id
"""
