"""Whole jobs: landing reservations, loading the menu-dish graph, the
analysts' projections, loading the marts into the reporting database,
answering the business questions from the marts, and moving staff tables
between the database and the lake. Independent writes run as concurrent
Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.functions.text import MEAL_PREFERENCES
from posada.operators.reservations import RESERVATION_COLUMNS, classify_blocks
from posada.plans import analytics, marts
from posada.plans.tables import HotelTables
from posada.session import scratch_folder
from posada.sources import jdbc
from posada.sources.lake import run_concurrently, write_snapshot
from posada.streaming.reservations import read_reservation_files


def land_reservations(spark: SparkSession, text_path: str, reservations_table: str, quarantine_table: str) -> None:
    """Parse the reservation text files, replace the landed reservations
    table and replace the quarantine table of rejected blocks. The text is read
    and matched once for both."""
    classified, staged = classify_blocks(read_reservation_files(spark, text_path)), scratch_folder(spark, "blocks")
    classified.withColumn("block", F.when(~F.col("is_valid"), F.col("block"))).write.parquet(staged)
    blocks = spark.read.schema(classified.schema).parquet(staged)
    write_snapshot(blocks.filter("is_valid").select(*RESERVATION_COLUMNS), reservations_table)
    write_snapshot(blocks.filter("NOT is_valid").select("source_file", "block"), quarantine_table)


# The analysts' per-question projections: view name, source table, columns.
VIEW_DEFINITIONS = (
    ("view_meal_preferences", "reservations", ("meal_preference",)),
    ("view_menu_prices", "menus", ("restaurant_id", "price")),
    ("view_menu_availability", "menus", ("restaurant_id", "available")),
    ("view_stay_dates", "reservations", ("arrival_date", "departure_date")),
    ("view_arrivals", "reservations", ("arrival_date",)),
    ("view_employee_hotels", "staff_links", ("hotel_id",)),
    ("view_hotel_room_types", "located", ("hotel_id", "room_type")),
    ("view_hotel_booked_rooms", "located", ("hotel_id", "room_id")),
    ("view_room_rates", "rooms", ("room_id", "nightly_rate")),
    ("view_dish_names", "dishes", ("name",)),
    ("view_dish_contents", "dishes", ("ingredients", "allergens")),
    ("view_dated_preferences", "reservations", ("arrival_date", "meal_preference")),
    ("view_restaurant_preferences", "reservations", ("restaurant_id", "meal_preference")),
    ("view_reserved_dishes", "reservations", ("restaurant_id", "dish_name")),
    ("view_hotel_rates", "rooms", ("hotel_id", "nightly_rate")),
)


def transformation_views(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The fifteen projections analysts print, each a plain ``select``."""
    t = HotelTables(spark, folder)
    sources = {
        "reservations": t.reservations(), "menus": t.menus(), "rooms": t.rooms(), "dishes": t.dishes(),
        "staff_links": marts.link_employees(spark, folder), "located": marts.link_reservations(spark, folder),
    }
    return {name: sources[src].select(*cols) for name, src, cols in VIEW_DEFINITIONS}


def as_json_rows(named: dict[str, DataFrame], label: str) -> DataFrame:
    """Union differently shaped results as (label, row as JSON)."""
    parts = [df.select(F.lit(name).alias(label), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in named.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_marts(spark: SparkSession, folder: str, url: str, properties: dict,
               landed_reservations: str | None = None) -> dict[str, DataFrame]:
    """Build the four marts and replace their tables in the reporting
    database; returns the marts keyed by table name.

    With ``landed_reservations`` the reservation text is parsed once and
    landed there as Parquet, and every mart reads that typed table, so the
    costliest step runs once rather than once per mart."""
    reservations = None
    if landed_reservations:
        write_snapshot(HotelTables(spark, folder).reservations(), landed_reservations)
        reservations = spark.read.parquet(landed_reservations)
    built = marts.mart_tables(spark, folder, reservations)
    run_concurrently([lambda t=table, df=df: jdbc.write_table(df, url, t, "overwrite", properties)
                      for table, df in built.items()])
    return built


def answer_questions(mart_frames: dict[str, DataFrame], spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The business questions, answered from the marts as read back from the
    reporting database plus the entity tables (rooms, dishes, graph)."""
    prefs = mart_frames[marts.MART_TABLES["mart_meal_preferences"]]
    perf = mart_frames[marts.MART_TABLES["mart_restaurant_performance"]]
    patterns = mart_frames[marts.MART_TABLES["mart_reservation_patterns"]]
    staff = mart_frames[marts.MART_TABLES["mart_staff_occupancy"]]
    count = F.count(F.lit(1))
    return {
        "common_meal_preferences": prefs.groupBy("meal_preference").agg(count.alias("reservation_count")),
        "priciest_restaurant": perf.filter(F.col("avg_price").isNotNull())
        .orderBy(F.desc("avg_price"), "restaurant_id").select("restaurant_id", "avg_price").limit(1),
        "menu_availability_ranking": perf.select("restaurant_id", F.col("menu_count").cast("double").alias("avg_menu_count"),
                                                 F.col("available_menu_count").cast("double")
                                                 .alias("avg_available_menu_count")),
        "avg_stay_length": patterns.agg(F.avg(F.col("stay_nights").cast("double")).alias("avg_stay_nights")),
        "peak_arrival_dates": patterns.groupBy("arrival_date").agg(count.alias("reservation_count")),
        "avg_employees_by_hotel": staff.groupBy("hotel_id").agg(
            F.avg(F.col("employee_count").cast("double")).alias("avg_employees")),
        "occupancy_index": analytics.occupancy_index(spark, folder),
        "estimated_revenue": analytics.estimated_revenue(spark, folder),
        "dish_popularity_extremes": analytics.dish_popularity_extremes(spark, folder),
        "common_ingredients": analytics.common_ingredients(spark, folder),
        "common_allergens": analytics.common_allergens(spark, folder),
        "seasonal_preferences": analytics.seasonal_preferences(spark, folder),
        "preferences_by_restaurant": analytics.preferences_by_restaurant(spark, folder),
        "availability_discrepancies": analytics.availability_discrepancies(spark, folder),
        "hotel_price_comparison": analytics.hotel_price_comparison(spark, folder),
        "room_rate_outliers": analytics.room_rate_outliers(spark, folder),
    }


def read_marts(spark: SparkSession, url: str, properties: dict, partitions: int = 8) -> dict[str, DataFrame]:
    """The marts in the reporting database, keyed by table name. Each is read by
    several tasks: over ranges of its numeric key, or, where it has only the meal
    preference, by preference."""
    like = [f"\"meal_preference\" LIKE '{preference}'" for preference in MEAL_PREFERENCES]  # large texts know no "="
    by_preference = [*like, f'"meal_preference" IS NULL OR NOT ({" OR ".join(like)})']
    keys = {"mart_restaurant_performance": "restaurant_id", "mart_reservation_patterns": "reservation_id",
            "mart_staff_occupancy": "hotel_id"}
    return {table: jdbc.read_table_parallel(spark, url, table, keys[mart], partitions, properties) if mart in keys
            else spark.read.jdbc(url, table, predicates=by_preference, properties=properties)
            for mart, table in marts.MART_TABLES.items()}


def snapshot_staff(spark: SparkSession, url: str, properties: dict, employees_table: str, hotels_table: str,
                   employees_snapshot: str, hotels_snapshot: str, partitions: int = 8) -> None:
    """Read both staff tables in parallel key ranges and replace their
    Parquet snapshots (an overwrite, so a rerun never doubles rows)."""
    employees = jdbc.read_table_parallel(spark, url, employees_table, "employee_id", partitions, properties)
    hotels = jdbc.read_table_parallel(spark, url, hotels_table, "hotel_id", partitions, properties)
    run_concurrently([lambda: write_snapshot(employees, employees_snapshot),
                      lambda: write_snapshot(hotels, hotels_snapshot)])


def append_staff(employees: DataFrame, url: str, table: str, properties: dict) -> None:
    """Create the table when missing, then insert every row in JDBC batches."""
    jdbc.write_table(employees, url, table, "append", properties)


def transformation_view_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All fifteen projections in one result: view name and row as JSON.

    Views over the same source are produced together: one scan of the source
    emits one (view, row) pair per view through a small ``explode``, so the
    reservations are parsed once for their five views, not five times."""
    t = HotelTables(spark, folder)
    sources = {
        "reservations": t.reservations(), "menus": t.menus(), "rooms": t.rooms(), "dishes": t.dishes(),
        "staff_links": marts.link_employees(spark, folder), "located": marts.link_reservations(spark, folder),
    }
    parts = []
    for src, df in sources.items():
        views = [(name, cols) for name, s_, cols in VIEW_DEFINITIONS if s_ == src]
        pairs = F.array(*[F.struct(F.lit(name).alias("view"), F.to_json(F.struct(*cols)).alias("row"))
                          for name, cols in views])
        parts.append(df.select(F.explode(pairs).alias("p")).select("p.view", "p.row"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_menu_dish_graph(spark: SparkSession, folder: str, lake: str) -> DataFrame:
    """Write the graph's menu and dish vertices (one per typed row) and its
    resolved edges under ``lake``, replacing earlier versions, and report the
    rows written plus the relations dropped for a missing end."""
    from posada.operators.graph import build_graph

    t = HotelTables(spark, folder)
    relations = t.relations()
    graph = build_graph(relations, t.menus(), t.dishes())
    parts = {"menus": graph.menus, "dishes": graph.dishes, "menu_dishes": graph.edges}
    def land(name: str, df: DataFrame) -> tuple[str, int]:
        path = f"{lake.rstrip('/')}/{name}"
        write_snapshot(df, path)
        return name, spark.read.parquet(path).count()

    counts = run_concurrently([lambda n=n, df=df: land(n, df) for n, df in parts.items()])
    counts.append(("dropped_relations", relations.count() - dict(counts)["menu_dishes"]))
    return spark.createDataFrame(counts, "item string, row_count bigint")


def land_typed_tables(spark: SparkSession, folder: str, lake: str) -> DataFrame:
    """Parse and type every raw table once and land the results under
    ``lake`` (one Parquet folder per typed table, replaced), so queries can
    read them through the ``posada.typed_lake`` session option. Returns the
    rows landed per table. The raw tables are always read here, whatever the
    session option says."""
    from posada.plans.tables import LAKE_SOURCE, TYPED_LAKE_OPTION, TYPED_TABLES

    previous = spark.conf.get(TYPED_LAKE_OPTION, None)
    spark.conf.unset(TYPED_LAKE_OPTION)
    try:
        tables = HotelTables(spark, folder)
        frames = {name: tables.typed(name) for name in TYPED_TABLES}
    finally:
        if previous:
            spark.conf.set(TYPED_LAKE_OPTION, previous)

    def land(name: str, df: DataFrame) -> tuple[str, int]:
        path = f"{lake.rstrip('/')}/{name}"
        write_snapshot(df, path)
        return name, spark.read.parquet(path).count()

    counts = run_concurrently([lambda n=n, df=df: land(n, df) for n, df in frames.items()])
    write_snapshot(spark.createDataFrame([(folder.rstrip("/"),)], "folder string"), f"{lake.rstrip('/')}/{LAKE_SOURCE}")
    return spark.createDataFrame(counts, "table string, row_count bigint")
