"""Jobs that write a table, graph or set of messages and return what was written.

Each replaces its output under ``target``. Without one, the output goes to a new
folder of the session's scratch area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.plans import ingest, jobs
from posada.plans.tables import HotelTables
from posada.session import scratch_folder
from posada.sources.lake import write_snapshot
from posada.streaming.topics import publish


def land_rooms(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the landed table of typed rooms."""
    target = target or scratch_folder(spark, "rooms")
    write_snapshot(ingest.typed_rooms(spark, folder), target)
    return spark.read.parquet(target)


def _load_graph(spark: SparkSession, folder: str, target: str) -> None:
    report = jobs.load_menu_dish_graph(spark, folder, target)
    write_snapshot(report, f"{target}/load_report")


def land_menu_dish_edges(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the menu-dish graph (vertices, edges and ``load_report``, which
    counts them and the dropped relations) and return its edges."""
    target = target or scratch_folder(spark, "graph")
    _load_graph(spark, folder, target)
    return spark.read.parquet(f"{target}/menu_dishes")


def dropped_relations(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the menu-dish graph and return the relations that gave no edge: one
    row per pair of ids, with the side that is missing (menu, dish or both) and
    the number of relations. Relations are counted per pair before the joins."""
    target = target or scratch_folder(spark, "graph")
    _load_graph(spark, folder, target)
    pairs = HotelTables(spark, folder).relations().groupBy("menu_id", "dish_id").agg(
        F.count(F.lit(1)).alias("relation_count"))
    menus = spark.read.parquet(f"{target}/menus").select("menu_id", F.lit(True).alias("has_menu")).distinct()
    dishes = spark.read.parquet(f"{target}/dishes").select("dish_id", F.lit(True).alias("has_dish")).distinct()
    missing = (F.when(F.col("has_menu").isNull() & F.col("has_dish").isNull(), "both")
               .when(F.col("has_menu").isNull(), "menu").when(F.col("has_dish").isNull(), "dish"))
    return (pairs.join(menus, "menu_id", "left").join(dishes, "dish_id", "left")
            .select("menu_id", "dish_id", missing.alias("missing"), "relation_count").filter("missing IS NOT NULL"))


def _send(messages: DataFrame, target: str) -> DataFrame:
    publish(messages, location=target)
    return messages.sparkSession.read.text(target)


def send_customers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the current customers as messages in a text folder."""
    return _send(ingest.publish_customer_messages(spark, folder), target or scratch_folder(spark, "customer-messages"))


def send_menu_dishes(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish every dish of every menu as messages in a text folder."""
    return _send(ingest.publish_menu_dish_messages(spark, folder), target or scratch_folder(spark, "menu-messages"))


# DuckDB reference SQL: relations whose menu or dish has no row.
DROPPED_RELATIONS_SQL = """
SELECT menu_id, dish_id, CASE WHEN no_menu AND no_dish THEN 'both' WHEN no_menu THEN 'menu' ELSE 'dish' END AS missing,
       count(*) AS relation_count
FROM (SELECT r.id_menu AS menu_id, r.id_plato AS dish_id,
             NOT EXISTS (SELECT 1 FROM menus m WHERE m.id_menu = r.id_menu) AS no_menu,
             NOT EXISTS (SELECT 1 FROM platos p WHERE p."platoID" = r.id_plato) AS no_dish
      FROM relaciones r)
WHERE no_menu OR no_dish GROUP BY ALL
"""
