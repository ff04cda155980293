"""Ingestion queries: typed entity tables, reservation parsing outputs, graph
loading and matching, serial keys and the export line count per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posada.operators import graph
from posada.operators.lines import count_by_field
from posada.operators.reservations import encode_reservation_messages
from posada.operators.serial import assign_serial_keys as number_rows
from posada.plans.tables import HotelTables
from posada.streaming.customers import decode_customer_messages, latest_profiles
from posada.streaming.menus import decode_menu_dish_messages, latest_menu_prices, price_drift


def reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reservations parsed from the raw text blocks table."""
    return HotelTables(spark, folder).reservations()


def reservation_block_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return HotelTables(spark, folder).reservation_rejects()


def reservation_json_messages(spark: SparkSession, folder: str) -> DataFrame:
    return encode_reservation_messages(HotelTables(spark, folder).reservations())


def typed_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return HotelTables(spark, folder).rooms()


def typed_menus(spark: SparkSession, folder: str) -> DataFrame:
    return HotelTables(spark, folder).menus()


def typed_dishes(spark: SparkSession, folder: str) -> DataFrame:
    return HotelTables(spark, folder).dishes()


def _graph(t: HotelTables) -> graph.MenuDishGraph:
    return graph.build_graph(t.relations(), t.menus(), t.dishes())


def resolve_menu_dish_edges(spark: SparkSession, folder: str) -> DataFrame:
    return _graph(HotelTables(spark, folder)).edges


def match_menu_dishes(spark: SparkSession, folder: str) -> DataFrame:
    g = _graph(HotelTables(spark, folder))
    return graph.match_menu_dishes(g.edges, g.menus, g.dishes)


def menu_dish_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.menu_dish_components(_graph(HotelTables(spark, folder)).edges)


def dish_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return graph.dish_cooccurrence(match_menu_dishes(spark, folder))


def assign_serial_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Employees numbered 1..N by employee id."""
    employees = HotelTables(spark, folder).employees().select("employee_id")
    return number_rows(employees, "employee_id").select("serial_id", "employee_id")


def count_lines_by_third_field(spark: SparkSession, folder: str) -> DataFrame:
    return count_by_field(HotelTables(spark, folder).raw("lineas_reservas"))


def customer_latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Current customer table from the whole customer topic."""
    return latest_profiles(decode_customer_messages(HotelTables(spark, folder).raw("clientes_stream")))


def menu_price_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest streamed price per menu, from the whole menu-dish topic."""
    return latest_menu_prices(decode_menu_dish_messages(HotelTables(spark, folder).raw("menus_stream")))


def menu_price_drift(spark: SparkSession, folder: str) -> DataFrame:
    return price_drift(menu_price_latest(spark, folder), HotelTables(spark, folder).menus())


def publish_menu_dish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message values that publishing every matched edge would send."""
    from posada.streaming.menus import encode_menu_dish_messages
    return encode_menu_dish_messages(match_menu_dishes(spark, folder))


def publish_customer_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message values that publishing the current customers would send."""
    from posada.streaming.customers import encode_customer_messages
    return encode_customer_messages(customer_latest_profile(spark, folder))


def link_employees_to_hotels(spark: SparkSession, folder: str) -> DataFrame:
    from posada.plans.marts import link_employees
    return link_employees(spark, folder)


def link_reservations_to_hotels(spark: SparkSession, folder: str) -> DataFrame:
    from posada.plans.marts import link_reservations
    return link_reservations(spark, folder)


def stream_decoded_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Batch decode of the whole customer topic (what the stream lands)."""
    return decode_customer_messages(HotelTables(spark, folder).raw("clientes_stream")).drop("kafka_timestamp")
