"""The menu-dish topic: ``{"m": {menu}, "p": {dish}}`` per message, every value
usually a JSON string (sometimes a bare number or boolean)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.text import parse_decimal, parse_flag, parse_json_object, parse_long

MENU_DISH_MESSAGE_SCHEMA = (
    "m struct<id_menu string, precio string, disponibilidad string, id_restaurante string>, "
    "p struct<platoID string, nombre string, ingredientes string, alergenos string>"
)

DECODED_COLUMNS = ("kafka_offset", "menu_id", "price", "available", "restaurant_id",
                   "dish_id", "dish_name", "ingredients", "allergens")


def decode_menu_dish_messages(messages: DataFrame, keep: tuple[str, ...] = ("kafka_offset",)) -> DataFrame:
    """Typed menu and dish columns per message, after the columns to ``keep``. Leaves are read as text and
    typed after, so ``"12.5"`` and ``12.5`` agree and ``12,50`` is NULL. As
    for customers, the JSON is parsed once per message inside a generator."""
    msg = F.struct(parse_json_object(F.col("value"), MENU_DISH_MESSAGE_SCHEMA).alias("_msg"))
    m, p = F.col("_msg.m"), F.col("_msg.p")
    return messages.select(*keep, F.inline(F.array(msg))).select(
        *keep,
        parse_long(m["id_menu"]).alias("menu_id"),
        parse_decimal(m["precio"]).alias("price"),
        parse_flag(m["disponibilidad"]).alias("available"),
        parse_long(m["id_restaurante"]).alias("restaurant_id"),
        parse_long(p["platoID"]).alias("dish_id"),
        p["nombre"].alias("dish_name"),
        p["ingredientes"].alias("ingredients"),
        p["alergenos"].alias("allergens"),
    )


def split_pairs(decoded: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(menus, dishes, edges) from landed pairs: distinct menu tuples,
    distinct dish tuples, and one edge per message with both ids."""
    menus = (decoded.filter(F.col("menu_id").isNotNull())
             .select("menu_id", "price", "available", "restaurant_id").distinct())
    dishes = (decoded.filter(F.col("dish_id").isNotNull())
              .select("dish_id", F.col("dish_name").alias("name"), "ingredients", "allergens").distinct())
    edges = decoded.filter(F.col("menu_id").isNotNull() & F.col("dish_id").isNotNull()).select("menu_id", "dish_id")
    return menus, dishes, edges


def latest_menu_prices(decoded: DataFrame) -> DataFrame:
    """Per menu id, price, availability and restaurant from its latest message."""
    latest = (decoded.filter(F.col("menu_id").isNotNull()).groupBy("menu_id")
              .agg(F.max_by(F.struct("price", "available", "restaurant_id", "kafka_offset"), "kafka_offset")
                   .alias("m")))
    return latest.select("menu_id", "m.price", "m.available", "m.restaurant_id",
                         F.col("m.kafka_offset").alias("last_offset"))


def price_drift(latest: DataFrame, menus: DataFrame) -> DataFrame:
    """Menus whose latest streamed price or availability differs from the file
    (NULL-safe: NULL vs value differs, NULL vs NULL is equal)."""
    s = latest.select("menu_id", F.col("price").alias("stream_price"), F.col("available").alias("stream_available"))
    f = menus.select("menu_id", F.col("price").alias("file_price"), F.col("available").alias("file_available"))
    return (f.join(s, "menu_id")
            .filter(~F.col("file_price").eqNullSafe(F.col("stream_price"))
                    | ~F.col("file_available").eqNullSafe(F.col("stream_available")))
            .select("menu_id", "file_price", "stream_price", "file_available", "stream_available"))


def _text(c: str) -> F.Column:
    return F.col(c).cast("string")


def encode_menu_dish_messages(matches: DataFrame) -> DataFrame:
    """Each matched edge as ``{"m": ..., "p": ...}`` with every value a string:
    ids in digits, price with two decimals, availability True/False."""
    m = F.struct(
        _text("menu_id").alias("id_menu"),
        F.col("price").cast("decimal(10,2)").cast("string").alias("precio"),
        F.when(F.col("available"), F.lit("True")).when(~F.col("available"), F.lit("False")).alias("disponibilidad"),
        _text("restaurant_id").alias("id_restaurante"))
    p = F.struct(_text("dish_id").alias("platoID"), F.col("name").alias("nombre"),
                 F.col("ingredients").alias("ingredientes"), F.col("allergens").alias("alergenos"))
    return matches.select(F.to_json(F.struct(m.alias("m"), p.alias("p"))).alias("value"))


# DuckDB reference SQL over the raw topic table ``menus_stream``.
DECODED_MENU_DISHES_SQL = r"""
SELECT kafka_offset,
       CASE WHEN regexp_full_match(mi, '[+-]?[0-9]+') THEN TRY_CAST(mi AS BIGINT) END AS menu_id,
       CASE WHEN regexp_full_match(mp, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(mp AS DECIMAL(10,2)) END AS price,
       CASE lower(regexp_replace(ma, '^\s+|\s+$', '', 'g')) WHEN 'true' THEN true WHEN 'false' THEN false END AS available,
       CASE WHEN regexp_full_match(mr, '[+-]?[0-9]+') THEN TRY_CAST(mr AS BIGINT) END AS restaurant_id,
       CASE WHEN regexp_full_match(pi, '[+-]?[0-9]+') THEN TRY_CAST(pi AS BIGINT) END AS dish_id,
       pn AS dish_name, pg AS ingredients, pa AS allergens
FROM (SELECT kafka_offset,
             CASE WHEN ok THEN json_extract_string(doc, '$.m.id_menu') END AS mi,
             CASE WHEN ok THEN json_extract_string(doc, '$.m.precio') END AS mp,
             CASE WHEN ok THEN json_extract_string(doc, '$.m.disponibilidad') END AS ma,
             CASE WHEN ok THEN json_extract_string(doc, '$.m.id_restaurante') END AS mr,
             CASE WHEN ok THEN json_extract_string(doc, '$.p.platoID') END AS pi,
             CASE WHEN ok THEN json_extract_string(doc, '$.p.nombre') END AS pn,
             CASE WHEN ok THEN json_extract_string(doc, '$.p.ingredientes') END AS pg,
             CASE WHEN ok THEN json_extract_string(doc, '$.p.alergenos') END AS pa
      FROM (SELECT *, CASE WHEN ok THEN value END AS doc FROM (
            SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
            FROM menus_stream) s0) s) t
"""

LATEST_MENU_PRICES_SQL = """
SELECT menu_id, m.price, m.available, m.restaurant_id, m.kafka_offset AS last_offset
FROM (SELECT menu_id, arg_max(d, kafka_offset) AS m
      FROM (SELECT menu_id, kafka_offset, d FROM (""" + DECODED_MENU_DISHES_SQL + """) d
            WHERE menu_id IS NOT NULL) x GROUP BY menu_id) y
"""

MENU_PRICE_DRIFT_SQL = """
SELECT f.menu_id, f.price AS file_price, s.price AS stream_price, f.available AS file_available,
       s.available AS stream_available
FROM menus_typed f JOIN (""" + LATEST_MENU_PRICES_SQL + """) s ON f.menu_id = s.menu_id
WHERE f.price IS DISTINCT FROM s.price OR f.available IS DISTINCT FROM s.available
"""
