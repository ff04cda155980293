"""Typed entity tables built from the raw files, and the links between them.

Raw names are renamed once here; everything downstream uses the English names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.lists import digit_runs
from posada.functions.text import canonical_room_type, collapse_spaces, parse_flag

ROOM_COLUMNS = ("room_id", "hotel_id", "room_type", "nightly_rate")
MENU_COLUMNS = ("menu_id", "price", "available", "restaurant_id")
DISH_COLUMNS = ("dish_id", "name", "ingredients", "allergens")
EMPLOYEE_COLUMNS = ("employee_id", "name", "job_title", "hire_date")


def typed_rooms(habitaciones: DataFrame) -> DataFrame:
    """Rooms with canonical categories. Rows repeated verbatim count once."""
    return habitaciones.distinct().select(
        F.col("numero_habitacion").alias("room_id"),
        F.col("id_hotel").alias("hotel_id"),
        canonical_room_type(F.col("categoria")).alias("room_type"),
        F.col("tarifa_por_noche").cast("decimal(10,2)").alias("nightly_rate"),
    )


def typed_menus(menus: DataFrame) -> DataFrame:
    """Menu vertices with a boolean availability flag (NULL when the text is
    neither true nor false). Rows repeated verbatim count once."""
    return menus.distinct().select(
        F.col("id_menu").alias("menu_id"),
        F.col("precio").cast("decimal(10,2)").alias("price"),
        parse_flag(F.col("disponibilidad")).alias("available"),
        F.col("id_restaurante").alias("restaurant_id"),
    )


def typed_dishes(platos: DataFrame) -> DataFrame:
    """Dish vertices. Names lose surrounding spaces and repeated inner spaces
    but keep their case; ingredient and allergen lists stay as text."""
    return platos.select(
        F.col("platoID").alias("dish_id"),
        collapse_spaces(F.col("nombre")).alias("name"),
        F.col("ingredientes").alias("ingredients"),
        F.col("alergenos").alias("allergens"),
    )


def typed_employees(empleados: DataFrame) -> DataFrame:
    """Employees with English column names, values unchanged."""
    return empleados.select(
        F.col("id_empleado").alias("employee_id"),
        F.col("nombre").alias("name"),
        F.col("posicion").alias("job_title"),
        F.col("fecha_contratacion").alias("hire_date"),
    )


def typed_hotels(hoteles: DataFrame) -> DataFrame:
    return hoteles.select(
        F.col("id_hotel").alias("hotel_id"),
        F.col("nombre_hotel").alias("name"),
        F.col("direccion_hotel").alias("address"),
        F.col("empleados").alias("employee_list"),
    )


def typed_restaurants(restaurantes: DataFrame) -> DataFrame:
    return restaurantes.select(F.col("id_restaurante").alias("restaurant_id"), F.col("nombre").alias("name"))


def link_employees_to_hotels(hotels: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct (hotel_id, employee_id) pairs from each hotel's employee list
    text. Every run of digits is an id; ids of no known employee are dropped.

    ``hotels`` has ``hotel_id`` and ``employee_list``; ``employees`` has
    ``employee_id``. The list is exploded per hotel row (no shuffle), then a
    semi join keeps known ids and one aggregation removes repeats."""
    listed = hotels.select(
        "hotel_id",
        F.explode(F.array_distinct(digit_runs(F.col("employee_list")))).alias("_id"),
    ).select("hotel_id", F.col("_id").try_cast("bigint").alias("employee_id"))
    known = employees.select("employee_id")
    return (listed.join(known, "employee_id", "left_semi")
            .select("hotel_id", "employee_id")
            .distinct())


def link_reservations_to_hotels(reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each reservation with the hotel of its booked room; unknown rooms give a
    NULL hotel. The reservation keeps its own booked room type."""
    return (reservations.select("reservation_id", "room_id", "room_type")
            .join(rooms.select("room_id", "hotel_id"), "room_id", "left")
            .select("reservation_id", "room_id", "room_type", "hotel_id"))


# DuckDB reference SQL for the typed tables, over the raw tables.
TYPED_ROOMS_SQL = r"""
SELECT numero_habitacion AS room_id, id_hotel AS hotel_id,
       CASE lower(strip_accents(regexp_replace(categoria, '\s+', '', 'g')))
            WHEN 'estandar' THEN 'Estandar' WHEN 'deluxe' THEN 'Deluxe'
            WHEN 'economica' THEN 'Economica'
            ELSE regexp_replace(categoria, '^\s+|\s+$', '', 'g') END AS room_type,
       CAST(tarifa_por_noche AS DECIMAL(10,2)) AS nightly_rate
FROM (SELECT DISTINCT * FROM habitaciones) h
"""

TYPED_MENUS_SQL = r"""
SELECT id_menu AS menu_id, CAST(precio AS DECIMAL(10,2)) AS price,
       CASE lower(regexp_replace(disponibilidad, '^\s+|\s+$', '', 'g'))
            WHEN 'true' THEN true WHEN 'false' THEN false END AS available,
       id_restaurante AS restaurant_id
FROM (SELECT DISTINCT * FROM menus) m
"""

TYPED_DISHES_SQL = r"""
SELECT "platoID" AS dish_id,
       regexp_replace(regexp_replace(nombre, '^ +| +$', '', 'g'), ' {2,}', ' ', 'g') AS name,
       ingredientes AS ingredients, alergenos AS allergens
FROM platos
"""

STAFF_LINKS_SQL = r"""
SELECT DISTINCT hotel_id, employee_id FROM (
  SELECT id_hotel AS hotel_id, TRY_CAST(unnest(regexp_extract_all(empleados, '[0-9]+')) AS BIGINT) AS employee_id
  FROM hoteles) x
WHERE employee_id IN (SELECT id_empleado FROM empleados)
"""

LOCATED_RESERVATIONS_SQL = r"""
SELECT r.reservation_id, r.room_id, r.room_type, o.hotel_id
FROM reservations r LEFT JOIN rooms o ON r.room_id = o.room_id
"""
