"""A hand-sized hotel group with worked answers, written as raw tables.

All names, ids and values are made up for the test. Answers were worked out by
hand; sorted results are compared in order."""

import datetime as dt
import json
from decimal import Decimal
import os

import pytest

from posada.plans import analytics, ingest, marts

D = dt.date

RESERVATIONS = [  # id, customer, arrival, departure, type, preference, room, restaurant, dish
    (1, 1, "2024-01-30", "2024-02-02", "Estandar", "Vegano", 101, 10, "Paella"),
    (2, 2, "2024-01-30", "2024-01-31", "Estandar", "Sin gluten", 102, 10, "Risotto"),
    (3, 1, "2024-02-28", "2024-03-01", "Deluxe", "Vegano", 105, 10, "Salad"),
    (4, 3, "2024-02-01", "2024-02-01", "Economica", "Sin lácteos", 201, 20, None),
    (5, 1, "2024-01-31", "2024-02-02", "Economica", "Vegano", 301, 30, None),
]


def block(r):
    lines = [f"*** Reserva {r[0]} ***", f"ID Cliente: {r[1]}", f"Fecha Llegada: {r[2]}", f"Fecha Salida: {r[3]}",
             f"Tipo Habitacion: {r[4]}", f"Preferencias Comida: {r[5]}", f"Id Habitacion: {r[6]}",
             f"ID Restaurante: {r[7]}"] + ([f"Plato: {r[8]}"] if r[8] else [])
    return "\n".join(lines) + "\n\n"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    ts = dt.datetime(2024, 1, 1)
    tables = {
        "reservas_texto": ([("reservas_2024-01.txt", block(r)) for r in RESERVATIONS], "archivo string, texto string"),
        "habitaciones": ([(n, c, Decimal(r), h) for n, c, r, h in [
                            (101, "Estandar", 100, 1), (102, "estandar", 110, 1), (103, "Estandar ", 120, 1),
                            (104, "Estandar", 130, 1), (105, "Deluxe", 500, 1), (201, "Económica", 60, 2),
                            (301, "Economica", 80, 3)]],
                         "numero_habitacion bigint, categoria string, tarifa_por_noche decimal(10,2), id_hotel bigint"),
        "hoteles": ([(1, "Sol", "Street 4", "[1, 2, 2]"), (2, "Mar", "Street 5", "3, 99"), (3, "Luna", "Street 6", "[]")],
                    "id_hotel bigint, nombre_hotel string, direccion_hotel string, empleados string"),
        "empleados": ([(1, "Staff 1", "recepción", D(2020, 1, 1)), (2, "Staff 2", "cocina", D(2021, 6, 15)),
                       (3, "Staff 3", "limpieza", D(2022, 3, 10))],
                      "id_empleado bigint, nombre string, posicion string, fecha_contratacion date"),
        "restaurantes": ([(10, "Patio"), (20, "Terraza"), (30, "Bodega")], "id_restaurante bigint, nombre string"),
        "menus": ([(1, Decimal(10), "True", 10), (2, Decimal(20), "False", 10), (3, Decimal(15), "false", 20)],
                  "id_menu bigint, precio decimal(10,2), disponibilidad string, id_restaurante bigint"),
        "platos": ([(1, "Paella", "rice, prawn", "shellfish"), (2, "Risotto", "cheese, rice", "milk"),
                    (3, "Flan", "egg,milk,", "egg, milk"), (4, "Salad", "lettuce", None)],
                   "platoID bigint, nombre string, ingredientes string, alergenos string"),
        "relaciones": ([(1, 1), (2, 1), (2, 2), (3, 3), (9, 1)], "id_menu bigint, id_plato bigint"),
        "clientes_stream": ([(i, 0, ts, json.dumps({"id_cliente": i, "nombre": f"Guest {i}"})) for i in (1, 2, 3)],
                            "kafka_offset bigint, kafka_partition int, kafka_timestamp timestamp, value string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_preferences_in_order(spark, golden):
    assert rows(analytics.common_meal_preferences(spark, golden)) == [
        ("Vegano", 3), ("Sin gluten", 1), ("Sin lácteos", 1)]
    assert rows(analytics.seasonal_preferences(spark, golden)) == [
        (1, "Vegano", 2), (1, "Sin gluten", 1), (2, "Sin lácteos", 1), (2, "Vegano", 1)]
    assert rows(analytics.preferences_by_restaurant(spark, golden)) == [
        (10, "Vegano", 2), (10, "Sin gluten", 1), (20, "Sin lácteos", 1), (30, "Vegano", 1)]


def test_restaurants(spark, golden):
    assert rows(analytics.priciest_restaurant(spark, golden)) == [(10, 15.0)]
    assert rows(analytics.menu_availability_ranking(spark, golden)) == [(10, 2.0, 1.0), (20, 1.0, 0.0)]


def test_stays(spark, golden):
    assert rows(analytics.avg_stay_length(spark, golden)) == [(1.6,)]
    assert rows(analytics.peak_arrival_dates(spark, golden)) == [
        (D(2024, 1, 30), 2), (D(2024, 1, 31), 1), (D(2024, 2, 1), 1), (D(2024, 2, 28), 1)]
    assert rows(analytics.nightly_occupancy(spark, golden)) == [
        (D(2024, 1, 30), 2), (D(2024, 1, 31), 2), (D(2024, 2, 1), 2), (D(2024, 2, 28), 1), (D(2024, 2, 29), 1)]


def test_staff(spark, golden):
    assert sorted(rows(marts.mart_staff_occupancy(spark, golden))) == [
        (1, 2, "Deluxe", 1), (1, 2, "Estandar", 2), (2, 1, "Economica", 1)]
    assert sorted(rows(analytics.avg_employees_by_hotel(spark, golden))) == [(1, 2.0), (2, 1.0)]
    assert rows(analytics.mean_staff_across_hotels(spark, golden)) == [(1.0,)]


def test_occupancy_and_revenue(spark, golden):
    assert sorted(rows(analytics.occupancy_index(spark, golden))) == [
        (1, "Deluxe", 100.0), (1, "Estandar", 50.0), (2, "Economica", 100.0), (3, "Economica", 100.0)]
    assert sorted(rows(analytics.estimated_revenue(spark, golden))) == [(1, 730.0), (2, 60.0), (3, 80.0)]
    assert sorted((h, float(v)) for h, v in rows(analytics.booked_revenue(spark, golden))) == [
        (1, 1410.0), (2, 0.0), (3, 160.0)]
    assert sorted(rows(analytics.hotel_price_comparison(spark, golden))) == [(1, 192.0), (2, 60.0), (3, 80.0)]
    assert [(h, r, float(x), lo, hi) for h, r, x, lo, hi in rows(analytics.room_rate_outliers(spark, golden))] == [
        (1, 105, 500.0, 80.0, 160.0)]


def test_menus_and_dishes(spark, golden):
    assert rows(ingest.match_menu_dishes(spark, golden).select("menu_id", "dish_id").orderBy("menu_id", "dish_id")) \
        == [(1, 1), (2, 1), (2, 2), (3, 3)]
    assert rows(analytics.dish_popularity(spark, golden)) == [("Paella", 2), ("Flan", 1), ("Risotto", 1)]
    assert rows(analytics.common_ingredients(spark, golden)) == [
        ("rice", 2), ("cheese", 1), ("egg", 1), ("lettuce", 1), ("milk", 1), ("prawn", 1)]
    assert rows(analytics.common_allergens(spark, golden)) == [("milk", 2), ("egg", 1), ("shellfish", 1)]
    assert sorted(rows(analytics.dish_popularity_extremes(spark, golden))) == [
        ("Paella", 2, True, False), ("Salad", 0, False, True)]


def test_availability(spark, golden):
    assert sorted(rows(analytics.availability_discrepancies(spark, golden))) == [
        (1, 10, "ok"), (2, 10, "dish_unavailable"), (3, 10, "dish_not_offered"), (4, 20, "no_available_menu"),
        (5, 30, "no_menu")]


def test_negative_stays_count_in_the_mean_only(spark, tmp_path):
    """A departure before arrival is a negative stay: kept by the mean,
    ignored by nightly occupancy and booked revenue."""
    folder = str(tmp_path)
    rows = [(1, 1, "2024-03-10", "2024-03-12", "Deluxe", "Vegano", 101, 10, None),
            (2, 2, "2024-03-10", "2024-03-07", "Deluxe", "Vegano", 101, 10, None)]
    spark.createDataFrame([("reservas_2024-03.txt", block(r)) for r in rows], "archivo string, texto string") \
        .write.parquet(os.path.join(folder, "reservas_texto.parquet"))
    spark.createDataFrame([(101, "Deluxe", Decimal(100), 1)],
                          "numero_habitacion bigint, categoria string, tarifa_por_noche decimal(10,2), id_hotel bigint") \
        .write.parquet(os.path.join(folder, "habitaciones.parquet"))
    assert rows_of(analytics.avg_stay_length(spark, folder)) == [(-0.5,)]
    assert rows_of(analytics.nightly_occupancy(spark, folder)) == [(D(2024, 3, 10), 1), (D(2024, 3, 11), 1)]
    assert [(h, float(v)) for h, v in rows_of(analytics.booked_revenue(spark, folder))] == [(1, 200.0)]


def rows_of(df):
    return [tuple(r) for r in df.collect()]
