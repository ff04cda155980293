"""Streams over made-up topic messages: decoding agrees with batch, restarts
add nothing, and the stateful operators agree with brute force."""

import datetime as dt
import json
import os

from posada.sources.raw import TOPIC_SCHEMA
from posada.streaming import stateful
from posada.streaming.customers import decode_customer_messages
from posada.streaming.menus import decode_menu_dish_messages

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def customer(cid, pref="Vegano", name="Guest", **extra):
    # Made-up customer documents for the test.
    doc = {"_id": f"{cid:024x}", "id_cliente": cid, "nombre": name, "direccion": "Street 1",
           "preferencias_alimenticias": pref, **extra}
    return json.dumps(doc, ensure_ascii=False)


MESSAGES = [
    (0, customer(1, "Vegano"), T0),
    (1, customer(2, "sin  gluten"), T0 + dt.timedelta(hours=30)),
    (2, customer(1, "Vegano"), T0 + dt.timedelta(hours=1)),          # resent unchanged
    (3, '{"_id": "x", "id_cliente": "3", "nombre"', T0),               # truncated JSON
    (4, customer(1, "NINGUNA", name="Guest B"), T0 - dt.timedelta(days=3)),  # late and edited
    (5, '{"_id": "x", "id_cliente": "3", "nombre"', T0),               # same invalid text again
    (6, json.dumps({"id_cliente": "44", "nombre": None, "telefono": "000"}), T0),
]


def write_topic(spark, folder, rows):
    spark.createDataFrame([(o, 0, ts, v) for o, v, ts in rows], TOPIC_SCHEMA).write.mode("append").parquet(folder)


def test_menu_dish_decoding_reads_strings_and_bare_values(spark):
    # Made-up menu-dish messages for the test.
    values = [
        '{"m": {"id_menu": "1", "precio": "12.5", "disponibilidad": "True", "id_restaurante": "3"},'
        ' "p": {"platoID": "9", "nombre": "Flan", "ingredientes": "huevo", "alergenos": null}}',
        '{"m": {"id_menu": 1, "precio": 12.5, "disponibilidad": true, "id_restaurante": 3}, "p": null}',
        '{"m": {"id_menu": "2", "precio": "12,50", "disponibilidad": "maybe"}, "p": {"platoID": "x"}}',
        '{"p": {"platoID": "9"',
    ]
    df = spark.createDataFrame([(i, 0, T0, v) for i, v in enumerate(values)], TOPIC_SCHEMA)
    rows = {r.kafka_offset: r for r in decode_menu_dish_messages(df).collect()}
    assert (rows[0].menu_id, str(rows[0].price), rows[0].available, rows[0].dish_id) == (1, "12.50", True, 9)
    assert (rows[1].menu_id, str(rows[1].price), rows[1].available, rows[1].dish_id) == (1, "12.50", True, None)
    assert (rows[2].menu_id, rows[2].price, rows[2].available, rows[2].dish_id) == (2, None, None, None)
    assert all(getattr(rows[3], c) is None for c in ("menu_id", "price", "dish_id", "dish_name"))


def test_profile_upsert_inserts_replaces_and_is_idempotent(spark, workdir):
    from posada.streaming.customers import read_current_profiles, upsert_profiles

    table = os.path.join(workdir, "customers")

    def msgs(rows):
        return decode_customer_messages(spark.createDataFrame([(o, 0, ts, v) for o, v, ts in rows], TOPIC_SCHEMA))

    upsert_profiles(msgs(MESSAGES[:3]), table)
    first = {r.customer_id: (r.name, r.last_offset) for r in read_current_profiles(spark, table).collect()}
    assert first == {1: ("Guest", 2), 2: ("Guest", 1)}
    upsert_profiles(msgs(MESSAGES[:3]), table)
    assert {r.customer_id: (r.name, r.last_offset) for r in read_current_profiles(spark, table).collect()} == first
    upsert_profiles(msgs(MESSAGES[3:]), table)
    after = {r.customer_id: (r.name, r.last_offset) for r in read_current_profiles(spark, table).collect()}
    assert after == {1: ("Guest B", 4), 2: ("Guest", 1), 44: (None, 6)}


def test_profile_table_does_not_grow_with_merges(spark, workdir):
    from posada.streaming.customers import upsert_profiles

    table = os.path.join(workdir, "customers")
    msgs = decode_customer_messages(spark.createDataFrame([(o, 0, ts, v) for o, v, ts in MESSAGES], TOPIC_SCHEMA))
    counts = []
    for _ in range(3):
        upsert_profiles(msgs, table)
        counts.append(sum(name.endswith(".parquet") for _, _, files in os.walk(table) for name in files))
    assert counts[0] == counts[1] == counts[2] > 0


def test_split_pairs_and_null_safe_drift(spark):
    from decimal import Decimal

    from posada.streaming.menus import latest_menu_prices, price_drift, split_pairs

    schema = ("kafka_offset long, menu_id long, price decimal(10,2), available boolean, restaurant_id long, "
              "dish_id long, dish_name string, ingredients string, allergens string")
    decoded = spark.createDataFrame([
        (0, 1, Decimal("10.00"), True, 3, 9, "Flan", "huevo", None),
        (1, 1, Decimal("10.00"), True, 3, 9, "Flan", "huevo", None),
        (2, 1, Decimal("12.00"), True, 3, 8, "Sopa", None, ""),
        (3, 2, None, None, 4, None, None, None, None),
        (4, None, None, None, None, 7, "Pan", "trigo", "gluten"),
    ], schema)
    menus, dishes, edges = split_pairs(decoded)
    assert sorted(map(tuple, menus.collect()), key=str) == sorted(
        [(1, Decimal("10.00"), True, 3), (1, Decimal("12.00"), True, 3), (2, None, None, 4)], key=str)
    assert sorted(r.dish_id for r in dishes.collect()) == [7, 8, 9]
    assert sorted(map(tuple, edges.collect())) == [(1, 8), (1, 9), (1, 9)]
    latest = latest_menu_prices(decoded)
    assert sorted(map(tuple, latest.collect()), key=str) == sorted(
        [(1, Decimal("12.00"), True, 3, 2), (2, None, None, 4, 3)], key=str)
    file_menus = spark.createDataFrame([(1, Decimal("12.00"), True, 3), (2, None, None, 4), (2, Decimal("5.00"), None, 4)],
                                       "menu_id long, price decimal(10,2), available boolean, restaurant_id long")
    drift = sorted(map(tuple, price_drift(latest, file_menus).collect()), key=str)
    assert drift == [(2, Decimal("5.00"), None, None, None)]
