"""Parsing reservation text blocks. The blocks below are made up for the test."""

import datetime as dt
import unicodedata

from posada.operators.reservations import (
    encode_reservation_messages,
    parse_reservation_blocks,
    reservation_block_rejects,
)


def block(n="1", lines=None, eol="\n", tail="\n"):
    fields = lines if lines is not None else [
        "ID Cliente: 7", "Fecha Llegada: 2024-01-30", "Fecha Salida: 2024-02-02",
        "Tipo Habitacion: Estandar", "Preferencias Comida: Vegano", "Id Habitacion: 101",
        "ID Restaurante: 10"]
    return eol.join([f"*** Reserva {n} ***"] + fields) + eol + tail


def frame(spark, texts):
    return spark.createDataFrame([("f.txt", t) for t in texts], "archivo string, texto string")


def test_plain_block_parses_all_fields(spark):
    row = parse_reservation_blocks(frame(spark, [block()])).collect()[0]
    assert row.reservation_id == 1 and row.customer_id == 7
    assert row.arrival_date == dt.date(2024, 1, 30) and row.departure_date == dt.date(2024, 2, 2)
    assert (row.room_type, row.meal_preference, row.room_id, row.restaurant_id) == ("Estandar", "Vegano", 101, 10)
    assert row.dish_name is None and row.source_file == "f.txt"


def test_crlf_blank_lines_padding_and_dish(spark):
    lines = ["ID Cliente:   7  ", "", "Fecha Llegada: 2024-01-30", "Fecha Salida: 2024-02-02 ",
             "Tipo Habitacion:  económica ", "Preferencias Comida:  sin   LÁCTEOS ", "Id Habitacion: 101",
             "ID Restaurante: 10", "Plato:  Arroz con leche "]
    row = parse_reservation_blocks(frame(spark, [block(lines=lines, eol="\r\n", tail="\r\n\r\n")])).collect()[0]
    assert row.customer_id == 7 and row.room_type == "Economica"
    assert row.meal_preference == "Sin lácteos" and row.dish_name == "Arroz con leche"


def test_decomposed_accents_normalise(spark):
    nfd = unicodedata.normalize("NFD", "Sin lácteos")
    lines = ["ID Cliente: 7", "Fecha Llegada: 2024-01-30", "Fecha Salida: 2024-02-02",
             "Tipo Habitacion: " + unicodedata.normalize("NFD", "Económica"), "Preferencias Comida: " + nfd,
             "Id Habitacion: 101", "ID Restaurante: 10"]
    row = parse_reservation_blocks(frame(spark, [block(lines=lines)])).collect()[0]
    assert row.room_type == "Economica" and row.meal_preference == "Sin lácteos"


def test_bad_values_become_null_but_row_stays(spark):
    lines = ["ID Cliente: x7", "Fecha Llegada: 2024-02-30", "Fecha Salida: 30/01/2024",
             "Tipo Habitacion: Suite", "Preferencias Comida: Kosher", "Id Habitacion: 101",
             "ID Restaurante: 10"]
    row = parse_reservation_blocks(frame(spark, [block(lines=lines)])).collect()[0]
    assert row.customer_id is None and row.arrival_date is None and row.departure_date is None
    assert row.room_type == "Suite" and row.meal_preference == "Kosher"


def test_layout_violations_are_rejected(spark):
    good = ["ID Cliente: 7", "Fecha Llegada: 2024-01-30", "Fecha Salida: 2024-02-02",
            "Tipo Habitacion: Estandar", "Preferencias Comida: Vegano", "Id Habitacion: 101", "ID Restaurante: 10"]
    missing = good[:3] + good[4:]
    swapped = [good[1], good[0]] + good[2:]
    repeated = good[:2] + [good[1]] + good[2:]
    extra = good + ["Plato: A", "Nota: B"]
    texts = [block(lines=missing), block(lines=swapped), block(lines=repeated), block(lines=extra),
             block(n="X1"), block()]
    df = frame(spark, texts)
    assert parse_reservation_blocks(df).count() == 1
    rejects = reservation_block_rejects(df).collect()
    assert len(rejects) == 5 and rejects[0].block in texts


def test_repeated_blocks_stay_repeated(spark):
    assert parse_reservation_blocks(frame(spark, [block(), block()])).count() == 2


def test_parsed_plus_rejected_covers_every_block(spark, odd_dir):
    from posada.sources.raw import read_raw
    raw = read_raw(spark, odd_dir, "reservas_texto")
    assert parse_reservation_blocks(raw).count() + reservation_block_rejects(raw).count() == raw.count()


def test_json_messages_decode_to_the_fields(spark):
    import json
    value = encode_reservation_messages(parse_reservation_blocks(frame(spark, [block()]))).collect()[0].value
    doc = json.loads(value)
    assert doc["ID_Reserva"] == 1 and doc["Fecha_Llegada"] == "2024-01-30" and "Nombre_Plato" not in doc
