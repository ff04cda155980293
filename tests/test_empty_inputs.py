"""Operators with driver-side steps (rounds, sampled bounds, boundary tables)
on empty input."""

from posada.operators.graph import menu_dish_components, dish_cooccurrence
from posada.operators.reservations import parse_reservation_blocks, reservation_block_rejects
from posada.operators.serial import assign_serial_keys
from posada.plans.operations import room_gaps
from posada.plans.quality import overlapping_bookings


def test_empty_inputs(spark):
    edges = spark.createDataFrame([], "menu_id long, dish_id long")
    assert menu_dish_components(edges).count() == 0
    keys = spark.createDataFrame([], "k long")
    assert assign_serial_keys(keys, "k").count() == 0
    stays = spark.createDataFrame([], "reservation_id long, room_id long, arrival_date date, departure_date date")
    assert room_gaps(stays).count() == 0
    assert overlapping_bookings(stays).count() == 0
    blocks = spark.createDataFrame([], "archivo string, texto string")
    assert parse_reservation_blocks(blocks).count() == 0 and reservation_block_rejects(blocks).count() == 0
    matches = spark.createDataFrame([], "menu_id long, name string")
    assert dish_cooccurrence(matches).count() == 0
