"""Stored tables that are updated by partition: untouched files stay, an update that
broke off is finished, and history, catalogue and monthly mart don't depend on how
messages and files arrive. All rows are made up for the tests."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from posada.operators.reservations import RESERVATION_COLUMNS
from posada.plans.patterns import MART_SCHEMA, add_delivery, month_summary
from posada.sources import partitions
from posada.sources.partitions import _mark, open_table, replace_partitions
from posada.streaming import catalogue
from posada.streaming.history import read_history, update_history

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "part int, v string"


def files_of(table):
    return {os.path.join(folder, name) for folder, _, names in os.walk(table) for name in names if name.endswith(".parquet")}


def rows_of(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_update_rewrites_only_its_partitions_and_is_finished_after_a_crash(spark, workdir):
    table = os.path.join(workdir, "t")
    assert open_table(spark, table, SCHEMA, "part").count() == 0
    replace_partitions(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), table, "part")
    before = files_of(table)
    current = open_table(spark, table, SCHEMA, "part")
    replace_partitions(current.filter("part = 2").withColumn("v", F.concat("v", F.lit("!"))), table, "part")
    assert rows_of(open_table(spark, table, SCHEMA, "part").select("part", "v")) == [(1, "a"), (2, "b!")]
    assert len(files_of(table)) == 2 and len(files_of(table) & before) == 1
    # As a job leaves it that dies after the update was written and before it was made.
    spark.createDataFrame([(1, "new")], SCHEMA).write.mode("overwrite").parquet(f"{table}_next")
    _mark(spark, table, True)
    assert rows_of(open_table(spark, table, SCHEMA, "part").select("part", "v")) == [(1, "new"), (2, "b!")]


def test_large_partition_is_written_by_several_tasks(spark, workdir, monkeypatch):
    monkeypatch.setattr(partitions, "TASK_ROWS", 100)
    table, rows = os.path.join(workdir, "large"), [(1 + (n % 50 == 0), str(n)) for n in range(1000)]
    replace_partitions(spark.createDataFrame(rows, SCHEMA).coalesce(1), table, "part")
    assert len(files_of(f"{table}/part=1")) > 5 and len(files_of(f"{table}/part=2")) <= 2
    assert rows_of(open_table(spark, table, SCHEMA, "part").select("part", "v")) == sorted(rows, key=str)


def test_history_does_not_depend_on_batches(spark, workdir):
    rng = random.Random(3)
    messages = [(o, rng.choice([1, 2, 3, None]), rng.choice(["Ana", None]), "Calle 1", rng.choice(["vegano", " Vegano", "Ninguna"]), T0)
                for o in range(40)]
    schema = "kafka_offset long, customer_id long, name string, address string, dietary_preference string, kafka_timestamp timestamp"
    expected, last = [], {}
    for offset, customer, name, address, diet, _ in messages:
        profile = (name, address, diet.strip().capitalize())
        if customer is None or (customer in last and last[customer][1][2:5] == profile):
            continue
        version = last[customer][1][1] + 1 if customer in last else 1
        if customer in last:
            last[customer][0][6] = offset
        row = [customer, version, *profile, offset, None, T0]
        expected.append(row)
        last[customer] = (row, tuple(row))
    for cuts in ([0, 40], [0, 7, 8, 30, 40]):
        table = os.path.join(workdir, f"history{len(cuts)}")
        for a, b in [*zip(cuts, cuts[1:]), (25, 40)]:
            update_history(spark.createDataFrame(messages[a:b], schema), table)
        assert rows_of(read_history(spark, table)) == sorted(map(tuple, expected), key=str)


def test_catalogue_keeps_known_values(spark, workdir):
    menus = os.path.join(workdir, "menus")
    types = catalogue.MENU_TYPES
    file = spark.createDataFrame([(1, 5, True, 9), (2, 5, True, 9), (2, 6, True, 9), (3, None, None, None)],
                                 "menu_id long, price int, available boolean, restaurant_id long")
    catalogue.create_table(file.withColumn("price", F.col("price").cast("decimal(10,2)")), menus, types)
    messages = spark.createDataFrame([(10, 1, None, False, None), (11, 1, 7, None, None), (12, 4, 1, None, 2), (13, None, 3, True, 1)],
                                     "kafka_offset long, menu_id long, price int, available boolean, restaurant_id long")
    messages = messages.withColumn("price", F.col("price").cast("decimal(10,2)"))
    for part in (messages.filter("kafka_offset > 10"), messages.filter("kafka_offset = 10"), messages):
        catalogue.update_table(part, menus, types)
    found = {r.menu_id: (r.price and int(r.price), r.available, r.restaurant_id, r.last_offset)
             for r in catalogue.read_table(spark, menus, types).collect()}
    assert found == {1: (7, False, 9, 11), 2: (None, True, 9, None), 3: (None, None, None, None), 4: (1, None, 2, 12)}


def test_deliveries_rewrite_only_the_months_they_touch(spark, workdir):
    mart = os.path.join(workdir, "mart")
    schema = ", ".join(f"{c} {'date' if 'date' in c else 'string' if c[-2:] != 'id' else 'long'}" for c in RESERVATION_COLUMNS)

    def deliver(name, days):
        rows = [(n, 1, day, day and day + dt.timedelta(2), "Deluxe", "Vegano", 1, 1, None, name) for n, day in enumerate(days)]
        add_delivery(spark.createDataFrame(rows, schema), name, mart)

    january, february = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    deliver("a", [january, january, february, None])
    before = files_of(f"{mart}/month=2024-01-01")
    for _ in range(2):
        deliver("b", [february])
    assert files_of(f"{mart}/month=2024-01-01") == before
    assert rows_of(month_summary(open_table(spark, mart, MART_SCHEMA, "month"))) == [
        (dt.date(2024, 1, 1), 2, 4, 2, 1), (dt.date(2024, 2, 1), 2, 4, 2, 2)]
