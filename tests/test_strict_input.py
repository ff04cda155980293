"""Malformed input, made up here, is kept apart from valid input."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from posada.functions.text import parse_decimal, parse_json_object
from posada.operators.lines import count_by_field
from posada.streaming.customers import decode_customer_messages, read_current_profiles, upsert_profiles


def test_only_single_json_objects_decode(spark):
    texts = ['{"a": "7"}', ' {"a": 7} ', '{"a": 7} rest', '{"a": 7} {"a": 8}', '{"a": 7}, {"a": 8}', "{'a': 7}", "[7]",
             '{"a": 7', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.a for r in rows.select("i", parse_json_object(F.col("t"), "a string")["a"].alias("a")).collect()}
    assert [got[i] for i in range(len(texts))] == ["7", "7"] + [None] * 8


def test_large_bare_prices(spark):
    rows = spark.createDataFrame([("1.23456789E7",), ("12.5",), ("12,5",), ("1e",)], "t string")
    got = [r[0] for r in rows.select(parse_decimal(F.col("t"))).collect()]
    assert got == [Decimal("12345678.90"), Decimal("12.50"), None, None]


def test_trailing_commas_before_a_carriage_return(spark):
    rows = spark.createDataFrame([("a,b,\r",), ("a,b,,",)], "linea string")
    assert [tuple(r) for r in count_by_field(rows).collect()] == [("\r", 1)]


def test_merge_after_one_without_customers(spark, workdir):
    def merge(offset, value):
        messages = spark.createDataFrame([(offset, value)], "kafka_offset long, value string").withColumn(
            "kafka_timestamp", F.timestamp_seconds(F.lit(0)))
        upsert_profiles(decode_customer_messages(messages), os.path.join(workdir, "profiles"))

    merge(1, "no json")
    merge(2, '{"_id": "x", "id_cliente": 5, "nombre": "Ana"}')
    assert [r.customer_id for r in read_current_profiles(spark, os.path.join(workdir, "profiles")).collect()] == [5]
