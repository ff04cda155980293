"""Publishing laws: decoding what was published gives back the rows."""

import os

from pyspark.sql import functions as F

from posada.plans import ingest, landed
from posada.sources.raw import TOPIC_SCHEMA


def _as_topic(spark, folder):
    lines = spark.read.text(folder)
    return lines.select(F.monotonically_increasing_id().alias("kafka_offset"), F.lit(0).alias("kafka_partition"),
                        F.current_timestamp().alias("kafka_timestamp"), "value").selectExpr(
        *[f"CAST({c.split()[0]} AS {c.split()[1]}) AS {c.split()[0]}" for c in TOPIC_SCHEMA.split(", ")])


def test_sent_messages_are_those_encoded(spark, small_dir, workdir):
    for send, encode in ((landed.send_customers, ingest.publish_customer_messages),
                         (landed.send_menu_dishes, ingest.publish_menu_dish_messages)):
        sent = send(spark, small_dir, os.path.join(workdir, send.__name__))
        assert sorted(r.value for r in sent.collect()) == sorted(r.value for r in encode(spark, small_dir).collect())
