"""Every version of each customer's profile, with the messages between which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posada.functions.text import canonical_meal_preference
from posada.sources.partitions import bucket_of, open_table, replace_partitions, touched
from posada.streaming.topics import run_available

PROFILE = ("name", "address", "dietary_preference")
# last_offset is the latest message of an open version, from which on messages are new.
HISTORY_SCHEMA = ("customer_id bigint, version bigint, name string, address string, dietary_preference string, "
                  "valid_from_offset bigint, valid_to_offset bigint, published_at timestamp, last_offset bigint, bucket int")


def extend_history(history: DataFrame, messages: DataFrame) -> DataFrame:
    """``history`` with the versions that new messages bring.

    ``messages`` are decoded customer messages. Those up to a customer's last known
    offset are old and change nothing. A message with the profile of the one before
    (NULLs equal) prolongs its version; any other closes it and opens the next."""
    open_versions = history.filter("valid_to_offset IS NULL").withColumn("offset", F.col("valid_from_offset"))
    known = open_versions.select("customer_id", F.col("last_offset").alias("known_offset"))
    new = (messages.filter("customer_id IS NOT NULL").join(known, "customer_id", "left")
           .filter("known_offset IS NULL OR kafka_offset > known_offset")
           .select("customer_id", "name", "address", canonical_meal_preference(F.col("dietary_preference")).alias("dietary_preference"),
                   F.col("kafka_offset").alias("offset"), F.col("kafka_timestamp").alias("published_at"),
                   F.col("kafka_offset").alias("last_offset"), bucket_of("customer_id")))
    in_order = Window.partitionBy("customer_id").orderBy("offset")
    whole = Window.partitionBy("customer_id")
    profile = F.struct(*PROFILE)
    changed = F.row_number().over(in_order).eqNullSafe(1) | (profile != F.lag(profile).over(in_order))
    both = open_versions.drop("valid_from_offset", "valid_to_offset").unionByName(new, allowMissingColumns=True)
    first = F.coalesce(F.max("version").over(whole), F.lit(1))
    versions = (both.withColumns({"changed": changed, "first": first, "last_offset": F.max("last_offset").over(whole)}).filter("changed")
                .withColumns({"version": F.col("first") + F.row_number().over(in_order) - 1, "valid_to_offset": F.lead("offset").over(in_order)})
                .withColumnRenamed("offset", "valid_from_offset"))
    return history.filter("valid_to_offset IS NOT NULL").unionByName(versions.select(*history.columns))


def update_history(messages: DataFrame, table: str) -> None:
    """Bring the stored history up to date. Only the buckets of customers with messages
    are read and rewritten; messages that it has seen change nothing."""
    messages = messages.filter("customer_id IS NOT NULL")
    stored = open_table(messages.sparkSession, table, HISTORY_SCHEMA, "bucket")
    replace_partitions(extend_history(touched(stored, messages.select(bucket_of("customer_id")), "bucket"), messages), table, "bucket")


def stream_history(messages: DataFrame, table: str, checkpoint: str):
    """Follow a stream of decoded customer messages, batch by batch."""
    def update(batch: DataFrame, batch_id: int) -> None:
        update_history(batch, table)

    return run_available(messages.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))


def read_history(spark: SparkSession, table: str) -> DataFrame:
    return open_table(spark, table, HISTORY_SCHEMA, "bucket").drop("last_offset", "bucket")


# DuckDB reference SQL, given the decoded messages with normalised preferences.
PROFILE_HISTORY_SQL = """
WITH changes AS (SELECT * FROM (SELECT *, row_number() OVER w AS place, lag(name) OVER w AS n, lag(address) OVER w AS a,
    lag(dietary_preference) OVER w AS d FROM messages WINDOW w AS (PARTITION BY customer_id ORDER BY kafka_offset)) m
  WHERE place = 1 OR name IS DISTINCT FROM n OR address IS DISTINCT FROM a OR dietary_preference IS DISTINCT FROM d)
SELECT customer_id, row_number() OVER v AS version, name, address, dietary_preference, kafka_offset AS valid_from_offset,
       lead(kafka_offset) OVER v AS valid_to_offset, kafka_timestamp AS published_at
FROM changes WINDOW v AS (PARTITION BY customer_id ORDER BY kafka_offset)
"""
