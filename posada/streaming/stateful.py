"""Stateful stream operators: first-occurrence de-duplication, latest value
per key, running counts, and event-time daily counts.

What a stream must remember is an ordinary stored table, which each micro-batch
joins and updates with built-in functions. A retried batch finds its own earlier
try and does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.sources.partitions import bucket_of, open_table, read_or_empty, replace_partitions, touched
from posada.streaming.topics import run_available

# -- first occurrence of each message value ----------------------------------

UNIQUE_SCHEMA = "kafka_offset bigint, kafka_timestamp timestamp, value string, value_digest string, batch_id bigint"


def dedupe_to_parquet(messages: DataFrame, output: str, checkpoint: str):
    """Append each distinct message value once, as its first (smallest-offset) message.

    A batch is reduced to its first messages, and those whose SHA-256 digest an
    earlier batch wrote are dropped. The output is its own index: only its column of
    digests is read, and there is no limit on how far back a repeat is caught. Across
    batches the topic's delivery order is relied on (later ones carry later offsets)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        first = F.min_by(F.struct("kafka_offset", "kafka_timestamp", "value"), "kafka_offset").alias("m")
        firsts = batch.groupBy(F.sha2("value", 256).alias("value_digest")).agg(first).select("m.*", "value_digest")
        seen = read_or_empty(batch.sparkSession, output, UNIQUE_SCHEMA).filter(F.col("batch_id") < batch_id).select("value_digest")
        firsts.join(seen, "value_digest", "left_anti").write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    return run_available(messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def read_unique(spark, output: str) -> DataFrame:
    return spark.read.schema(UNIQUE_SCHEMA).parquet(output).drop("value_digest", "batch_id")


# -- latest row per key -------------------------------------------------------

def latest_rows(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` per key."""
    cols = [c for c in rows.columns if c != key]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def merge_latest(changes: DataFrame, key: str, order: str, table: str) -> None:
    """Merge rows into a stored table of the latest row per key, rewriting only the
    buckets of their keys. Merging rows again changes nothing."""
    changes = latest_rows(changes, key, order).withColumn("bucket", bucket_of(key))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes.schema)
    stored = touched(open_table(changes.sparkSession, table, schema, "bucket"), changes, "bucket")
    replace_partitions(latest_rows(stored.unionByName(changes), key, order), table, "bucket")


def upsert_latest(stream: DataFrame, key: str, order: str, table: str, checkpoint: str):
    """Keep ``table`` holding the latest row per key by ``order``. It holds no older
    rows, however long the stream runs."""
    return run_available(stream.writeStream.foreachBatch(lambda batch, _: merge_latest(batch, key, order, table))
                         .option("checkpointLocation", checkpoint))


def read_latest(spark, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("bucket")


# -- running count of keys under their latest category ------------------------

def running_counts(rows: DataFrame, key: str, category: str, table: str, checkpoint: str):
    """Follow how many keys each category has, every key under its latest category.
    The latest category per key is stored; one narrow aggregation over it counts."""
    latest = rows.filter(F.col(key).isNotNull()).select(key, F.col(category).alias("category"), "kafka_offset")
    return upsert_latest(latest, key, "kafka_offset", table, checkpoint)


def read_running_counts(spark, table: str) -> DataFrame:
    return read_latest(spark, table).groupBy("category").agg(F.count(F.lit(1)).alias("customer_count"))


# -- event-time daily counts -------------------------------------------------

def daily_counts(messages: DataFrame) -> DataFrame:
    """Messages per UTC day of kafka_timestamp. No watermark: a late message
    still counts in its own day, and state holds one counter per day."""
    return (messages.groupBy(F.window("kafka_timestamp", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("message_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "message_count"))


def daily_counts_to_parquet(messages: DataFrame, output: str, checkpoint: str):
    """Write the complete daily table after each micro-batch (one row per day,
    bounded by the calendar), replacing the previous version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return run_available(daily_counts(messages).writeStream.outputMode("complete").foreachBatch(write)
                         .option("checkpointLocation", checkpoint))
