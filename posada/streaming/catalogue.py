"""The current menu and dish tables: the delivered files, brought up to date by the
menu-dish messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.sources.partitions import bucket_of, open_table, replace_partitions, touched
from posada.streaming.topics import run_available

# Columns of both tables and their types; the first is the key.
MENU_TYPES = {"menu_id": "bigint", "price": "decimal(10,2)", "available": "boolean", "restaurant_id": "bigint"}
DISH_TYPES = {"dish_id": "bigint", "name": "string", "ingredients": "string", "allergens": "string"}
FROM_FILE = -1


def stored_schema(types: dict[str, str]) -> str:
    """Each value is stored with the offset of the message that it came from, so
    messages can be merged in any order and in batches of any size."""
    key, *values = types
    columns = [f"{key} {types[key]}", *(f"{c} {types[c]}, {c}_offset bigint" for c in values)]
    return ", ".join([*columns, "last_offset bigint", "bucket int"])


def from_file(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """Rows of a delivered file in stored form. Where a key's rows hold different
    values in a column, none of them counts."""
    key, *values = types
    agreed = {c: F.when(F.min(c) == F.max(c), F.min(c)) for c in values}
    return rows.groupBy(key).agg(*(v.alias(c) for c, v in agreed.items())).select(
        key, *(x for c in values for x in (c, F.lit(FROM_FILE).cast("bigint").alias(f"{c}_offset"))),
        F.lit(None).cast("bigint").alias("last_offset"), bucket_of(key))


def from_messages(messages: DataFrame, types: dict[str, str]) -> DataFrame:
    key, *values = types
    return messages.filter(f"{key} IS NOT NULL").select(
        key, *(x for c in values for x in (c, F.col("kafka_offset").alias(f"{c}_offset"))),
        F.col("kafka_offset").alias("last_offset"), bucket_of(key))


def merged(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """One row per key. Each column has its latest value that isn't NULL, so an
    unreadable message never wipes a known value."""
    key, *values = types
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct(f"{c}_offset", c))).alias(c) for c in values]
    found = rows.groupBy(key, "bucket").agg(*latest, F.max("last_offset").alias("last_offset"))
    return found.select(key, *(F.col(f"{c}.{x}").alias(x) for c in values for x in (c, f"{c}_offset")), "last_offset", "bucket")


def create_table(rows: DataFrame, table: str, types: dict[str, str]) -> None:
    """Start a current table from a delivered file."""
    replace_partitions(from_file(rows, types), table, "bucket")


def update_table(messages: DataFrame, table: str, types: dict[str, str]) -> None:
    """Merge decoded messages into a current table, rewriting only the buckets of their
    keys. Merging messages again changes nothing."""
    changes = from_messages(messages, types)
    stored = open_table(messages.sparkSession, table, stored_schema(types), "bucket")
    replace_partitions(merged(touched(stored, changes, "bucket").unionByName(changes), types), table, "bucket")


def read_table(spark: SparkSession, table: str, types: dict[str, str]) -> DataFrame:
    return open_table(spark, table, stored_schema(types), "bucket").select(*types, "last_offset")


def sync_catalogue(messages: DataFrame, menus: str, dishes: str, checkpoint: str):
    """Keep both stored tables up to date with a stream of decoded messages."""
    def update(batch: DataFrame, batch_id: int) -> None:
        update_table(batch, menus, MENU_TYPES)
        update_table(batch.withColumnRenamed("dish_name", "name"), dishes, DISH_TYPES)

    return run_available(messages.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint))


# DuckDB reference SQL over the typed menus and the decoded messages.
MENU_CATALOGUE_SQL = """
SELECT menu_id, coalesce(m.price, f.price) AS price, coalesce(m.available, f.available) AS available,
       coalesce(m.restaurant_id, f.restaurant_id) AS restaurant_id, last_offset
FROM (SELECT menu_id, CASE WHEN min(price) = max(price) THEN min(price) END AS price,
             CASE WHEN min(available) = max(available) THEN min(available) END AS available,
             CASE WHEN min(restaurant_id) = max(restaurant_id) THEN min(restaurant_id) END AS restaurant_id
      FROM menus_typed GROUP BY menu_id) f
FULL JOIN (SELECT menu_id, arg_max(price, kafka_offset) FILTER (price IS NOT NULL) AS price,
                  arg_max(available, kafka_offset) FILTER (available IS NOT NULL) AS available,
                  arg_max(restaurant_id, kafka_offset) FILTER (restaurant_id IS NOT NULL) AS restaurant_id,
                  max(kafka_offset) AS last_offset
           FROM messages WHERE menu_id IS NOT NULL GROUP BY menu_id) m USING (menu_id)
"""
