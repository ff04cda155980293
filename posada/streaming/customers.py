"""The customer topic: one JSON document per message.

Decoding is a plain projection, so the same function serves a batch read of
the topic and a streaming one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.functions.text import canonical_meal_preference, parse_json_object, parse_long

# Customer document fields as published; every leaf is read as text so a
# number, a quoted number or a string all decode, and typing happens after.
CUSTOMER_DOCUMENT_SCHEMA = ("id_cliente string, nombre string, direccion string, "
                            "preferencias_alimenticias string")

CUSTOMER_COLUMNS = ("customer_id", "name", "address", "dietary_preference")


def customer_fields(doc: F.Column) -> list[F.Column]:
    """Typed customer columns from a parsed document struct."""
    return [
        parse_long(doc["id_cliente"]).alias("customer_id"),
        doc["nombre"].alias("name"),
        doc["direccion"].alias("address"),
        doc["preferencias_alimenticias"].alias("dietary_preference"),
    ]


def decode_customer_messages(messages: DataFrame) -> DataFrame:
    """kafka_offset, kafka_timestamp plus the four customer columns. Extra
    fields are ignored; text that is not a JSON object gives NULL columns and
    the row is kept. The JSON is parsed inside a one-row generator, so a
    later filter on a decoded column cannot re-parse it per condition."""
    doc = F.struct(parse_json_object(F.col("value"), CUSTOMER_DOCUMENT_SCHEMA).alias("_doc"))
    parsed = messages.select("kafka_offset", "kafka_timestamp", F.inline(F.array(doc)))
    return parsed.select("kafka_offset", *customer_fields(F.col("_doc")), "kafka_timestamp")


def latest_profiles(decoded: DataFrame) -> DataFrame:
    """One row per customer id from its message with the greatest offset.

    ``max_by`` is an ordinary aggregate with partial aggregation, so a
    customer with very many messages is reduced inside each task."""
    latest = (decoded.filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.max_by(F.struct("name", "address", "dietary_preference", "kafka_offset", "kafka_timestamp"),
                            "kafka_offset").alias("m")))
    return latest.select(
        "customer_id", F.col("m.name").alias("name"), F.col("m.address").alias("address"),
        canonical_meal_preference(F.col("m.dietary_preference")).alias("dietary_preference"),
        F.col("m.kafka_offset").alias("last_offset"), F.col("m.kafka_timestamp").alias("last_published"))


def encode_customer_messages(customers: DataFrame) -> DataFrame:
    """Each customer as one keyless JSON message in the topic's format."""
    doc = F.struct(F.col("customer_id").alias("id_cliente"), F.col("name").alias("nombre"),
                   F.col("address").alias("direccion"),
                   F.col("dietary_preference").alias("preferencias_alimenticias"))
    return customers.select(F.to_json(doc).alias("value"))


# DuckDB reference SQL over the raw topic table ``clientes_stream``.
DECODED_CUSTOMERS_SQL = r"""
SELECT kafka_offset, kafka_timestamp,
       CASE WHEN ok THEN CASE
            WHEN json_type(doc, '$.id_cliente') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(doc, '$.id_cliente') AS BIGINT)
            WHEN json_type(doc, '$.id_cliente') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(doc, '$.id_cliente'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(doc, '$.id_cliente') AS BIGINT) END END AS customer_id,
       CASE WHEN ok THEN json_extract_string(doc, '$.nombre') END AS name,
       CASE WHEN ok THEN json_extract_string(doc, '$.direccion') END AS address,
       CASE WHEN ok THEN json_extract_string(doc, '$.preferencias_alimenticias') END AS dietary_preference
FROM (SELECT *, CASE WHEN ok THEN value END AS doc FROM (
      SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok
      FROM clientes_stream) s0) s
"""

LATEST_PROFILES_SQL = r"""
SELECT customer_id, m.name, m.address,
       CASE lower(nfc_normalize(p))
            WHEN 'ninguna' THEN 'Ninguna' WHEN 'vegetariano' THEN 'Vegetariano' WHEN 'vegano' THEN 'Vegano'
            WHEN 'sin gluten' THEN 'Sin gluten' WHEN 'sin lácteos' THEN 'Sin lácteos' ELSE p END
         AS dietary_preference,
       m.kafka_offset AS last_offset, m.kafka_timestamp AS last_published
FROM (SELECT customer_id, m,
             regexp_replace(regexp_replace(m.dietary_preference, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS p
      FROM (SELECT customer_id, arg_max(d, kafka_offset) AS m
            FROM (SELECT customer_id, kafka_offset, d FROM (""" + DECODED_CUSTOMERS_SQL + r""") d
                  WHERE customer_id IS NOT NULL) x GROUP BY customer_id) y) z
"""


def load_customer_documents(spark, path: str) -> DataFrame:
    """Customers from JSON array files (one array per file, read in parallel
    across files) with the declared document schema; repeats stay repeated.

    Ids are read as variants: for every number that it reads as text, Spark would go
    back to the file and read a whole buffer again."""
    from posada.sources.files import scan_json_arrays

    docs = scan_json_arrays(spark, path, CUSTOMER_DOCUMENT_SCHEMA.replace("id_cliente string", "id_cliente variant"))
    is_id = F.schema_of_variant("id_cliente").isin("BIGINT", "STRING")
    docs = docs.withColumn("id_cliente", F.when(is_id, F.try_variant_get("id_cliente", "$", "string")))
    return docs.select(*customer_fields(F.struct(*docs.columns)))


def append_customer_documents(spark, path: str, table: str) -> None:
    """Append the documents under ``path`` to the customer table."""
    load_customer_documents(spark, path).write.mode("append").parquet(table)


def read_current_profiles(spark, table: str) -> DataFrame:
    """The customer table written by ``upsert_profiles``."""
    return spark.read.parquet(table).drop("bucket")


def upsert_profiles(decoded: DataFrame, table: str) -> None:
    """Merge decoded customer messages into the customer table: new customers are
    inserted, customers with a message of greater offset are replaced. Only the
    buckets of these customers are rewritten, and merging messages again changes
    nothing."""
    from posada.streaming.stateful import merge_latest

    merge_latest(latest_profiles(decoded), "customer_id", "last_offset", table)
