"""Data-quality reports over reservations: dangling references, resent
reservation numbers, room-type mismatches and double bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.plans.tables import HotelTables
from posada.streaming.customers import DECODED_CUSTOMERS_SQL

REFERENCE_KINDS = ("customer", "room", "restaurant")


def dangling_references(reservations: DataFrame, customer_ids: DataFrame, room_ids: DataFrame,
                        restaurant_ids: DataFrame) -> DataFrame:
    """Reservations whose customer, room or restaurant id exists nowhere.

    One scan emits (kind, id) per reservation, an anti join against the
    targets keeps ids that exist nowhere, and an aggregation per (kind, id)
    counts them. Catalyst may run the anti join before or after that
    aggregation; a hot id is then either combined map-side or, in a
    sort-merge anti join, split by adaptive execution. Exactly three rows come
    out, zeros included."""
    refs = reservations.select(F.explode(F.array(
        F.struct(F.lit("customer").alias("reference_kind"), F.col("customer_id").alias("id")),
        F.struct(F.lit("room").alias("reference_kind"), F.col("room_id").alias("id")),
        F.struct(F.lit("restaurant").alias("reference_kind"), F.col("restaurant_id").alias("id")),
    )).alias("r")).select("r.*").filter(F.col("id").isNotNull())
    per_id = refs.groupBy("reference_kind", "id").agg(F.count(F.lit(1)).alias("rows"))
    targets = (customer_ids.select(F.lit("customer").alias("reference_kind"), F.col("customer_id").alias("id"))
               .unionByName(room_ids.select(F.lit("room").alias("reference_kind"), F.col("room_id").alias("id")))
               .unionByName(restaurant_ids.select(F.lit("restaurant").alias("reference_kind"),
                                                  F.col("restaurant_id").alias("id")))
               .filter(F.col("id").isNotNull()))
    missing = per_id.join(targets, ["reference_kind", "id"], "left_anti")
    kinds = reservations.sparkSession.createDataFrame([(k,) for k in REFERENCE_KINDS], "reference_kind string")
    totals = missing.groupBy("reference_kind").agg(F.sum("rows").alias("reservation_count"),
                                                   F.count(F.lit(1)).alias("distinct_ids"))
    return (kinds.join(totals, "reference_kind", "left")
            .select("reference_kind",
                    F.coalesce("reservation_count", F.lit(0)).cast("bigint").alias("reservation_count"),
                    F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids")))


def duplicate_reservations(reservations: DataFrame) -> DataFrame:
    """Reservation numbers seen in more than one row, with how many distinct
    versions (all columns but the file) and files they came in.

    Counting per number is a cheap partial aggregation; only the numbers seen
    twice are semi-joined back for the distinct counts."""
    repeated = (reservations.groupBy("reservation_id").agg(F.count(F.lit(1)).alias("row_count"))
                .filter(F.col("row_count") > 1))
    version_cols = [c for c in reservations.columns if c != "source_file"]
    rows = reservations.join(repeated.select("reservation_id"), "reservation_id", "left_semi")
    details = rows.groupBy("reservation_id").agg(
        F.count_distinct(F.struct(*version_cols)).alias("version_count"),
        F.count_distinct("source_file").alias("file_count"))
    return repeated.join(details, "reservation_id").select(
        "reservation_id", "row_count", "version_count", "file_count")


def room_type_mismatches(reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    booked = (reservations.filter(F.col("room_type").isNotNull())
              .select("reservation_id", "room_id", F.col("room_type").alias("booked_type")).distinct())
    given = (rooms.filter(F.col("room_type").isNotNull())
             .select("room_id", F.col("room_type").alias("room_category")).distinct())
    return (booked.join(given, "room_id")
            .filter(F.col("booked_type") != F.col("room_category"))
            .select("reservation_id", "room_id", "booked_type", "room_category"))


def overlapping_bookings(reservations: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Pairs of different reservations of one room whose stays overlap.

    A range join done as an equi-join: each stay is listed under every
    ``bucket_days``-day bucket it touches, stays are joined on (room, bucket),
    and a pair is kept only in the bucket holding the later arrival (the first
    shared night), so each overlapping pair appears once with no distinct and
    only stays that share a bucket are ever compared."""
    stays = (reservations
             .filter(F.col("reservation_id").isNotNull() & F.col("room_id").isNotNull()
                     & F.col("arrival_date").isNotNull() & F.col("departure_date").isNotNull()
                     & (F.col("departure_date") > F.col("arrival_date")))
             .select("reservation_id", "room_id", "arrival_date", "departure_date").distinct())
    day = F.unix_date
    first_bucket = F.floor(day(F.col("arrival_date")) / bucket_days)
    last_bucket = F.floor((day(F.col("departure_date")) - 1) / bucket_days)
    listed = stays.withColumn("bucket", F.explode(F.sequence(first_bucket, last_bucket)))
    a = listed.select("room_id", "bucket", *[F.col(c).alias(f"a_{c}") for c in
                                              ("reservation_id", "arrival_date", "departure_date")])
    b = listed.select("room_id", "bucket", *[F.col(c).alias(f"b_{c}") for c in
                                              ("reservation_id", "arrival_date", "departure_date")])
    later_arrival = F.greatest("a_arrival_date", "b_arrival_date")
    earlier_departure = F.least("a_departure_date", "b_departure_date")
    pairs = (a.join(b, ["room_id", "bucket"])
             .filter((F.col("a_reservation_id") < F.col("b_reservation_id"))
                     & (F.col("a_arrival_date") < F.col("b_departure_date"))
                     & (F.col("b_arrival_date") < F.col("a_departure_date"))
                     & (F.floor(day(later_arrival) / bucket_days) == F.col("bucket"))))
    return pairs.select("room_id", F.col("a_reservation_id").alias("reservation_a"),
                        F.col("b_reservation_id").alias("reservation_b"),
                        F.datediff(earlier_departure, later_arrival).alias("overlap_nights"))


def _stream_customer_ids(t: HotelTables) -> DataFrame:
    from posada.streaming.customers import decode_customer_messages
    return decode_customer_messages(t.raw("clientes_stream")).select("customer_id")


def dangling_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    t = HotelTables(spark, folder)
    return dangling_references(t.reservations(), _stream_customer_ids(t), t.rooms().select("room_id"),
                               t.restaurants().select("restaurant_id"))


def duplicate_reservation_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_reservations(HotelTables(spark, folder).reservations())


def room_type_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = HotelTables(spark, folder)
    return room_type_mismatches(t.reservations(), t.rooms())


def overlapping_room_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return overlapping_bookings(HotelTables(spark, folder).reservations())


# DuckDB reference SQL (reads the shared tables of posada.reference_sql).
DUPLICATE_RESERVATIONS_SQL = """
SELECT reservation_id, count(*) AS row_count,
       count(DISTINCT (customer_id, arrival_date, departure_date, room_type, meal_preference, room_id,
                       restaurant_id, dish_name)) AS version_count,
       count(DISTINCT source_file) AS file_count
FROM reservations GROUP BY reservation_id HAVING count(*) > 1
"""

ROOM_TYPE_MISMATCH_SQL = """
SELECT DISTINCT r.reservation_id, r.room_id, r.room_type AS booked_type, o.room_type AS room_category
FROM reservations r JOIN rooms o ON r.room_id = o.room_id
WHERE r.room_type IS NOT NULL AND o.room_type IS NOT NULL AND r.room_type <> o.room_type
"""

OVERLAPPING_ROOM_BOOKINGS_SQL = """
SELECT a.room_id, a.reservation_id AS reservation_a, b.reservation_id AS reservation_b,
       CAST(datediff('day', greatest(a.arrival_date, b.arrival_date), least(a.departure_date, b.departure_date))
            AS INTEGER) AS overlap_nights
FROM (SELECT DISTINCT reservation_id, room_id, arrival_date, departure_date FROM reservations
      WHERE reservation_id IS NOT NULL AND room_id IS NOT NULL AND arrival_date IS NOT NULL
        AND departure_date > arrival_date) a
JOIN (SELECT DISTINCT reservation_id, room_id, arrival_date, departure_date FROM reservations
      WHERE reservation_id IS NOT NULL AND room_id IS NOT NULL AND arrival_date IS NOT NULL
        AND departure_date > arrival_date) b ON a.room_id = b.room_id AND a.reservation_id < b.reservation_id
 AND a.arrival_date < b.departure_date AND b.arrival_date < a.departure_date
"""

DANGLING_REFERENCES_SQL = """
SELECT k.reference_kind, coalesce(sum(m.n), 0) AS reservation_count, count(m.id) AS distinct_ids
FROM (VALUES ('customer'), ('room'), ('restaurant')) k(reference_kind)
LEFT JOIN (
  SELECT 'customer' AS kind, customer_id AS id, count(*) AS n FROM reservations
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (
    SELECT customer_id FROM (""" + DECODED_CUSTOMERS_SQL + """) c WHERE customer_id IS NOT NULL) GROUP BY ALL
  UNION ALL
  SELECT 'room', room_id, count(*) FROM reservations
  WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM rooms WHERE room_id IS NOT NULL) GROUP BY ALL
  UNION ALL
  SELECT 'restaurant', restaurant_id, count(*) FROM reservations
  WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT id_restaurante FROM restaurantes) GROUP BY ALL
) m ON k.reference_kind = m.kind
GROUP BY k.reference_kind
"""
