"""Recommends dishes to guests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posada.functions.text import collapse_spaces
from posada.operators import recommendations
from posada.plans import ingest
from posada.plans.bookings import apply_reservation_corrections
from posada.session import checkpoint_root


def recommend_dishes_to_guests(spark: SparkSession, folder: str) -> DataFrame:
    """Five dishes for the next stay of every guest, from the available menus of the
    restaurant that the guest booked last."""
    checkpoint_root(spark)
    bookings = apply_reservation_corrections(spark, folder).withColumn("dish_name", collapse_spaces(F.col("dish_name")))
    counts = recommendations.count_bookings(bookings).checkpoint()
    guests = recommendations.describe_guests(counts, ingest.customer_latest_profile(spark, folder)).checkpoint()
    popularity = recommendations.dish_popularity_by_preference(counts, guests).checkpoint()
    return recommendations.recommend_dishes(
        counts, guests, popularity, recommendations.suitable_dishes(ingest.match_menu_dishes(spark, folder)),
        recommendations.weight_of_others(guests, popularity))
