"""Estimates that learn from the hotels' own tables: room rates and arrivals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posada.functions.dates import month_start
from posada.plans.tables import HotelTables


def medians_without_own(rows: DataFrame, groups: list[str], name: str, value: str = "rate") -> DataFrame:
    """``rows`` with ``name``: the median of ``value`` over the other rows of the
    same group, NULL where no other row has one or a group column is NULL.

    Without one row, a median lies within three neighbouring values in the middle of
    the group. These come from counts per value, so a group of any size is reduced
    before the shuffle, and never sorted as a whole."""
    known = rows.filter(" AND ".join(f"{c} IS NOT NULL" for c in [value, *groups]))
    counts = known.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))
    upward = Window.partitionBy(*groups).orderBy(value)
    ranked = counts.withColumns({"upto": F.sum("n").over(upward), "total": F.sum("n").over(Window.partitionBy(*groups))})
    first = F.greatest(F.floor((F.col("total") - 2) / 2), F.lit(0))
    middle = [F.min(F.when(F.col("upto") > first + k, F.col(value))).alias(f"middle_{k}") for k in range(3)]
    stats = ranked.groupBy(*groups).agg(F.max("total").alias("total"), *middle)

    def left(k: int):
        """The value at ``k`` places after the first middle one, once the own value is gone."""
        return F.when(F.col(value) > F.col(f"middle_{k}"), F.col(f"middle_{k}")).otherwise(F.col(f"middle_{k + 1}"))

    even = F.col("total") % 2 == 0
    without = F.when(F.col("total") > 1, F.when(even, left(0)).otherwise((left(0) + left(1)) / 2))
    whole = F.when(F.col("total") == 1, F.col("middle_0")).when(even, (F.col("middle_0") + F.col("middle_1")) / 2).otherwise(F.col("middle_1"))
    joined = rows.join(stats, groups, "left") if groups else rows.join(F.broadcast(stats), F.lit(True), "left")
    return joined.select(*rows.columns, F.when(F.col(value).isNull(), whole).otherwise(without).alias(name))


# Where to look for rooms like a given one, the closest first.
LIKE_ROOMS = (("hotel_id", "room_type"), ("hotel_id",), ("room_type",), ())


def estimate_room_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every room with the rate to expect from other rooms: the median of its type in
    the hotel, or else of the hotel, of the type, or of all. A room's own rate has no
    part in it, and a few absurd rates don't move a median. A room with several rows
    counts once in a group, at its mean rate there."""
    rooms = HotelTables(spark, folder).rooms()
    found = rooms
    for k, groups in enumerate(LIKE_ROOMS):
        once = rooms.groupBy("room_id", *groups).agg(F.avg(F.col("nightly_rate").cast("double")).alias("rate"))
        medians = medians_without_own(once, list(groups), f"median_{k}").drop("rate")
        found = found.join(medians, ["room_id", *groups], "left")
    return found.select("room_id", "hotel_id", "room_type", "nightly_rate",
                        F.coalesce(*(f"median_{k}" for k in range(len(LIKE_ROOMS)))).alias("estimated_rate"))


def hotel_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per hotel and month; reservations are counted per room before they
    meet the rooms."""
    tables = HotelTables(spark, folder)
    per_room = (tables.reservations().filter("arrival_date IS NOT NULL").groupBy("room_id", month_start(F.col("arrival_date")).alias("month"))
                .agg(F.count(F.lit(1)).alias("arrivals")))
    return (per_room.join(tables.rooms().filter("hotel_id IS NOT NULL").select("room_id", "hotel_id"), "room_id")
            .groupBy("hotel_id", "month").agg(F.sum("arrivals").alias("arrivals")))


def forecast_arrivals(arrivals: DataFrame, year: int, history: int = 2, weight: float = 1000.0) -> DataFrame:
    """Expected arrivals of every hotel in each month of ``year``, from ``arrivals``
    (hotel_id, month, arrivals) of earlier years only.

    A hotel's yearly level is its mean over the last ``history`` years. Its season is
    how its own arrivals spread over the months, shrunk towards the spread of all
    hotels as if that were ``weight`` arrivals more: a small hotel follows the group,
    a large one itself. Hotels without arrivals in these years get 0."""
    before = arrivals.filter(F.col("month") < F.lit(dt.date(year, 1, 1)))
    recent = before.filter(F.col("month") >= F.lit(dt.date(year - history, 1, 1))).groupBy(
        "hotel_id", F.month("month").alias("season")).agg(F.sum("arrivals").alias("own"))
    group = recent.groupBy("season").agg(F.sum("own").alias("all_hotels"))
    total = group.agg(F.sum("all_hotels")).scalar()
    months = months_of(arrivals.sparkSession, year).join(F.broadcast(group), "season", "left").select(
        "month", "season", F.coalesce(F.col("all_hotels") / total, F.lit(0.0)).alias("share"))
    levels = before.select("hotel_id").distinct().join(recent.groupBy("hotel_id").agg(F.sum("own").alias("level")), "hotel_id", "left")
    expected = F.coalesce("level", F.lit(0)) / history * (F.coalesce("own", F.lit(0)) + weight * F.col("share")) / (F.coalesce("level", F.lit(0)) + weight)
    return (levels.crossJoin(F.broadcast(months)).join(recent, ["hotel_id", "season"], "left")
            .select("hotel_id", "month", expected.alias("forecast_arrivals")))


def months_of(spark: SparkSession, year: int) -> DataFrame:
    """The twelve months of a year: month (its first day) and season (its number)."""
    return spark.range(1, 13).select(F.make_date(F.lit(year), F.col("id").cast("int"), F.lit(1)).alias("month"), F.col("id").cast("int").alias("season"))


def forecast_hotel_arrivals(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """The forecast for ``year`` beside the arrivals that came."""
    arrivals = hotel_arrivals(spark, folder)
    came = arrivals.select("hotel_id", "month", F.col("arrivals").alias("came"))
    return (forecast_arrivals(arrivals, year).join(came, ["hotel_id", "month"], "left")
            .select("hotel_id", "month", "forecast_arrivals", F.coalesce("came", F.lit(0)).alias("actual_arrivals")))
