"""Stays in rooms: who keeps a double-booked room, which free room the others get,
and how many rooms are free when."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REASSIGNED = "reservation_id bigint, room_id bigint, arrival_date date, departure_date date, new_room_id bigint"


def unambiguous_rooms(rooms: DataFrame) -> DataFrame:
    """room_id, hotel_id and room_type of the rooms whose rows agree on both."""
    def same(column: str):
        return (F.count(column) == F.count(F.lit(1))) & (F.min(column) == F.max(column))

    return (rooms.groupBy("room_id").agg(F.min("hotel_id").alias("hotel_id"), F.min("room_type").alias("room_type"),
                                         (same("hotel_id") & same("room_type")).alias("clear")).filter("clear").drop("clear"))


def room_stays(reservations: DataFrame, rooms: DataFrame) -> DataFrame:
    """Current reservations of at least one night in one of ``rooms``, with its hotel and type."""
    return (reservations.filter("departure_date > arrival_date AND reservation_id IS NOT NULL").select("reservation_id", "room_id", "arrival_date", "departure_date")
            .join(rooms, "room_id"))


class _Calendar:
    """The stays in one room, none of which overlap, in order."""

    def __init__(self):
        self.stays = []

    def take(self, arrival, departure) -> bool:
        """Add the stay if the room is free for it."""
        after = bisect_left(self.stays, (arrival,))
        if (after < len(self.stays) and self.stays[after][0] < departure) or (after and self.stays[after - 1][1] > arrival):
            return False
        insort(self.stays, (arrival, departure))
        return True


def _reassign(group: pd.DataFrame) -> pd.DataFrame:
    """One hotel's rooms of one type: first every stay that can keeps its room, then
    the others get the first room that is free for all their nights."""
    calendars = {room: _Calendar() for room in sorted(group["room_id"].unique())}
    stays = group[group["is_stay"]].sort_values(["reservation_id", "arrival_date", "departure_date"])
    moving = [s for s in stays.itertuples(index=False) if not calendars[s.room_id].take(s.arrival_date, s.departure_date)]
    new = [next((room for room, calendar in calendars.items() if calendar.take(s.arrival_date, s.departure_date)), None) for s in moving]
    found = pd.DataFrame(moving, columns=group.columns).assign(new_room_id=pd.array(new, "Int64"))
    return found[["reservation_id", "room_id", "arrival_date", "departure_date", "new_room_id"]]


def reassign_double_bookings(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """The stays that can't keep their room, with the free room of the same hotel and
    type that each moves to (NULL if all are taken).

    Stays keep their room in the order of reservation_id, unless an earlier one that
    kept it overlaps. ``stays`` come from :func:`room_stays`. A task holds one hotel's
    rooms of one type with their stays. Types without any overlap are left out before."""
    by_room = Window.partitionBy("hotel_id", "room_type", "room_id").orderBy("arrival_date", "departure_date")
    clash = F.max("departure_date").over(by_room.rowsBetween(Window.unboundedPreceding, -1)) > F.col("arrival_date")
    crowded = (stays.select("hotel_id", "room_type", clash.alias("clash")).filter("clash").select("hotel_id", "room_type").distinct())
    others = rooms.withColumns({"reservation_id": F.lit(0).cast("bigint"), "is_stay": F.lit(False)})
    rows = (stays.withColumn("is_stay", F.lit(True)).unionByName(others, allowMissingColumns=True)
            .join(crowded, ["hotel_id", "room_type"], "left_semi"))
    return rows.groupBy("hotel_id", "room_type").applyInPandas(_reassign, REASSIGNED)


def free_room_periods(stays: DataFrame, rooms: DataFrame) -> DataFrame:
    """Periods (from_date up to the day before to_date) with the same number of free
    rooms, for each hotel and room type, from the first arrival to the last departure
    of all stays. Without stays there are none.

    Overlapping stays take a room once. Only days on which the number may change are
    added up, so the work follows the stays and not the calendar."""
    in_room = Window.partitionBy("room_id").orderBy("arrival_date", "departure_date").rowsBetween(Window.unboundedPreceding, -1)
    # A stay adds the nights that no earlier one in its room has taken.
    taken = stays.withColumn("from_date", F.greatest("arrival_date", F.max("departure_date").over(in_room))).filter("from_date < departure_date")
    changes = taken.select("hotel_id", "room_type", F.inline(F.array(
        F.struct(F.col("from_date").alias("day"), F.lit(-1).alias("free")), F.struct(F.col("departure_date").alias("day"), F.lit(1).alias("free")))))
    first_day, last_day = stays.agg(F.min("arrival_date")).scalar(), stays.agg(F.max("departure_date")).scalar()
    capacity = rooms.groupBy("hotel_id", "room_type").agg(F.count(F.lit(1)).cast("int").alias("free")).withColumn("day", first_day)
    by_day = (changes.withColumn("first", F.lit(False)).unionByName(capacity.filter("day IS NOT NULL").withColumn("first", F.lit(True)))
              .groupBy("hotel_id", "room_type", "day").agg(F.sum("free").alias("free"), F.max("first").alias("first"))
              .filter("free != 0 OR first"))
    days = Window.partitionBy("hotel_id", "room_type").orderBy("day")
    return (by_day.select("hotel_id", "room_type", F.col("day").alias("from_date"), F.lead("day").over(days).alias("to_date"),
                          F.sum("free").over(days).alias("free_rooms"))
            .withColumn("to_date", F.coalesce("to_date", last_day)).filter("from_date < to_date"))


# DuckDB reference SQL over the current reservations and typed rooms: free rooms of
# every night, one by one, then runs of nights with the same number.
ROOM_STAYS_SQL = """
clear_rooms AS (SELECT room_id, min(hotel_id) AS hotel_id, min(room_type) AS room_type FROM rooms GROUP BY room_id
  HAVING count(hotel_id) = count(*) AND count(room_type) = count(*) AND count(DISTINCT hotel_id) = 1 AND count(DISTINCT room_type) = 1),
stays AS (SELECT c.*, hotel_id, r.room_type AS given_type FROM current_reservations c JOIN clear_rooms r USING (room_id)
  WHERE departure_date > arrival_date AND reservation_id IS NOT NULL)"""

FREE_ROOM_PERIODS_SQL = """
nights AS (SELECT unnest(generate_series(min(arrival_date), max(departure_date) - 1, INTERVAL 1 DAY))::date AS night FROM stays),
taken AS (SELECT hotel_id, given_type AS room_type, night, count(DISTINCT room_id) AS n
  FROM stays JOIN nights ON night >= arrival_date AND night < departure_date GROUP BY ALL),
free AS (SELECT t.hotel_id, t.room_type, night, rooms_of - coalesce(n, 0) AS free_rooms
  FROM (SELECT hotel_id, room_type, count(*) AS rooms_of FROM clear_rooms GROUP BY ALL) t CROSS JOIN nights
  LEFT JOIN taken USING (hotel_id, room_type, night)),
runs AS (SELECT *, night - row_number() OVER (PARTITION BY hotel_id, room_type, free_rooms ORDER BY night)::int AS run FROM free)
SELECT hotel_id, room_type, min(night) AS from_date, max(night) + 1 AS to_date, free_rooms
FROM runs GROUP BY hotel_id, room_type, free_rooms, run
"""
