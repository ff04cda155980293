"""The current version of every reservation, from blocks that were sent again or
corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posada.operators.reservations import RESERVATION_COLUMNS

# The file in which corrected reservations are sent again.
CORRECTIONS_FILE = "reservas_correcciones.txt"
VERSION_COLUMNS = tuple(c for c in RESERVATION_COLUMNS if c != "source_file")


def reservation_versions(reservations: DataFrame, corrections_file: str = CORRECTIONS_FILE) -> DataFrame:
    """Every distinct version of every reservation, with

    - corrected: whether the reservation_id has more than one version;
    - candidate: whether the version may be the current one. Where a reservation_id
      has versions in the corrections file, only those may, else all may;
    - decided: whether the reservation_id has exactly one candidate.

    Copies of a version count once, whatever files they are in, so neither sending a
    block again nor the order of blocks and files changes anything. Rows are shuffled
    once, by reservation_id, for both the copies and the versions."""
    from_file = F.max(F.coalesce(F.col("source_file") == corrections_file, F.lit(False))).alias("resent")
    versions = reservations.repartition("reservation_id").groupBy(*VERSION_COLUMNS).agg(from_file)
    of_id = Window.partitionBy("reservation_id")
    counted = versions.select("*", F.count(F.lit(1)).over(of_id).alias("versions"), F.count_if("resent").over(of_id).alias("resends"))
    return counted.select(
        *VERSION_COLUMNS, (F.col("versions") > 1).alias("corrected"), (F.col("resent") | (F.col("resends") == 0)).alias("candidate"),
        (F.when(F.col("resends") > 0, F.col("resends")).otherwise(F.col("versions")) == 1).alias("decided"))


def current_reservations(versions: DataFrame) -> DataFrame:
    """The current version of each reservation that can be decided."""
    return versions.filter("decided AND candidate").select(*VERSION_COLUMNS, "corrected")


def reservations_to_review(versions: DataFrame) -> DataFrame:
    """All versions of the reservations that can't be decided."""
    return versions.filter("NOT decided").select(*VERSION_COLUMNS, "candidate")


# DuckDB reference SQL over the parsed reservations.
CURRENT_RESERVATIONS_SQL = f"""
SELECT {', '.join(VERSION_COLUMNS)}, n > 1 AS corrected FROM (
  SELECT *, count(*) OVER w AS n, sum(resent) OVER w AS resends
  FROM (SELECT {', '.join(VERSION_COLUMNS)}, max((source_file = '{CORRECTIONS_FILE}')::int) AS resent
        FROM reservations GROUP BY ALL) v
  WINDOW w AS (PARTITION BY reservation_id)) counted
WHERE (resends = 0 AND n = 1) OR (resends = 1 AND resent = 1)
"""
