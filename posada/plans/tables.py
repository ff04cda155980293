"""One place that turns a folder of raw tables into the typed tables every
query starts from.

Parsing the reservation text is the costliest step of most queries. For
repeated analysis, land the typed tables once (``posada.plans.jobs.
land_typed_tables``) and set the session option ``posada.typed_lake`` to that
folder: every query then reads the landed columnar tables instead of parsing
and typing the raw files again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from posada.operators import entities
from posada.operators.reservations import parse_reservation_blocks, reservation_block_rejects
from posada.sources.raw import read_raw

# Session option naming a folder of landed typed tables to read instead of raw.
TYPED_LAKE_OPTION = "posada.typed_lake"

# Typed tables a lake holds, by folder name.
TYPED_TABLES = ("reservations", "reservation_rejects", "rooms", "menus", "dishes", "employees", "hotels",
                "restaurants", "relations")

# The lake's table that names the raw folder it was landed from.
LAKE_SOURCE = "source"


class HotelTables:
    """Typed views of the raw tables in ``folder`` (or of the landed typed
    tables named by ``posada.typed_lake``, which must have been landed from that
    ``folder``). No other table is read until a query
    runs; every accessor returns a fresh lazy DataFrame."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.lake = spark.conf.get(TYPED_LAKE_OPTION, None) or None
        if self.lake:
            source = spark.read.schema("folder string").parquet(f"{self.lake.rstrip('/')}/{LAKE_SOURCE}").first()[0]
            if source != folder.rstrip("/"):
                raise ValueError(f"the typed lake {self.lake} was landed from {source}, not from {folder}")

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.folder, table)

    def _typed(self, name: str, build) -> DataFrame:
        if self.lake:
            return self.spark.read.parquet(f"{self.lake.rstrip('/')}/{name}")
        return build()

    def reservation_blocks(self) -> DataFrame:
        """The raw text blocks, one task per scan split. For a table in a few
        large files, lower ``spark.sql.files.maxPartitionBytes``."""
        return self.raw("reservas_texto")

    def reservations(self) -> DataFrame:
        return self._typed("reservations", lambda: parse_reservation_blocks(self.reservation_blocks()))

    def reservation_rejects(self) -> DataFrame:
        return self._typed("reservation_rejects", lambda: reservation_block_rejects(self.reservation_blocks()))

    def rooms(self) -> DataFrame:
        return self._typed("rooms", lambda: entities.typed_rooms(self.raw("habitaciones")))

    def menus(self) -> DataFrame:
        return self._typed("menus", lambda: entities.typed_menus(self.raw("menus")))

    def dishes(self) -> DataFrame:
        return self._typed("dishes", lambda: entities.typed_dishes(self.raw("platos")))

    def employees(self) -> DataFrame:
        return self._typed("employees", lambda: entities.typed_employees(self.raw("empleados")))

    def hotels(self) -> DataFrame:
        return self._typed("hotels", lambda: entities.typed_hotels(self.raw("hoteles")))

    def restaurants(self) -> DataFrame:
        return self._typed("restaurants", lambda: entities.typed_restaurants(self.raw("restaurantes")))

    def relations(self) -> DataFrame:
        return self._typed("relations", lambda: self.raw("relaciones").selectExpr(
            "id_menu AS menu_id", "id_plato AS dish_id"))

    def typed(self, name: str) -> DataFrame:
        return getattr(self, name)()
