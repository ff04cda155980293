"""Raw input tables as the source systems deliver them.

Each table is a Parquet dataset named ``<table>.parquet`` inside one folder and
keeps the source systems' Spanish column names. Schemas are declared, never
inferred, so a scan costs no extra pass and only the selected columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_SCHEMA = "kafka_offset bigint, kafka_partition int, kafka_timestamp timestamp, value string"

RAW_SCHEMAS: dict[str, str] = {
    "reservas_texto": "archivo string, texto string",
    "clientes_stream": TOPIC_SCHEMA,
    "menus_stream": TOPIC_SCHEMA,
    "habitaciones": "numero_habitacion bigint, categoria string, tarifa_por_noche decimal(10,2), id_hotel bigint",
    "hoteles": "id_hotel bigint, nombre_hotel string, direccion_hotel string, empleados string",
    "empleados": "id_empleado bigint, nombre string, posicion string, fecha_contratacion date",
    "restaurantes": "id_restaurante bigint, nombre string",
    "menus": "id_menu bigint, precio decimal(10,2), disponibilidad string, id_restaurante bigint",
    "platos": "platoID bigint, nombre string, ingredientes string, alergenos string",
    "relaciones": "id_menu bigint, id_plato bigint",
    "lineas_reservas": "archivo string, linea string",
}


def raw_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(folder, table))
