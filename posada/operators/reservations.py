"""Reservation text blocks: validate, parse, quarantine and encode.

A block looks like this (CRLF or LF, blank lines anywhere)::

    *** Reserva 12 ***
    ID Cliente: 7
    Fecha Llegada: 2024-01-30
    Fecha Salida: 2024-02-02
    Tipo Habitacion: Estandar
    Preferencias Comida: Vegano
    Id Habitacion: 101
    ID Restaurante: 10
    Plato: Paella            <- optional

A block is valid when, ignoring blank lines, its first line is the header with a
numeric reservation number and the seven labelled lines follow in this order,
each once, optionally followed by one ``Plato:`` line. Everything else goes to
quarantine. A bad date or id does not reject a block; it parses to NULL.

The parser is a pure projection: no shuffle, no Python, one pass per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.functions.text import (
    canonical_meal_preference,
    canonical_room_type,
    parse_iso_date,
    parse_long,
)

# Field labels of the seven lines after the header, in their required order.
FIELD_LABELS = (
    "ID Cliente",
    "Fecha Llegada",
    "Fecha Salida",
    "Tipo Habitacion",
    "Preferencias Comida",
    "Id Habitacion",
    "ID Restaurante",
)
DISH_LABEL = "Plato"

RESERVATION_COLUMNS = (
    "reservation_id", "customer_id", "arrival_date", "departure_date", "room_type",
    "meal_preference", "room_id", "restaurant_id", "dish_name", "source_file",
)


# White space that ``strip_ws`` removes, for the cheaper character trim.
_WS_CHARS = " \t\r\n\f\u000b"

# The whole valid layout over the raw block: ``\n\s*`` before each label skips
# the line break, any blank lines and the next line's leading white space, and
# ``[^\n]*`` takes the rest of the line, trailing white space included.
LAYOUT_START = (
    r"\A\s*\*\*\* Reserva [0-9]+ \*\*\*[^\S\n]*"
    + "".join(rf"\n\s*{label}:[^\n]*" for label in FIELD_LABELS)
    + rf"(?:\n\s*{DISH_LABEL}:[^\n]*)?"
)
LAYOUT_PATTERN = LAYOUT_START + r"\s*\z"


def _is_valid(block: Column) -> Column:
    return F.coalesce(block.rlike(LAYOUT_PATTERN), F.lit(False))


def _field_values(block: Column) -> Column:
    """Text after the first colon of every line, in order. On a valid block the
    header has no colon, so these are the seven fields and the optional dish."""
    return F.regexp_extract_all(block, F.lit(":([^\n]*)"), 1)


def _value(values: Column, position: int) -> Column:
    """0-based field value, stripped of surrounding white space."""
    return F.trim(F.try_element_at(values, F.lit(position + 1)), F.lit(_WS_CHARS))


def _scan_blocks(blocks: DataFrame, text_col: str, file_col: str) -> DataFrame:
    """One pass of the two regular expressions per block.

    The results come out of a one-row ``inline`` generator. Filters written
    later on parsed columns can then only run after this step, so they never
    re-run the expressions (nor run them in an earlier, narrower stage)."""
    text = F.col(text_col)
    scanned = F.struct(
        F.regexp_extract(text, r"\*\*\* Reserva ([0-9]+) \*\*\*", 1).alias("_header"),
        _field_values(text).alias("_values"),
        _is_valid(text).alias("is_valid"))
    return blocks.select(F.col(text_col).alias("block"), F.col(file_col).alias("source_file"),
                         F.inline(F.array(scanned)))


def _typed(scanned: DataFrame) -> DataFrame:
    values = F.col("_values")
    v = {label: _value(values, i) for i, label in enumerate(FIELD_LABELS)}
    return scanned.select(
        F.col("_header").try_cast("bigint").alias("reservation_id"),
        parse_long(v["ID Cliente"]).alias("customer_id"),
        parse_iso_date(v["Fecha Llegada"]).alias("arrival_date"),
        parse_iso_date(v["Fecha Salida"]).alias("departure_date"),
        canonical_room_type(v["Tipo Habitacion"]).alias("room_type"),
        canonical_meal_preference(v["Preferencias Comida"]).alias("meal_preference"),
        parse_long(v["Id Habitacion"]).alias("room_id"),
        parse_long(v["ID Restaurante"]).alias("restaurant_id"),
        F.when(F.size(values) == 8, _value(values, 7)).alias("dish_name"),
        "source_file", "is_valid", "block",
    )


def classify_blocks(blocks: DataFrame, text_col: str = "texto", file_col: str = "archivo") -> DataFrame:
    """Every block with its validity flag and parsed fields.

    Output: the reservation columns plus ``is_valid`` and ``block``. Fields of
    an invalid block are not meaningful. One regular expression checks the
    layout and one more pulls out all field values, so each block is scanned
    a fixed, small number of times."""
    return _typed(_scan_blocks(blocks, text_col, file_col))


def parse_reservation_blocks(blocks: DataFrame, text_col: str = "texto", file_col: str = "archivo") -> DataFrame:
    """Typed reservations, one per valid block; repeated blocks stay repeated."""
    scanned = _scan_blocks(blocks, text_col, file_col).filter("is_valid")
    return _typed(scanned).select(*RESERVATION_COLUMNS)


def reservation_block_rejects(blocks: DataFrame, text_col: str = "texto", file_col: str = "archivo") -> DataFrame:
    """The blocks that fail the layout check, unchanged, with their source file."""
    return (blocks.select(F.col(file_col).alias("source_file"), F.col(text_col).alias("block"))
            .filter(~_is_valid(F.col("block"))))


# Message field names of the reservation feed, paired with our column names.
MESSAGE_FIELDS = (
    ("ID_Reserva", "reservation_id"),
    ("ID_Cliente", "customer_id"),
    ("Fecha_Llegada", "arrival_date"),
    ("Fecha_Salida", "departure_date"),
    ("Tipo_Habitacion", "room_type"),
    ("Preferencias_Comida", "meal_preference"),
    ("ID_Habitacion", "room_id"),
    ("ID_Restaurante", "restaurant_id"),
    ("Nombre_Plato", "dish_name"),
)


def encode_reservation_messages(reservations: DataFrame) -> DataFrame:
    """Each reservation as one JSON object string in the feed's field names.

    Ids are JSON numbers, dates ``yyyy-MM-dd`` strings, NULL fields omitted."""
    fields = [F.col(ours).alias(theirs) for theirs, ours in MESSAGE_FIELDS]
    return reservations.select(F.to_json(F.struct(*fields), {"dateFormat": "yyyy-MM-dd"}).alias("value"))


# DuckDB reference SQL for the parser, over the raw table ``reservas_texto``.
# It splits lines with list functions rather than regular expressions, so it
# checks the Spark plan by a different route.
BLOCK_LINES_SQL = r"""
SELECT archivo, texto,
       list_filter(list_transform(string_split_regex(texto, '\r?\n'),
                                  lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                   lambda x: x <> '') AS l
FROM reservas_texto
"""

BLOCK_IS_VALID_SQL = r"""(len(l) IN (8, 9)
  AND regexp_full_match(l[1], '\*\*\* Reserva [0-9]+ \*\*\*')
  AND starts_with(l[2], 'ID Cliente:') AND starts_with(l[3], 'Fecha Llegada:')
  AND starts_with(l[4], 'Fecha Salida:') AND starts_with(l[5], 'Tipo Habitacion:')
  AND starts_with(l[6], 'Preferencias Comida:') AND starts_with(l[7], 'Id Habitacion:')
  AND starts_with(l[8], 'ID Restaurante:')
  AND (len(l) = 8 OR starts_with(l[9], 'Plato:')))"""

PARSED_RESERVATIONS_SQL = r"""
SELECT TRY_CAST(regexp_extract(l[1], '([0-9]+)', 1) AS BIGINT) AS reservation_id,
       CASE WHEN regexp_full_match(v2, '[+-]?[0-9]+') THEN TRY_CAST(v2 AS BIGINT) END AS customer_id,
       CASE WHEN regexp_full_match(v3, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v3 AS DATE) END AS arrival_date,
       CASE WHEN regexp_full_match(v4, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v4 AS DATE) END AS departure_date,
       CASE lower(strip_accents(regexp_replace(v5, '\s+', '', 'g')))
            WHEN 'estandar' THEN 'Estandar' WHEN 'deluxe' THEN 'Deluxe'
            WHEN 'economica' THEN 'Economica' ELSE v5 END AS room_type,
       CASE lower(nfc_normalize(regexp_replace(v6, '\s+', ' ', 'g')))
            WHEN 'ninguna' THEN 'Ninguna' WHEN 'vegetariano' THEN 'Vegetariano'
            WHEN 'vegano' THEN 'Vegano' WHEN 'sin gluten' THEN 'Sin gluten'
            WHEN 'sin lácteos' THEN 'Sin lácteos'
            ELSE regexp_replace(v6, '\s+', ' ', 'g') END AS meal_preference,
       CASE WHEN regexp_full_match(v7, '[+-]?[0-9]+') THEN TRY_CAST(v7 AS BIGINT) END AS room_id,
       CASE WHEN regexp_full_match(v8, '[+-]?[0-9]+') THEN TRY_CAST(v8 AS BIGINT) END AS restaurant_id,
       v9 AS dish_name,
       archivo AS source_file
FROM (
  SELECT *,
         regexp_replace(substr(l[2], strpos(l[2], ':') + 1), '^\s+|\s+$', '', 'g') AS v2,
         regexp_replace(substr(l[3], strpos(l[3], ':') + 1), '^\s+|\s+$', '', 'g') AS v3,
         regexp_replace(substr(l[4], strpos(l[4], ':') + 1), '^\s+|\s+$', '', 'g') AS v4,
         regexp_replace(substr(l[5], strpos(l[5], ':') + 1), '^\s+|\s+$', '', 'g') AS v5,
         regexp_replace(substr(l[6], strpos(l[6], ':') + 1), '^\s+|\s+$', '', 'g') AS v6,
         regexp_replace(substr(l[7], strpos(l[7], ':') + 1), '^\s+|\s+$', '', 'g') AS v7,
         regexp_replace(substr(l[8], strpos(l[8], ':') + 1), '^\s+|\s+$', '', 'g') AS v8,
         CASE WHEN len(l) = 9 THEN regexp_replace(substr(l[9], strpos(l[9], ':') + 1), '^\s+|\s+$', '', 'g') END AS v9
  FROM (""" + BLOCK_LINES_SQL + r""") lines
  WHERE """ + BLOCK_IS_VALID_SQL + r"""
) fields
"""

REJECTED_BLOCKS_SQL = ("SELECT archivo AS source_file, texto AS block FROM (" + BLOCK_LINES_SQL
                       + ") lines WHERE NOT " + BLOCK_IS_VALID_SQL)

RESERVATION_MESSAGES_SQL = r"""
SELECT to_json(struct_pack(ID_Reserva := reservation_id, ID_Cliente := customer_id,
       Fecha_Llegada := strftime(arrival_date, '%Y-%m-%d'), Fecha_Salida := strftime(departure_date, '%Y-%m-%d'),
       Tipo_Habitacion := room_type, Preferencias_Comida := meal_preference, ID_Habitacion := room_id,
       ID_Restaurante := restaurant_id, Nombre_Plato := dish_name))::VARCHAR AS value
FROM reservations
"""
