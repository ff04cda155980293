import unicodedata

from pyspark.sql import functions as F

from posada.functions.text import canonical_meal_preference, canonical_room_type, parse_decimal, parse_flag, parse_long


def values(spark, fn, items, dtype="string"):
    df = spark.createDataFrame([(v,) for v in items], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_room_types(spark):
    got = values(spark, canonical_room_type,
                 ["estandar", " Deluxe ", "ECONÓMICA", unicodedata.normalize("NFD", "Económica"), "Eco nomica",
                  "Suite ", None])
    assert got == ["Estandar", "Deluxe", "Economica", "Economica", "Economica", "Suite", None]


def test_meal_preferences_keep_accents_significant(spark):
    got = values(spark, canonical_meal_preference,
                 ["  sin   gluten ", "SIN LÁCTEOS", unicodedata.normalize("NFD", "sin lácteos"), "Sin lacteos",
                  "vegano", None])
    assert got == ["Sin gluten", "Sin lácteos", "Sin lácteos", "Sin lacteos", "Vegano", None]


def test_typed_parsers(spark):
    assert values(spark, parse_long, ["12", "-3", "1.0", " 4", "x", None]) == [12, -3, None, None, None, None]
    assert [str(x) if x is not None else None for x in values(spark, parse_decimal, ["12.5", "12,50", "7", "abc"])] \
        == ["12.50", None, "7.00", None]
    assert values(spark, parse_flag, ["True", " false ", "TRUE", "yes", None]) == [True, False, True, None, None]
