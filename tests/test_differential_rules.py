"""Column rules against plain-Python statements of the same rules, on
randomly generated inputs (made up for the test, seeded)."""

import random
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from posada.functions.text import MEAL_PREFERENCES, canonical_meal_preference, canonical_room_type
from posada.operators.lines import count_by_field


def test_third_field_count_matches_split_rule(spark):
    rng = random.Random(3)
    pieces = ["R1", "C7", "2024-01-05", " 2024-02-01 ", "", '"a,b"', "Deluxe", "fecha_llegada"]
    lines = [",".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) + "," * rng.randint(0, 3)
             for _ in range(500)]
    expected = Counter()
    for line in lines:
        fields = line.rstrip(",").split(",")
        if len(fields) >= 3:
            expected[fields[2]] += 1
    df = spark.createDataFrame([(x,) for x in lines], "linea string")
    assert {r.field: r.line_count for r in count_by_field(df).collect()} == dict(expected)


def vary(rng, text):
    text = "".join(c.upper() if rng.random() < 0.3 else c for c in text)
    if rng.random() < 0.5:
        text = unicodedata.normalize("NFD", text)
    text = text.replace(" ", " " * rng.randint(1, 3))
    return " " * rng.randint(0, 2) + text + " " * rng.randint(0, 2)


def test_meal_preferences_match_nfc_casefold(spark):
    rng = random.Random(5)
    variants = [vary(rng, rng.choice(MEAL_PREFERENCES + ("Sin lacteos", "Sin  lácteos x", "Kosher")))
                for _ in range(400)]
    canon = {unicodedata.normalize("NFC", p).casefold(): p for p in MEAL_PREFERENCES}

    def rule(v):
        collapsed = " ".join(v.split())
        return canon.get(unicodedata.normalize("NFC", collapsed).casefold(), collapsed)

    df = spark.createDataFrame([(v,) for v in variants], "v string")
    got = [r[0] for r in df.select(canonical_meal_preference(F.col("v"))).collect()]
    for v, g in zip(variants, got):
        expected = rule(v)
        if expected in MEAL_PREFERENCES:
            assert g == expected, repr(v)
        else:
            assert unicodedata.normalize("NFC", g) == unicodedata.normalize("NFC", expected), repr(v)


def test_room_types_match_accent_free_rule(spark):
    rng = random.Random(9)
    names = ("Estandar", "Deluxe", "Economica", "Económica", "Suite", "Eco nomica")
    variants = [vary(rng, rng.choice(names)) for _ in range(300)]

    def rule(v):
        key = "".join(c for c in unicodedata.normalize("NFD", "".join(v.split()))
                      if not unicodedata.combining(c)).casefold()
        return {"estandar": "Estandar", "deluxe": "Deluxe", "economica": "Economica"}.get(key, v.strip())

    df = spark.createDataFrame([(v,) for v in variants], "v string")
    got = [r[0] for r in df.select(canonical_room_type(F.col("v"))).collect()]
    assert got == [rule(v) for v in variants]
