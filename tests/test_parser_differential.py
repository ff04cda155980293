"""The Spark parser against a plain-Python reading of the block rules, on a
few hundred randomly mutated blocks (made up for the test, seeded)."""

import random

from posada.operators.reservations import classify_blocks

LABELS = ["ID Cliente", "Fecha Llegada", "Fecha Salida", "Tipo Habitacion", "Preferencias Comida",
          "Id Habitacion", "ID Restaurante"]


def make_block(rng):
    values = [str(rng.randint(1, 999)), "2024-0%d-1%d" % (rng.randint(1, 9), rng.randint(0, 9)),
              rng.choice(["2024-02-30", "2024-03-05", "05/03/2024"]), rng.choice(["Deluxe", " estandar ", "X"]),
              rng.choice(["Vegano", "sin  gluten", "Otro"]), rng.choice(["12", "-4", "a1"]), str(rng.randint(1, 50))]
    lines = [f"*** Reserva {rng.choice([str(rng.randint(1, 99999)), 'X9'])} ***"]
    lines += [f"{label}:{rng.choice(['', ' ', '  '])}{value}{rng.choice(['', ' ', '\t'])}"
              for label, value in zip(LABELS, values)]
    if rng.random() < 0.6:
        lines.append("Plato: " + rng.choice(["Paella", "Arroz: especial", " Flan "]))
    mutation = rng.random()
    if mutation < 0.15:
        del lines[rng.randrange(1, len(lines))]
    elif mutation < 0.25:
        i = rng.randrange(1, len(lines))
        lines.insert(i, lines[i])
    elif mutation < 0.35:
        i = rng.randrange(1, len(lines) - 1)
        lines[i], lines[i + 1] = lines[i + 1], lines[i]
    elif mutation < 0.4:
        lines.append("Nota: extra")
    out = []
    for line in lines:
        out.append(rng.choice(["", " "]) + line)
        if rng.random() < 0.2:
            out.append(rng.choice(["", "   ", "\t"]))
    eol = rng.choice(["\n", "\r\n"])
    return eol.join(out) + eol * rng.randint(1, 3)


def python_reading(text):
    lines = [line.strip() for line in text.replace("\r\n", "\n").split("\n")]
    lines = [line for line in lines if line]
    ok = (len(lines) in (8, 9) and lines[0].startswith("*** Reserva ") and lines[0].endswith(" ***")
          and lines[0][len("*** Reserva "):-4].isdigit()
          and all(lines[i + 1].startswith(label + ":") for i, label in enumerate(LABELS))
          and (len(lines) == 8 or lines[8].startswith("Plato:")))
    if not ok:
        return False, None
    values = [line.split(":", 1)[1].strip() for line in lines[1:]]
    return True, values


def test_parser_agrees_with_plain_reading(spark):
    rng = random.Random(20240130)
    texts = [make_block(rng) for _ in range(400)]
    df = spark.createDataFrame([(f"f{i}.txt", t) for i, t in enumerate(texts)], "archivo string, texto string")
    got = {r.source_file: r for r in classify_blocks(df).collect()}
    valid_seen = 0
    for i, text in enumerate(texts):
        ok, values = python_reading(text)
        row = got[f"f{i}.txt"]
        assert row.is_valid == ok, repr(text)
        if ok:
            valid_seen += 1
            assert row.room_type == ({"deluxe": "Deluxe", "estandar": "Estandar"}.get(values[3].lower(), values[3]))
            assert row.dish_name == (values[7] if len(values) == 8 else None), repr(text)
            assert row.customer_id == int(values[0])
            assert row.room_id == (int(values[5]) if values[5].lstrip("-").isdigit() else None)
    assert 100 < valid_seen < 400
