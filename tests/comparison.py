"""Helpers that compare Spark results with DuckDB reference results as
multisets of rows, with a relative tolerance for floating-point values."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

RAW_TABLES = ("reservas_texto", "clientes_stream", "menus_stream", "habitaciones", "hoteles", "empleados",
              "restaurantes", "menus", "platos", "relaciones", "lineas_reservas")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return ("j", json.dumps({k: _norm(x) for k, x in v.items()}, sort_keys=True, default=str))
    return v


def _key(row):
    return tuple((str(type(x)), str(x) if not isinstance(x, tuple) else str(x[0]) + (
        f"{x[1]:.6g}" if isinstance(x[1], float) else str(x[1]))) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[0] == b[0] == "n":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(spark_rows, ref_rows, json_columns=()) -> tuple[bool, str]:
    """Compare as multisets; returns (ok, message with a few differences)."""
    def prep(rows):
        out = []
        for r in rows:
            vals = list(r)
            for i in json_columns:
                vals[i] = json.loads(vals[i]) if vals[i] is not None else None
                if isinstance(vals[i], dict):
                    vals[i] = {k: x for k, x in vals[i].items() if x is not None}
            out.append(tuple(_norm(v) for v in vals))
        return sorted(out, key=_key)
    a, b = prep(spark_rows), prep(ref_rows)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        return False, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return True, "ok"
