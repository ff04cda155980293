"""DuckDB reference SQL for checking the Spark queries.

The query constants live beside the code they check; this module supplies the
shared tables they read (parsed reservations, typed rooms, menus, dishes, the
graph) as common table expressions over the raw tables, so each check is one
self-contained statement."""

from __future__ import annotations

from posada.operators.corrections import CURRENT_RESERVATIONS_SQL
from posada.operators.entities import (
    LOCATED_RESERVATIONS_SQL,
    STAFF_LINKS_SQL,
    TYPED_DISHES_SQL,
    TYPED_MENUS_SQL,
    TYPED_ROOMS_SQL,
)
from posada.operators.graph import MATCHED_MENU_DISHES_SQL, RESOLVED_EDGES_SQL
from posada.operators.reservations import PARSED_RESERVATIONS_SQL

# Shared tables in dependency order. The typed menus are named menus_typed so
# that the raw table ``menus`` stays reachable.
SHARED_TABLES = (
    ("reservations", PARSED_RESERVATIONS_SQL),
    ("current_reservations", CURRENT_RESERVATIONS_SQL),
    ("rooms", TYPED_ROOMS_SQL),
    ("menus_typed", TYPED_MENUS_SQL),
    ("dishes", TYPED_DISHES_SQL),
    ("edges", RESOLVED_EDGES_SQL),
    ("matches", MATCHED_MENU_DISHES_SQL),
    ("staff_links", STAFF_LINKS_SQL),
    ("located", LOCATED_RESERVATIONS_SQL),
)


def with_shared_tables(query: str) -> str:
    """Prefix ``query`` with the shared tables as common table expressions; it may
    have some of its own."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in SHARED_TABLES)
    own = query.strip()
    return f"WITH {ctes},\n{own[5:]}" if own.startswith("WITH ") else f"WITH {ctes}\n{query}"
