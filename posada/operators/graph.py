"""The menu-dish property graph: Menu -CONTAINS-> Dish, held as two vertex
DataFrames and one edge DataFrame, with the graph queries as joins.

A graph database would answer a one-hop match by walking pointers; here every
hop is an equi-join, so Spark can shuffle, broadcast or split skewed keys as
the data requires.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posada.operators.components import connected_components

MATCH_COLUMNS = ("menu_id", "price", "available", "restaurant_id",
                 "dish_id", "name", "ingredients", "allergens")


@dataclass
class MenuDishGraph:
    menus: DataFrame   # menu_id, price, available, restaurant_id
    dishes: DataFrame  # dish_id, name, ingredients, allergens
    edges: DataFrame   # menu_id, dish_id


def resolve_edges(relations: DataFrame, menus: DataFrame, dishes: DataFrame) -> DataFrame:
    """Relations whose menu and dish both exist, one edge per relation row.

    Semi joins never multiply a row, so a menu id with several vertex rows
    still gives one edge, and a repeated relation gives two."""
    return (relations.select("menu_id", "dish_id")
            .join(menus.select("menu_id"), "menu_id", "left_semi")
            .join(dishes.select("dish_id"), "dish_id", "left_semi")
            .select("menu_id", "dish_id"))


def build_graph(relations: DataFrame, menus: DataFrame, dishes: DataFrame) -> MenuDishGraph:
    """Vertices, one per typed row, and the resolved edges."""
    return MenuDishGraph(menus=menus, dishes=dishes, edges=resolve_edges(relations, menus, dishes))


def dropped_relation_count(relations: DataFrame, edges: DataFrame) -> int:
    """How many relation rows did not become edges (runs two counts)."""
    return relations.count() - edges.count()


def match_menu_dishes(edges: DataFrame, menus: DataFrame, dishes: DataFrame) -> DataFrame:
    """One row per (edge, menu row, dish row): the one-hop match
    ``(m:Menu)-[:CONTAINS]->(p:Dish)``. Vertices without edges are absent."""
    return (edges.select("menu_id", "dish_id")
            .join(menus, "menu_id")
            .join(dishes, "dish_id")
            .select(*MATCH_COLUMNS))


def dish_cooccurrence(matches: DataFrame) -> DataFrame:
    """Per unordered pair of different dish names, the number of menus listing
    both. Names are deduplicated per menu first, so the self join sees each
    (menu, name) once and emits only pairs that share a menu."""
    listed = (matches.filter(F.col("name").isNotNull())
              .select("menu_id", "name").distinct())
    a = listed.select("menu_id", F.col("name").alias("name_a"))
    b = listed.select("menu_id", F.col("name").alias("name_b"))
    return (a.join(b, "menu_id")
            .filter(F.col("name_a") < F.col("name_b"))
            .groupBy("name_a", "name_b")
            .agg(F.count(F.lit(1)).alias("menu_count")))


def menu_dish_components(edges: DataFrame) -> DataFrame:
    """Connected components of the bipartite menu-dish graph: every vertex gets
    the smallest menu id of its component, however long its paths are.

    Output: vertex_kind ('menu' or 'dish'), vertex_id, component_id."""
    # Menus sort before dishes, so the least vertex of a component is a menu.
    menu = F.struct(F.lit(0).alias("kind"), F.col("menu_id").alias("id"))
    dish = F.struct(F.lit(1).alias("kind"), F.col("dish_id").alias("id"))
    labels = connected_components(edges.select(menu.alias("a"), dish.alias("b")))
    return labels.select(F.when(F.col("vertex.kind") == 0, "menu").otherwise("dish").alias("vertex_kind"),
                         F.col("vertex.id").alias("vertex_id"), F.col("component.id").alias("component_id"))


# DuckDB reference SQL for the graph tables, over the typed tables.
RESOLVED_EDGES_SQL = r"""
SELECT id_menu AS menu_id, id_plato AS dish_id FROM relaciones
WHERE id_menu IN (SELECT menu_id FROM menus_typed) AND id_plato IN (SELECT dish_id FROM dishes)
"""

MATCHED_MENU_DISHES_SQL = r"""
SELECT e.menu_id, m.price, m.available, m.restaurant_id, e.dish_id, d.name, d.ingredients, d.allergens
FROM edges e JOIN menus_typed m ON e.menu_id = m.menu_id JOIN dishes d ON e.dish_id = d.dish_id
"""

DISH_COOCCURRENCE_SQL = r"""
SELECT a.name AS name_a, b.name AS name_b, count(*) AS menu_count
FROM (SELECT DISTINCT menu_id, name FROM matches WHERE name IS NOT NULL) a
JOIN (SELECT DISTINCT menu_id, name FROM matches WHERE name IS NOT NULL) b
  ON a.menu_id = b.menu_id AND a.name < b.name
GROUP BY 1, 2
"""
