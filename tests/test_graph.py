"""Graph queries checked against brute force on small made-up graphs and on
the small tables."""

from collections import defaultdict
from itertools import combinations
from random import Random

from posada.operators.graph import menu_dish_components, dish_cooccurrence, resolve_edges
from posada.plans import ingest


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, d in edges:
        parent[find(("menu", m))] = find(("dish", d))
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    out = {}
    for members in groups.values():
        smallest = min(v[1] for v in members if v[0] == "menu")
        for v in members:
            out[v] = smallest
    return out


def test_components_match_union_find_on_a_path_graph(spark):
    edges = [(10, 1), (11, 1), (11, 2), (12, 2), (12, 3), (3, 3), (50, 7), (51, 8), (50, 8), (9, 20)]
    df = spark.createDataFrame(edges, "menu_id long, dish_id long")
    got = {(r.vertex_kind, r.vertex_id): r.component_id for r in menu_dish_components(df).collect()}
    assert got == union_find_components(edges)


def test_components_on_small_tables(spark, small_dir):
    edges = [(r.menu_id, r.dish_id) for r in ingest.resolve_menu_dish_edges(spark, small_dir).collect()]
    got = {(r.vertex_kind, r.vertex_id): r.component_id
           for r in ingest.menu_dish_components(spark, small_dir).collect()}
    assert got == union_find_components(edges)


def test_resolve_keeps_repeats_and_drops_dangling(spark):
    rel = spark.createDataFrame([(1, 1), (1, 1), (2, 9), (9, 1)], "menu_id long, dish_id long")
    menus = spark.createDataFrame([(1,), (1,), (2,)], "menu_id long")
    dishes = spark.createDataFrame([(1,), (2,)], "dish_id long")
    assert sorted(tuple(r) for r in resolve_edges(rel, menus, dishes).collect()) == [(1, 1), (1, 1)]


def test_cooccurrence_matches_brute_force(spark, small_dir):
    matches = ingest.match_menu_dishes(spark, small_dir)
    names_by_menu = defaultdict(set)
    for r in matches.select("menu_id", "name").collect():
        if r.name is not None:
            names_by_menu[r.menu_id].add(r.name)
    expected = defaultdict(int)
    for names in names_by_menu.values():
        for a, b in combinations(sorted(names), 2):
            expected[(a, b)] += 1
    got = {(r.name_a, r.name_b): r.menu_count for r in dish_cooccurrence(matches).collect()}
    assert got == dict(expected)


def test_dropped_relations_are_counted(spark):
    from posada.operators.graph import build_graph, dropped_relation_count

    rel = spark.createDataFrame([(1, 1), (1, 1), (2, 9), (9, 1)], "menu_id long, dish_id long")
    menus = spark.createDataFrame([(1,), (2,)], "menu_id long")
    dishes = spark.createDataFrame([(1,)], "dish_id long")
    g = build_graph(rel, menus, dishes)
    assert dropped_relation_count(rel, g.edges) == 2


def test_graph_load_reports_dropped_relations(spark, small_dir, workdir):
    from posada.plans.jobs import load_menu_dish_graph

    report = {r.item: r.row_count for r in load_menu_dish_graph(spark, small_dir, workdir).collect()}
    edges = ingest.resolve_menu_dish_edges(spark, small_dir).count()
    relations = spark.read.parquet(f"{small_dir}/relaciones.parquet").count()
    assert report["menu_dishes"] == edges and report["dropped_relations"] == relations - edges
    assert report["menus"] == ingest.typed_menus(spark, small_dir).count()


def test_components_of_long_chains(spark):
    """Chains of menus in an order that carries a small label only one step at a time."""
    worst = [1, *range(500, 1, -1)]
    shuffled = list(range(1000, 2000))
    Random(4).shuffle(shuffled)
    edges = [(menu, 10_000 * k + i) for k, chain in enumerate((worst, shuffled), 1)
             for i, pair in enumerate(zip(chain, chain[1:])) for menu in pair]
    got = menu_dish_components(spark.createDataFrame(edges, "menu_id long, dish_id long")).collect()
    assert {(r.vertex_kind, r.vertex_id): r.component_id for r in got} == union_find_components(edges)
