"""Dish recommendations. All rows are made up for the tests."""

import datetime as dt
import random

import pytest

from posada.operators import recommendations as rec
from posada.plans.recommendations import recommend_dishes_to_guests

BOOKINGS = ("reservation_id long, customer_id long, arrival_date date, restaurant_id long, meal_preference string, "
            "dish_name string")
MATCHES = "restaurant_id long, available boolean, name string, ingredients string, allergens string"


def test_unsuitable_and_unavailable_dishes_are_left_out(spark):
    rows = [(1, True, "stew", "Pollo , arroz", None), (1, True, "salad", "tomate", ""), (1, False, "soup", "ajo", None),
            (1, True, "rice", "arroz", None), (1, True, "rice", "arroz", "Gluten"), (2, True, "cake", None, "lácteos"),
            (None, True, "salad", "tomate", None)]
    found = {}
    for r in rec.suitable_dishes(spark.createDataFrame(rows, MATCHES)).collect():
        found.setdefault((r.restaurant_id, r.dish_name), set()).add(r.preference)
    everyone = set(rec.AVOIDED_FOODS)
    assert found == {(1, "stew"): everyone - {"Vegetariano", "Vegano"}, (1, "salad"): everyone,
                     (1, "rice"): everyone - {"Sin gluten"}, (2, "cake"): everyone - {"Vegano", "Sin lácteos"}}


@pytest.mark.parametrize("weight", [1.0, 40.0])
def test_best_dishes_equal_a_ranking_of_all(spark, weight):
    rng = random.Random(4)
    kinds, dishes = ["Ninguna", "Vegano"], [f"dish{k}" for k in range(12)]
    bookings = [(k, g := rng.randrange(25), dt.date(2024, 1, 1) + dt.timedelta(k), rng.randrange(3), kinds[g % 2],
                 rng.choice([None, *dishes[:3] * 3, *dishes])) for k in range(300)]
    bookings.append((999, 77, None, 1, "unknown", None))
    suitable = [(r, p, d) for r in range(3) for p in kinds for d in dishes if rng.random() < 0.6]
    counts = rec.count_bookings(spark.createDataFrame(bookings, BOOKINGS)).persist()
    guests = rec.describe_guests(counts, spark.createDataFrame([(0, "Vegano"), (2, None)], "customer_id long, dietary_preference string"))
    popularity = rec.dish_popularity_by_preference(counts, guests)
    got = {}
    for r in rec.recommend_dishes(counts, guests, popularity, spark.createDataFrame(
            suitable, "restaurant_id long, preference string, dish_name string"), weight, 4).orderBy("place").collect():
        got.setdefault(r.customer_id, []).append((r.dish_name, r.own_orders, pytest.approx(r.score)))

    own = {g: [b[5] for b in bookings if b[1] == g and b[5]] for g in {b[1] for b in bookings}}
    preference = {g: "Vegano" if g == 0 or g % 2 and g != 77 else "Ninguna" for g in own}
    expected = {}
    for g, booked in own.items():
        like = [own[o] for o in own if own[o] and preference[o] == preference[g]]
        restaurant = [b[3] for b in bookings if b[1] == g][-1]
        scores = [((booked.count(d) + weight * sum(x.count(d) / len(x) for x in like) / len(like)) / (len(booked) + weight), d)
                  for r, p, d in suitable if (r, p) == (restaurant, preference[g])]
        expected[g] = [(d, booked.count(d), s) for s, d in sorted(scores, key=lambda x: (-round(x[0], 12), x[1]))[:4]]
    assert got == expected


def test_own_bookings_count_more_where_guests_have_habits(spark):
    def weight(habit):
        rng = random.Random(5)
        rows = [(k, k % 40, None, 1, "Ninguna", f"d{k % 40 % 20 if rng.random() < habit else rng.randrange(20)}") for k in range(800)]
        counts = rec.count_bookings(spark.createDataFrame(rows, BOOKINGS))
        guests = rec.describe_guests(counts, spark.createDataFrame([], "customer_id long, dietary_preference string"))
        return rec.weight_of_others(guests, rec.dish_popularity_by_preference(counts, guests))
    assert weight(0.9) < 2 < 50 < weight(0.0)


def test_recommendations_on_odd_tables(spark, odd_dir):
    rows = recommend_dishes_to_guests(spark, odd_dir).collect()
    assert rows and len({(r.customer_id, r.place) for r in rows}) == len({(r.customer_id, r.dish_name) for r in rows}) == len(rows)
    assert max(r.place for r in rows) == 5 and all(0 <= r.score <= 1 for r in rows)
