"""Approximate queries stay within their stated error bounds."""

import math

from posada.plans import analytics, approx, marts
from posada.plans.tables import HotelTables


def test_distinct_guests_within_five_percent(spark, odd_dir):
    from pyspark.sql import functions as F
    res = HotelTables(spark, odd_dir).reservations().filter("arrival_date IS NOT NULL AND customer_id IS NOT NULL")
    exact = {r.m: r.n for r in res.groupBy(F.trunc("arrival_date", "month").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r.month: r.guests for r in approx.approx_distinct_guests_per_month(spark, odd_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - n) <= 0.05 * n and got[m] >= 1 for m, n in exact.items())


def _rank_ok(sorted_values, value, q, slack):
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= slack * n + 1 for r in ranks)


def test_rate_quartiles_are_rates_of_the_right_rank(spark, odd_dir):
    rooms = HotelTables(spark, odd_dir).rooms().filter("hotel_id IS NOT NULL AND nightly_rate IS NOT NULL")
    by_hotel = {}
    for r in rooms.collect():
        by_hotel.setdefault(r.hotel_id, []).append(r.nightly_rate)
    for row in approx.approx_rate_quartiles_by_hotel(spark, odd_dir).collect():
        values = sorted(by_hotel[row.hotel_id])
        assert row.room_count == len(values)
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _rank_ok(values, v, q, 0.01)


def test_stay_percentiles(spark, odd_dir):
    stays = sorted(r.stay_nights for r in marts.mart_reservation_patterns(spark, odd_dir)
                   .filter("stay_nights > 0").select("stay_nights").collect())
    row = approx.approx_stay_length_percentiles(spark, odd_dir).collect()[0]
    assert row.stays == len(stays)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert _rank_ok(stays, v, q, 0.005)


def test_top_dish_names_are_the_heaviest(spark, odd_dir):
    exact = {r.name: r.listing_count for r in analytics.dish_popularity(spark, odd_dir).collect()}
    got = {r.name: r.listing_count for r in approx.approx_top_dish_names(spark, odd_dir).collect()}
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert len(got) == 20 and all(exact[n] == c and c >= twentieth for n, c in got.items())
