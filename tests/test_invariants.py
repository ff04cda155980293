"""Totals that must agree between queries, checked on the odd tables."""

from pyspark.sql import functions as F

from posada.plans import analytics, ingest, kpis, marts, quality


def total(df, column):
    return df.agg(F.sum(column)).collect()[0][0]


def test_preference_counts_sum_to_reservations(spark, odd_dir):
    n = ingest.reservations(spark, odd_dir).count()
    assert total(analytics.common_meal_preferences(spark, odd_dir), "reservation_count") == n
    assert total(analytics.seasonal_preferences(spark, odd_dir), "reservation_count") == n


def test_peak_dates_equal_daily_arrivals_without_null(spark, odd_dir):
    peak = {tuple(r) for r in analytics.peak_arrival_dates(spark, odd_dir).collect()}
    daily = {tuple(r) for r in marts.arrivals_per_date(spark, odd_dir).collect() if r.arrival_date is not None}
    assert peak == daily


def test_nightly_occupancy_sums_to_positive_nights(spark, odd_dir):
    res = ingest.reservations(spark, odd_dir)
    nights = res.select(F.datediff("departure_date", "arrival_date").alias("n")).filter("n > 0")
    assert total(analytics.nightly_occupancy(spark, odd_dir), "active_stays") == total(nights, "n")
    by_month = kpis.hotel_month_kpis(spark, odd_dir)
    located_nights = (res.join(ingest.typed_rooms(spark, odd_dir).filter("hotel_id IS NOT NULL"), "room_id")
                      .select(F.datediff("departure_date", "arrival_date").alias("n")).filter("n > 0"))
    assert total(by_month, "occupied_nights") == total(located_nights, "n")


def test_stay_length_shares_sum_to_one(spark, odd_dir):
    assert abs(total(kpis.length_of_stay_distribution(spark, odd_dir), "share") - 1.0) < 1e-9


def test_dangling_report_has_three_kinds(spark, odd_dir):
    kinds = sorted(r.reference_kind for r in quality.dangling_reference_report(spark, odd_dir).collect())
    assert kinds == ["customer", "restaurant", "room"]


def test_lift_shares_sum_to_one_per_restaurant(spark, odd_dir):
    shares = kpis.preference_restaurant_lift(spark, odd_dir).groupBy("restaurant_id").agg(F.sum("share").alias("s"))
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares.collect())
