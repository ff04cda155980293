"""Queries read landed typed tables when the session names a typed lake, and
give the same answers as from the raw tables."""

import pytest

from posada.plans import analytics, ingest, kpis, marts, quality
from posada.plans.jobs import land_typed_tables
from posada.plans.tables import TYPED_LAKE_OPTION

QUERIES = [analytics.common_meal_preferences, analytics.booked_revenue, analytics.availability_discrepancies,
           marts.mart_reservation_patterns, kpis.hotel_month_kpis, quality.duplicate_reservation_report,
           ingest.reservation_block_rejects, ingest.match_menu_dishes, marts.employees_per_hotel]


def test_typed_lake_gives_the_same_answers(spark, odd_dir, small_dir, workdir):
    report = {r.table: r.row_count for r in land_typed_tables(spark, odd_dir, workdir).collect()}
    assert report["reservations"] + report["reservation_rejects"] == \
        spark.read.parquet(f"{odd_dir}/reservas_texto.parquet").count()
    from_raw = [sorted(map(tuple, q(spark, odd_dir).collect()), key=str) for q in QUERIES]
    spark.conf.set(TYPED_LAKE_OPTION, workdir)
    try:
        plan = analytics.common_meal_preferences(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
        assert "reservas_texto" not in plan
        from_lake = [sorted(map(tuple, q(spark, odd_dir).collect()), key=str) for q in QUERIES]
        with pytest.raises(ValueError, match="was landed from"):
            analytics.common_meal_preferences(spark, small_dir)
    finally:
        spark.conf.unset(TYPED_LAKE_OPTION)
    assert from_lake == from_raw
