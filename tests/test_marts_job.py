"""Marts written to a database and read back answer the questions exactly as
the direct queries do. The database is an embedded Derby in a scratch folder."""

import os

from posada.plans import analytics, jobs, marts


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_answers_from_database_match_direct_queries(spark, small_dir, workdir):
    url = f"jdbc:derby:{os.path.join(workdir, 'db')};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    built = jobs.load_marts(spark, small_dir, url, props, os.path.join(workdir, "lake", "reservations"))
    back = jobs.read_marts(spark, url, props)
    assert set(back) == set(marts.MART_TABLES.values())
    for table, df in built.items():
        assert rows(back[table]) == rows(df), table
    answers = jobs.answer_questions(back, spark, small_dir)
    assert rows(answers["common_meal_preferences"]) == rows(analytics.common_meal_preferences(spark, small_dir))
    assert rows(answers["priciest_restaurant"]) == rows(analytics.priciest_restaurant(spark, small_dir))
    assert rows(answers["avg_stay_length"]) == rows(analytics.avg_stay_length(spark, small_dir))
    assert rows(answers["peak_arrival_dates"]) == rows(analytics.peak_arrival_dates(spark, small_dir))
    assert rows(answers["avg_employees_by_hotel"]) == rows(analytics.avg_employees_by_hotel(spark, small_dir))
    assert rows(answers["menu_availability_ranking"]) == rows(analytics.menu_availability_ranking(spark, small_dir))
