import os

from posada.__main__ import main, resolve
from posada.plans import analytics


def test_resolve_and_write(spark, small_dir, workdir):
    assert resolve("analytics.common_meal_preferences") is analytics.common_meal_preferences
    out = os.path.join(workdir, "prefs")
    main(["analytics.common_meal_preferences", "--raw", small_dir, "--out", out])
    expected = analytics.common_meal_preferences(spark, small_dir).collect()
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, expected))


def test_typed_lake_option(spark, small_dir, workdir):
    from posada.plans.jobs import land_typed_tables
    from posada.plans.tables import TYPED_LAKE_OPTION

    lake, out = os.path.join(workdir, "typed"), os.path.join(workdir, "prefs")
    land_typed_tables(spark, small_dir, lake).collect()
    try:
        main(["analytics.common_meal_preferences", "--raw", small_dir, "--typed-lake", lake, "--out", out])
        assert spark.conf.get(TYPED_LAKE_OPTION) == lake
    finally:
        spark.conf.unset(TYPED_LAKE_OPTION)
    expected = analytics.common_meal_preferences(spark, small_dir).collect()
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, expected))
