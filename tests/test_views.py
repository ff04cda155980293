from posada.plans.jobs import VIEW_DEFINITIONS, as_json_rows, transformation_view_rows, transformation_views


def test_fifteen_views_and_their_union(spark, small_dir):
    views = transformation_views(spark, small_dir)
    assert len(views) == 15
    for name, _, cols in VIEW_DEFINITIONS:
        assert tuple(views[name].columns) == cols
    one_scan = transformation_view_rows(spark, small_dir)
    per_view = as_json_rows(views, "view")
    assert one_scan.exceptAll(per_view).count() == 0 and per_view.exceptAll(one_scan).count() == 0
