from pyspark.sql import functions as F

from posada.operators.lines import count_by_field
from posada.operators.serial import assign_serial_keys


def test_third_field_edge_cases(spark):
    lines = ["a,b,", "a,b,,d", "a,b,c,,", "", "r,c, 2024-01-01 ,x", "h1,h2,fecha_llegada,tipo,noches", "a,b,c"]
    df = spark.createDataFrame([(x,) for x in lines], "linea string")
    got = {r.field: r.line_count for r in count_by_field(df).collect()}
    assert got == {"": 1, "c": 2, " 2024-01-01 ": 1, "fecha_llegada": 1}


def test_serials_are_dense_and_independent_of_partitioning(spark):
    ids = [5, 900, 17, 3, 44, 1000, 2, 61, 8, 77, 150, 31]
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    expected = {k: i + 1 for i, k in enumerate(sorted(ids))}
    for layout in (df.repartition(1), df.repartition(7), df.orderBy(F.rand(3))):
        got = {r.k: r.serial_id for r in assign_serial_keys(layout, "k", ranges=4).collect()}
        assert got == expected
    shifted = {r.k: r.serial_id for r in assign_serial_keys(df, "k", start=100, ranges=3).collect()}
    assert shifted == {k: v + 99 for k, v in expected.items()}
