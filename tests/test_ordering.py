from pyspark.sql import functions as F

from panelcast.operators.ordering import ordered_position


def test_positions_are_a_total_order(spark):
    rows = [(i % 7, f"n{i:03d}") for i in range(500)]
    df = spark.createDataFrame(rows, "v int, name string").repartition(5)
    got = ordered_position(df, [F.col("v").desc(), F.col("name").asc()], partitions=6).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    by_pos = sorted(got, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, 501))
    assert [(r["v"], r["name"]) for r in by_pos] == expected
