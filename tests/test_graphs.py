from pyspark.sql import functions as F

from leadforge.operators.graphs import connected_components


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain).groupBy("component").count().collect()
    assert [tuple(r) for r in found] == [(0, 1001)]


def test_separate_groups_loops_and_nulls(spark):
    edges = spark.createDataFrame([(5, 3), (3, 5), (3, 9), (7, 7), (8, None), (20, 21)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges).collect())) == [(3, 3), (5, 3), (7, 7), (9, 3), (20, 20), (21, 20)]


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
