"""Operator behaviour on small hand-built tables."""

from pyspark.sql import functions as F

from conftest import as_bag
from feedlens.operators.aggregates import top_n_per_group
from feedlens.operators.joins import inner_join, left_join
from feedlens.plans.analytics import top_posters_by_followers


def test_left_join_bag_semantics_and_null_keys(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d"), (3, "e")],
                                 "ind int, x string")
    right = spark.createDataFrame([(1, "p"), (1, "q"), (None, "n"), (3, None)], "ind int, y string")
    got = as_bag(left_join(left, right).collect())
    assert got == as_bag([(1, "a", "p"), (1, "a", "q"), (1, "b", "p"), (1, "b", "q"), (2, "c", None),
                          (None, "d", None), (None, "d", None), (3, "e", None)])
    assert as_bag(inner_join(left, right).collect()) == as_bag(
        [(1, "a", "p"), (1, "a", "q"), (1, "b", "p"), (1, "b", "q"), (3, "e", None)])


def test_null_keys_are_spread_over_reducers(spark):
    rows = [(None, f"r{i}") for i in range(2000)] + [(i, f"k{i}") for i in range(100)]
    left = spark.createDataFrame(rows, "ind int, x string").repartition(4)
    right = spark.createDataFrame([(i, i) for i in range(100)], "ind int, y int")
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # force a shuffle join
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = left_join(left, right).withColumn("p", F.spark_partition_id())
        per_partition = joined.where(F.col("ind").isNull()).groupBy("p").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(per_partition) >= 4 and max(r["count"] for r in per_partition) < 2000 * 0.5


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([("A", "x", 5), ("A", "y", 5), ("A", "z", 1), (None, "x", 2), (None, None, 2),
                                ("B", "x", 3), ("B", "y", 2), ("B", "z", 1)], "country string, cat string, c long")
    top1 = as_bag(top_n_per_group(df, ["country"], F.desc("c"), 1).collect())
    assert top1 == as_bag([("A", "x", 5), ("A", "y", 5), (None, "x", 2), (None, None, 2), ("B", "x", 3)])
    top2 = top_n_per_group(df, ["country"], F.desc("c"), 2).where(F.col("country") == "B").count()
    assert top2 == 2


def test_top_posters_keep_boundary_ties(spark):
    pins = spark.createDataFrame([("a", 10), ("a", 3), ("b", 7), ("c", 7), ("d", 7), ("e", 1), ("f", None),
                                  (None, 99)], "poster_name string, follower_count int")
    got = {r["poster_name"]: (r["max_follower_count"], r["posts"], r["rank"])
           for r in top_posters_by_followers(pins, k=2).collect()}
    assert got == {"a": (10, 2, 1), "b": (7, 1, 2), "c": (7, 1, 2), "d": (7, 1, 2)}
