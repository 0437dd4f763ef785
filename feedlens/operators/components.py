"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedlens.sources.lake import save_table


def connected(edges: DataFrame, stage: str) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``a``, ``b``); a component is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., which
    reach stars in a logarithmic number of rounds also on long chains. Each
    round is stored under ``stage``, so a lost executor costs one round at most.
    """
    spark = edges.sparkSession
    now = save_table(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a <> b").distinct(), f"{stage}/round-0")

    def content(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    seen, turn, unchanged = content(now), 0, 0
    while unchanged < 2:  # one step may find nothing to do where the other still does
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        if turn % 2:
            # Every edge leads from a node to a smaller one; its smaller neighbours move to the smallest.
            low = now.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
            moved = now.join(low, F.col("a") == F.col("u"))
            large = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b") \
                .union(low.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()
        turn += 1
        now = save_table(large, f"{stage}/round-{turn}")
        before, seen = seen, content(now)
        unchanged = unchanged + 1 if seen == before else 0
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(now.select("b", "b").distinct())
