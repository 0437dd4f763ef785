"""Positional access and repeatable sampling over distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens.operators.ordered import add_slice, default_slices, with_position
from feedlens.sources.lake import save_table
from feedlens.workspace import run_folder


def rows_at_offset(df: DataFrame, order: str, offset: int, count: int) -> DataFrame:
    """Rows at 0-based positions ``offset`` .. ``offset + count - 1`` of ``df`` ordered by ``order``.

    ``order`` must be unique. Rows are counted by slices of ``order``, and only
    the slices that hold the wanted positions are read in full and sorted.
    """
    cut = add_slice(df, order, default_slices(df))
    held = cut.groupBy("__slice").agg(F.count(F.lit(1)).alias("n")).orderBy("__slice").collect()  # one row a slice
    before, wanted, skipped = 0, [], 0
    for s in held:
        if before < offset + count and before + s["n"] > offset:
            wanted.append(s["__slice"])
        elif before < offset:
            skipped += s["n"]
        before += s["n"]
    return cut.where(F.col("__slice").isin(wanted)).orderBy(order).offset(offset - skipped).limit(count).drop("__slice") \
        if wanted else df.limit(0)


def aligned_draws(spark: SparkSession, pins: DataFrame, others: dict[str, DataFrame], n: int, seed: int,
                  pin_key: str = "index", key: str = "ind") -> DataFrame:
    """``n`` seeded draws with replacement of pin rows, with the other entities' rows of each drawn key.

    Draw ``i`` picks the pin at position ``hash(seed, i) mod N`` of the pins
    ordered by key: a fixed function of (seed, i), so every layout gives the
    same draws. The other entities join on the drawn key, so samples still join.
    The pins are read once, for their keys, which are stored.
    """
    keys = save_table(pins.select(F.col(pin_key).alias(key)), run_folder(spark, "aligned_draws"))
    positioned = with_position(keys, key)
    total = positioned.agg(F.count(F.lit(1))).scalar()
    draws = spark.range(n).select(
        F.col("id").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), total).alias("position"))
    picked = draws.join(positioned, "position").select("draw", F.col(key).cast("long").alias(key))
    out = picked.select("draw", F.lit("pin").alias("entity"), key)
    for entity, table in others.items():
        keys = table.select(F.col(key).cast("long").alias(key)).where(F.col(key).isNotNull())
        out = out.unionByName(picked.join(keys, key).select("draw", F.lit(entity).alias("entity"), key))
    return out


def bernoulli_by_hash(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, by a hash of the seed, its position and content.

    The position is the row's file and row index, so the decision does not
    depend on task layout and needs no shuffle.
    """
    pos = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    h = F.xxhash64(F.lit(seed), *pos, *[F.col(c) for c in df.columns])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < fraction)
