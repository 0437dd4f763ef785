"""Aggregates beyond a single built-in call: exact medians and top-n per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _null_safe(keys: list[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def exact_median(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Exact median of ``value`` per group, NULLs skipped; mean of the middle pair for even counts.

    No task ever holds a whole group:

    1. rows are counted per (group, value) with map-side partial aggregation,
       so only distinct pairs travel through the shuffle;
    2. values are cut into ordered slices by magnitude (see
       :func:`feedlens.operators.ordered.magnitude_slice`); each (group, slice)
       is ordered in its own task to give running counts within the slice;
    3. a small table with one row per (group, slice) gives each slice's offset
       within its group, turning running counts into ranks; one aggregation
       then reads off the values at the middle rank(s).

    A group whose values are all NULL still gets a row, with a NULL median.
    """
    from feedlens.operators.ordered import magnitude_slice

    v = F.col(value)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c")) \
        .withColumn("__slice", F.when(v.isNotNull(), magnitude_slice(v))) \
        .withColumn("__cv", F.when(v.isNotNull(), F.col("__c")).otherwise(F.lit(0)))
    in_slice = Window.partitionBy(*keys, "__slice")
    local = counts.withColumn("__lhi", F.sum("__cv").over(
        in_slice.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .withColumn("__sc", F.sum("__cv").over(in_slice))
    # One row per (group, slice): offsets of slices within their group, and group sizes.
    totals = local.groupBy(*keys, "__slice").agg(F.first("__sc").alias("__sc"))
    upto = Window.partitionBy(*keys).orderBy(F.col("__slice").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.withColumn("__before", F.sum("__sc").over(upto) - F.col("__sc")) \
        .withColumn("__n", F.sum("__sc").over(Window.partitionBy(*keys))).drop("__sc").alias("o")
    joined = local.alias("l").join(offsets, _null_safe([*keys, "__slice"], "l", "o"))
    hi = F.col("o.__before") + F.col("l.__lhi")
    lo = hi - F.col("l.__cv") + 1
    n = F.col("o.__n")

    def at(rank: Column) -> Column:
        picked = F.when(v.isNotNull() & (lo <= rank) & (rank <= hi), F.col(f"l.{value}"))
        return F.max(picked).cast("double")  # widened first: two large values must not overflow

    median = (at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2
    return joined.groupBy(*[F.col(f"l.{k}").alias(k) for k in keys]).agg(median.alias(alias))


def top_n_per_group(df: DataFrame, group: list[str], order: Column, n: int = 1,
                    rank_alias: str | None = None) -> DataFrame:
    """Rows ranked ``n`` or better within their group, ties all kept.

    Rank is 1 plus the number of rows of the group strictly ahead in ``order``.
    Meant for already-aggregated input, where a group holds few rows.
    """
    w = Window.partitionBy(*group).orderBy(order)
    ranked = df.withColumn("__rank", F.rank().over(w))
    kept = ranked.where(F.col("__rank") <= n)
    return kept.withColumnRenamed("__rank", rank_alias) if rank_alias else kept.drop("__rank")


def row_digest(df: DataFrame, columns=None) -> Column:
    """SHA-256 of a row's values (NULL distinct from empty text), for grouping equal rows.

    Grouping on the 32-byte digest instead of every column keeps wide rows,
    such as long descriptions, out of the shuffle.
    """
    cols = columns or df.columns
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)
