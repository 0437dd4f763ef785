"""Rows spread over the cluster in ranges of a key, each range whole and in order."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F


def range_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_range(df: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: 0 for the smallest values of the numeric ``key``, then 1 and so on; NULL keys come last.

    There are as many ranges as shuffle partitions, of about equal row counts.
    Their bounds come from a quantile sketch of the key column alone.
    """
    n = range_count(df)
    bounds = df.select(key).approxQuantile(key, [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    splits = [float("-inf"), *sorted(set(bounds) or {0.0}), float("inf")]
    cut = Bucketizer(splits=splits, inputCol=key, outputCol=out, handleInvalid="keep").transform(df)
    return cut.withColumn(out, F.coalesce(F.col(out).cast("int"), F.lit(len(splits) - 1)))


def deal_out(df: DataFrame, range_col: str, *order) -> DataFrame:
    """One partition for each range, sorted by ``order``."""
    return df.repartitionById(range_count(df) + 2, F.col(range_col)).sortWithinPartitions(*order)
