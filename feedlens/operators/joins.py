"""Equi-joins on the posting-event key with bag semantics.

A key seen m times on the left and n times on the right gives m*n rows;
NULL keys never match. Left rows whose key is NULL cannot match anything, yet
a plain hash join sends every one of them to the same reducer. They are given
a spread, never-matching substitute key instead, so a feed with many NULL keys
does not turn into one straggler task. Hot non-NULL keys are split at run time
by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Substitute keys for NULL-key rows lie above every INT key, spread over 2^20 values.
_SPREAD_BASE = 1 << 40
_SPREAD_WIDTH = 1 << 20


def _spread_key(df: DataFrame, key: str):
    # Deterministic per input split and row content, so a retried task sends
    # every row to the same reducer again. Only evaluated for NULL keys.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in df.columns]), F.lit(_SPREAD_WIDTH))
    return F.coalesce(F.col(key).cast("long"), F.lit(_SPREAD_BASE) + salt)


def left_join(left: DataFrame, right: DataFrame, key: str = "ind") -> DataFrame:
    """Every left row with each right row of equal non-NULL key, or once with NULLs."""
    right = right.where(F.col(key).isNotNull())
    rkey = f"__{key}_r"
    lkey = f"__{key}_l"
    r = right.withColumn(rkey, F.col(key).cast("long")).drop(key)
    joined = left.withColumn(lkey, _spread_key(left, key)).join(r, F.col(lkey) == F.col(rkey), "left")
    return joined.drop(lkey, rkey)


def inner_join(left: DataFrame, right: DataFrame, key: str = "ind") -> DataFrame:
    """Every pair of rows with equal non-NULL key."""
    return left.where(F.col(key).isNotNull()).join(right.where(F.col(key).isNotNull()), key, "inner")


def anti_join(left: DataFrame, right: DataFrame, key: str = "ind") -> DataFrame:
    """The left rows without a right row of equal non-NULL key; those with a NULL key all stay."""
    keys = right.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("__key_r"))
    return left.withColumn("__key_l", _spread_key(left, key)).join(keys, F.col("__key_l") == F.col("__key_r"), "left_anti") \
        .drop("__key_l")
