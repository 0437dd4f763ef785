"""Copying relational source tables into the lake with parallel key-range reads.

The key space between ``lower`` and ``upper`` is cut into ``n`` ranges, one
read task each. The first range also takes keys below ``lower`` and NULL
keys, the last keys above ``upper``, so no row is missed or read twice
whatever the bounds. The same predicates drive a JDBC read or any other
source that can filter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(column: str, lower: int, upper: int, n: int) -> list[str]:
    """``n`` SQL predicates on ``column`` that together cover every row exactly once."""
    if n < 1 or upper < lower:
        raise ValueError("need n >= 1 and lower <= upper")
    n = min(n, upper - lower + 1)
    step = (upper - lower + 1) / n
    cuts = [lower + round(i * step) for i in range(1, n)]
    if not cuts:
        return ["1 = 1"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     n: int, properties: dict | None = None) -> DataFrame:
    """A JDBC table read as ``n`` parallel key-range queries."""
    return spark.read.jdbc(url, table, predicates=key_range_predicates(column, lower, upper, n),
                           properties=properties or {})


def read_ranges(read: Callable[[str], DataFrame], column: str, lower: int, upper: int, n: int) -> DataFrame:
    """Any filterable source read as ``n`` key-range reads, unioned."""
    parts = [read(p) for p in key_range_predicates(f"`{column}`", lower, upper, n)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
