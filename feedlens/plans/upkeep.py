"""Keeping stored tables right: bringing copies up to date, deleting people's events, and releasing data safely."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from feedlens.functions import age_group
from feedlens.operators.joins import anti_join, inner_join, left_join
from feedlens.schemas import ENTITIES
from feedlens.sources.versions import TableSet

ADULT = 18


def content_sum(df: DataFrame) -> list[Column]:
    """Aggregates that are equal for two groups of rows only if they hold the same rows, in any order."""
    # A flag beside each value: hashes alone pass over NULLs.
    cells = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")) for seed in (1, 2)]
    return [x.alias(f"x{i}") for i, x in enumerate([F.count(F.lit(1)), *sums])]


def changed_keys(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """``(key, change)``: which keys of ``copy`` need an ``insert``, ``update`` or ``delete`` to equal ``source``.

    Rows of a key are compared as a whole, all columns included, NULL being
    equal to NULL; where a key repeats, so must its rows. Only digests are shuffled.
    """
    def summed(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("ind")).agg(F.struct(*content_sum(df)).alias(name))

    sides = summed(source, "source").unionByName(summed(copy.select(*source.columns), "copy"), allowMissingColumns=True) \
        .groupBy("ind").agg(F.max("source").alias("source"), F.max("copy").alias("copy"))
    change = F.when(F.col("copy").isNull(), "insert").when(F.col("source").isNull(), "delete") \
        .when(F.col("source") != F.col("copy"), "update")
    return sides.select("ind", change.alias("change")).where("change is not null")


def sync_copies(tables: TableSet, sources: dict[str, DataFrame]) -> DataFrame:
    """Bring the stored copy of each source up to date; return the log, one row for each key that had to change.

    Rows of unchanged keys stay the copy's own. The copies and the log ``change_log`` are
    replaced together, so a stopped run changes nothing and a second one finds nothing to do.
    """
    logs = []
    for entity, source in sources.items():
        key, copy = ENTITIES[entity][3], tables.read(entity)
        changes = tables.write(f"changes_{entity}", changed_keys(source, copy, key))
        changed = F.col(key).eqNullSafe(F.col("__changed"))
        fresh = source.join(changes.where("change <> 'delete'").select(F.col("ind").alias("__changed")), changed, "left_semi")
        same = copy.join(changes.select(F.col("ind").alias("__changed")), changed, "left_anti")
        tables.write(entity, same.select(*source.columns).unionByName(fresh))
        logs.append(changes.select(F.lit(entity).alias("entity"), "ind", "change"))
    log = tables.write("change_log", reduce(DataFrame.unionByName, logs))
    tables.publish()
    return log


def purge_underage(tables: TableSet) -> DataFrame:
    """Delete every event of users under 18 from the tables ``pin``, ``geo`` and ``user``; return the removal log.

    One record that gives an event's user an age below 18 is enough. Rows
    without a key belong to no event: of these only users under age go. The log has
    for each table the ``rows`` it had and those ``removed``.
    """
    young = F.coalesce(F.col("age") < ADULT, F.lit(False))
    events = tables.read("user").where(young & F.col("ind").isNotNull()).select("ind").distinct()
    logs = []
    for name in ("pin", "geo", "user"):
        before = tables.read(name)
        left = anti_join(before.where(~young) if name == "user" else before, events)
        after = tables.write(name, left.select(*before.columns))
        counts = before.agg(F.count(F.lit(1)).alias("rows"), F.lit(0).alias("left")) \
            .union(after.agg(F.lit(0), F.count(F.lit(1)))).agg(F.sum("rows").alias("rows"), F.sum("left").alias("left"))
        logs.append(counts.select(F.lit(name).alias("table"), "rows", (F.col("rows") - F.col("left")).alias("removed")))
    log = tables.write("removal_log", reduce(DataFrame.unionByName, logs))
    tables.publish()
    return log


def anonymous_events(pins: DataFrame, geo: DataFrame, users: DataFrame, least: int = 5) -> DataFrame:
    """Posting events without identities: ``(country, age_group, join_year, category)``, rare profiles withheld.

    A profile is the first three columns. It is released only if it covers at
    least ``least`` different events; repeated deliveries of one event count once.
    """
    profile = ["country", "age_group", "join_year"]
    joined = left_join(inner_join(pins.select("ind", "category"), users.select("ind", "age", "date_joined")),
                       geo.select("ind", "country"))
    rows = joined.select("ind", "country", age_group(F.col("age")).alias("age_group"),
                         F.year("date_joined").alias("join_year"), "category")
    common = rows.groupBy(*profile).agg(F.countDistinct("ind").alias("__events")).where(F.col("__events") >= least) \
        .select(*[F.col(c).alias(f"__{c}") for c in profile])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in profile])
    return rows.join(common, same, "left_semi").select(*profile, "category")
