"""The scheduled daily run: clean the three landed feeds once, store them, and
produce and store all eight reports from the stored clean tables.

Storing the clean tables first means the JSON parsing and cleaning run once
per day rather than once per report, and every report starts from columnar,
already-typed data. Likewise the two joins (pins with locations, pins with
users) are computed once and stored, instead of once per report: two large
shuffles a day rather than seven. Each table is written whole under the run's folder, so a
re-run of the same day replaces it instead of appending twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens.operators.cleaning import CLEANERS
from feedlens.plans.reports import (DAILY_REPORTS, PIN_GEO_COLUMNS, PIN_USER_COLUMNS, pins_with_geo,
                                    pins_with_users)
from feedlens.sources.lake import read_feed, save_table, table_path
from feedlens.sources.topics import read_topic, topic_name
from feedlens import schemas
from feedlens.workspace import use_utc


def _store_clean(df: DataFrame, out: str, entity: str, buckets: int | None, run_id: str) -> dict[str, DataFrame]:
    """Store one clean table; with ``buckets``, rows with a key go to a table bucketed by ``ind``.

    Rows without a key can never join, so they are kept in a separate plain
    table instead of all landing in one hot bucket.
    """
    if not buckets:
        return {"all": save_table(df, table_path(out, f"clean_{entity}"))}
    spark = df.sparkSession
    name = f"feedlens_clean_{entity}_{run_id}"
    df.where(F.col("ind").isNotNull()).write.bucketBy(buckets, "ind").sortBy("ind") \
        .option("path", table_path(out, f"clean_{entity}_keyed")).saveAsTable(name)
    keyed = spark.table(name)
    unkeyed = save_table(df.where(F.col("ind").isNull()), table_path(out, f"clean_{entity}_unkeyed"))
    return {"all": keyed.unionByName(unkeyed), "keyed": keyed, "unkeyed": unkeyed}


def _bucketed_left_join(pins: dict[str, DataFrame], other: DataFrame, pin_cols, other_cols) -> DataFrame:
    """Pins left-joined on ``ind`` between tables bucketed alike: no shuffle of either side."""
    matched = pins["keyed"].select("ind", *pin_cols).join(other.select("ind", *other_cols), "ind", "left")
    missing = pins["unkeyed"].select("ind", *pin_cols, *[F.lit(None).cast(other.schema[c].dataType).alias(c)
                                                         for c in other_cols])
    return matched.unionByName(missing)


def run_daily_reports(spark: SparkSession, raw: dict[str, DataFrame], out: str,
                      buckets: int | None = None) -> DataFrame:
    """Clean ``raw`` feeds into ``out``, then write every daily report there.

    With ``buckets``, the clean tables are stored bucketed by ``ind`` in the
    session catalog, so the two joins read co-located buckets instead of
    shuffling both sides. Returns one row per written table: its name, kind
    and row count.
    """
    use_utc(spark)
    run_id = uuid.uuid4().hex
    stored = {e: _store_clean(CLEANERS[e](raw[e]), out, e, buckets, run_id) for e in ("pin", "geo", "user")}
    clean = {e: t["all"] for e, t in stored.items()}
    if buckets:
        pin_geo = _bucketed_left_join(stored["pin"], stored["geo"]["keyed"], *PIN_GEO_COLUMNS)
        pin_user = _bucketed_left_join(stored["pin"], stored["user"]["keyed"], *PIN_USER_COLUMNS)
    else:
        pin_geo = pins_with_geo(clean["pin"], clean["geo"], *PIN_GEO_COLUMNS)
        pin_user = pins_with_users(clean["pin"], clean["user"], *PIN_USER_COLUMNS)
    # Each join is computed once and stored; all reports aggregate the stored joins.
    joined = {"pin_geo": save_table(pin_geo, table_path(out, "pins_with_geo")),
              "pin_user": save_table(pin_user, table_path(out, "pins_with_users")),
              "user": clean["user"]}
    written = [(f"clean_{e}", "clean", df) for e, df in clean.items()]
    for name, (_, _, aggregate, source) in DAILY_REPORTS.items():
        written.append((name, "report", save_table(aggregate(joined[source]), table_path(out, name))))
    summary = None
    for name, kind, df in written:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(kind).alias("kind"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary


def read_landed_topics(spark: SparkSession, lake: str, prefix: str = "feed", partitions=None) -> dict[str, DataFrame]:
    """The three landed topics under ``lake`` with declared schemas (all partitions by default)."""
    return {e: read_topic(spark, lake, topic_name(prefix, e), schemas.ENTITIES[e][0], partitions)
            for e in ("pin", "geo", "user")}


def read_feed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three landed feeds stored as lake tables under ``root``."""
    return {e: read_feed(spark, root, e) for e in ("pin", "geo", "user")}
