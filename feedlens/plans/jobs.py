"""Runnable jobs over a lake root holding the landed tables.

Each job takes ``(spark, root)``: ``root`` is the folder with one Parquet
dataset per table (``pin_feed.parquet``, ``geo_feed.parquet``, ...). Jobs that
produce a table write it under a fresh folder of the session's shared
checkpoint directory and return it read back, so the caller gets the stored
result and lineage is cut at the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user, nullify_sentinel
from feedlens.plans import analytics, quality, reports, upkeep
from feedlens import schemas
from feedlens.operators import sampling
from feedlens.sources import extract, stream, topics
from feedlens.sources.lake import read_feed, read_source, read_table, save_table, table_path
from feedlens.sources.versions import TableSet
from feedlens.workspace import run_folder, use_utc


def clean_feeds(spark: SparkSession, root: str, partitions=None) -> dict[str, DataFrame]:
    """The three landed feeds, all partitions unless told otherwise, cleaned (not yet stored)."""
    use_utc(spark)
    return {
        "pin": clean_pin(read_feed(spark, root, "pin", partitions)),
        "geo": clean_geo(read_feed(spark, root, "geo", partitions)),
        "user": clean_user(read_feed(spark, root, "user", partitions)),
    }


def store(spark: SparkSession, df: DataFrame, job: str, order=None) -> DataFrame:
    """Write ``df`` to a fresh table for ``job`` and return it read back (re-sorted if ordered)."""
    out = save_table(df, f"{run_folder(spark, job)}/{job}")
    return out.orderBy(*sort_columns(order)) if order else out


def sort_columns(order):
    """Sort specs ``("name", "desc")`` or ``("name", "asc")`` as columns, NULLs last when descending."""
    return [F.desc_nulls_last(n) if d == "desc" else F.asc_nulls_first(n) for n, d in order]


def _clean_job(entity: str, job: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return store(spark, clean_feeds(spark, root)[entity], job)
    run.__name__ = job
    run.__doc__ = f"Daily batch: clean every partition of the landed {entity} topic and write the clean {entity} table."
    return run


clean_pin_feed = _clean_job("pin", "clean_pin_feed")
clean_geo_feed = _clean_job("geo", "clean_geo_feed")
clean_user_feed = _clean_job("user", "clean_user_feed")


def _inputs(spark: SparkSession, root: str, needs) -> list:
    """Load what a job needs: clean tables (``pin``), raw feeds (``pin_feed``),
    all raw feeds or sources as dicts (``feeds``, ``sources``)."""
    use_utc(spark)
    cleaners = {"pin": clean_pin, "geo": clean_geo, "user": clean_user}
    out = []
    for need in needs:
        if need in cleaners:
            out.append(cleaners[need](read_feed(spark, root, need)))
        elif need.endswith("_feed"):
            out.append(read_feed(spark, root, need[:-5]))
        elif need == "feeds":
            out.append({e: read_feed(spark, root, e) for e in ("pin", "geo", "user")})
        elif need == "sources":
            out.append({e: read_source(spark, root, e) for e in ("pin", "geo", "user")})
        else:
            raise ValueError(f"unknown input {need!r}")
    return out


def _job(name: str, build, needs, order=None, write: bool = True, doc: str | None = None, **options):
    def run(spark: SparkSession, root: str) -> DataFrame:
        result = build(*_inputs(spark, root, needs), **options)
        return store(spark, result, name, order) if write else result
    run.__name__ = name
    run.__doc__ = doc or (build.__doc__ or name).strip().splitlines()[0]
    return run




_COUNTRY_ORDER = [("country", "desc"), ("category_count", "desc")]
category_counts_by_country = _job(
    "category_counts_by_country", reports.category_counts_by_country, ("pin", "geo"), _COUNTRY_ORDER)
category_counts_by_year = _job(
    "category_counts_by_year", reports.category_counts_by_year, ("pin", "geo"),
    [("post_year", "desc"), ("category_count", "desc")])
followers_by_country_poster = _job(
    "followers_by_country_poster", reports.followers_by_country_poster, ("pin", "geo"),
    [("follower_count", "desc")])
followers_by_country_poster_filled = _job(
    "followers_by_country_poster_filled", reports.followers_by_country_poster, ("pin", "geo"),
    [("follower_count", "desc")], doc="Sum of follower counts per (country, poster), a missing count adding 0",
    fill=0)
category_counts_by_age_group = _job(
    "category_counts_by_age_group", reports.category_counts_by_age_group, ("pin", "user"),
    [("age_group", "desc"), ("category_count", "desc")])
median_followers_by_age_group = _job(
    "median_followers_by_age_group", reports.median_followers_by_age_group, ("pin", "user"),
    [("age_group", "asc")])
users_joined_by_year = _job(
    "users_joined_by_year", reports.users_joined_by_year, ("user",), [("date_joined", "asc")])
median_followers_by_join_year = _job(
    "median_followers_by_join_year", reports.median_followers_by_join_year, ("pin", "user"))
median_followers_by_age_group_joined = _job(
    "median_followers_by_age_group_joined", reports.median_followers_by_age_group_joined, ("pin", "user"))
top_category_by_country = _job(
    "top_category_by_country", reports.top_category_by_country, ("pin", "geo"))


# Data quality.
pin_feed_validation_report = _job("pin_feed_validation_report", quality.pin_feed_validation_report, ("pin_feed",),
                                  write=False)


def quarantine_bad_pins(spark: SparkSession, root: str) -> DataFrame:
    """Split landed pins into a quarantine (with reasons) and a clean table; return the quarantine."""
    (raw,) = _inputs(spark, root, ("pin_feed",))
    bad, good = quality.split_quarantine(raw)
    folder = run_folder(spark, "quarantine_bad_pins")
    save_table(good, f"{folder}/clean_pins")
    return save_table(bad, f"{folder}/quarantine")


dedup_clean_pins = _job("dedup_clean_pins", quality.dedup_clean_pins, ("pin",))
feed_source_reconciliation = _job("feed_source_reconciliation", quality.feed_source_reconciliation,
                                  ("feeds", "sources"), write=False)
orphan_feed_records = _job("orphan_feed_records", quality.orphan_feed_records, ("feeds",), write=False)
redelivery_stats = _job("redelivery_stats", quality.redelivery_stats, ("feeds",), write=False)
source_coverage = _job("source_coverage", quality.source_coverage, ("feeds", "sources"), write=False)
invalid_coordinates = _job("invalid_coordinates", quality.invalid_coordinates, ("geo_feed",), write=False)
unparseable_timestamps = _job("unparseable_timestamps", quality.unparseable_timestamps, ("geo_feed", "user_feed"),
                              write=False)
poster_name_variants = _job("poster_name_variants", quality.poster_name_variants, ("pin",), write=False)
country_name_variants = _job("country_name_variants", quality.country_name_variants, ("geo",), write=False)
category_name_variants = _job("category_name_variants", quality.category_name_variants, ("pin",), write=False)
category_counts_by_country_folded = _job(
    "category_counts_by_country_folded", reports.category_counts_by_country_folded, ("pin", "geo"),
    [("country_key", "desc"), ("category_count", "desc")])

# Analytics.
posts_per_country_month = _job("posts_per_country_month", analytics.posts_per_country_month, ("pin", "geo"),
                               write=False)
category_share_by_country = _job("category_share_by_country", analytics.category_share_by_country, ("pin", "geo"),
                                 write=False)
top_posters_by_followers = _job("top_posters_by_followers", analytics.top_posters_by_followers, ("pin",),
                                write=False)
poster_activity_summary = _job("poster_activity_summary", analytics.poster_activity_summary, ("pin",), write=False)
tag_counts_by_category = _job("tag_counts_by_category", analytics.tag_counts_by_category, ("pin",), write=False)
media_type_counts_by_category = _job("media_type_counts_by_category", analytics.media_type_counts_by_category,
                                     ("pin",), write=False)
posts_by_hour_of_day = _job("posts_by_hour_of_day", analytics.posts_by_hour_of_day, ("pin", "geo"), write=False)
signups_by_country_year = _job("signups_by_country_year", analytics.signups_by_country_year, ("user", "geo"),
                               write=False)
posting_event_wide_table = _job("posting_event_wide_table", analytics.posting_event_wide_table,
                                ("pin", "geo", "user"))
cohort_post_year_counts = _job("cohort_post_year_counts", analytics.cohort_post_year_counts, ("pin", "geo", "user"),
                               write=False)
category_yearly_trend = _job("category_yearly_trend", analytics.category_yearly_trend, ("pin", "geo"), write=False)
follower_tier_counts = _job("follower_tier_counts", analytics.follower_tier_counts, ("pin",), write=False)
median_followers_by_category = _job("median_followers_by_category", analytics.median_followers_by_category,
                                    ("pin",), write=False)
save_folder_counts = _job("save_folder_counts", analytics.save_folder_counts, ("pin",), write=False)
country_bounding_boxes = _job("country_bounding_boxes", analytics.country_bounding_boxes, ("geo_feed",),
                              write=False)
posts_per_grid_cell = _job("posts_per_grid_cell", analytics.posts_per_grid_cell, ("pin", "geo_feed"), write=False)
distinct_posters_by_country = _job("distinct_posters_by_country", analytics.distinct_posters_by_country,
                                   ("pin", "geo"), write=False)
approx_distinct_posters_by_country = _job("approx_distinct_posters_by_country",
                                          analytics.approx_distinct_posters_by_country, ("pin", "geo"), write=False)
approx_follower_quantiles_by_category = _job("approx_follower_quantiles_by_category",
                                             analytics.approx_follower_quantiles_by_category, ("pin",), write=False)
heavy_hitter_posters = _job("heavy_hitter_posters", analytics.heavy_hitter_posters, ("pin",), write=False)
sampled_category_counts = _job("sampled_category_counts", analytics.sampled_category_counts, ("pin_feed",),
                               write=False)




def tags_used_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of tags on the same source pins, with their share of tagged pins and their lift."""
    return analytics.tags_used_together(_sources(spark, root)["pin"])


def category_keywords(spark: SparkSession, root: str, most: int = 20) -> DataFrame:
    """The words that are most particular to each category of the archived pins."""
    return analytics.category_keywords(read_table(spark, root, "pin_archive"), most)


# Upkeep of stored tables.
anonymous_event_release = _job("anonymous_event_release", upkeep.anonymous_events, ("pin", "geo", "user"))


def purge_underage_events(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Delete all events of users under 18 from the clean tables in ``lake``; return the clean pins that are left.

    The tables are made from the landed feeds where ``lake`` has none yet.
    """
    tables = TableSet(spark, lake or run_folder(spark, "purge_underage_events"))
    if "pin" not in tables:
        for entity, clean in clean_feeds(spark, root).items():
            tables.write(entity, clean)
        tables.publish()
    upkeep.purge_underage(tables)
    return tables.read("pin")


# Sources and sinks.
def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return _inputs(spark, root, ("sources",))[0]


def source_row_at_offset(spark: SparkSession, root: str, offset: int = 1000, count: int = 3) -> DataFrame:
    """Source pins at positions ``offset`` .. ``offset + count - 1`` by ascending index."""
    return sampling.rows_at_offset(_sources(spark, root)["pin"], "index", offset, count)


def aligned_sample_draws(spark: SparkSession, root: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Seeded draws with replacement, aligned across the pin, location and user sources."""
    src = _sources(spark, root)
    return sampling.aligned_draws(spark, src["pin"], {"geo": src["geo"], "user": src["user"]}, n, seed)


def topic_envelopes(spark: SparkSession, root: str, prefix: str = "feed") -> DataFrame:
    """Topic request bodies for every source row of the three entities."""
    src = _sources(spark, root)
    parts = [topics.topic_envelopes(src[e], e, prefix) for e in ("pin", "geo", "user")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stream_envelopes(spark: SparkSession, root: str, stream_name: str = "feed-stream") -> DataFrame:
    """Keyed-stream request bodies for every source row of the three entities."""
    src = _sources(spark, root)
    parts = [stream.stream_envelopes(src[e], e, stream_name) for e in ("pin", "geo", "user")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def publish_keyed_stream(spark: SparkSession, root: str, stream_path: str | None = None) -> DataFrame:
    """Publish all source records to one keyed stream folder; return the published records."""
    path = stream_path or f"{run_folder(spark, 'publish_keyed_stream')}/stream"
    stream.publish(stream.keyed_records(_sources(spark, root)), path)
    return spark.read.parquet(path).select("partitionKey", "ind", "data")


def land_topic_files(spark: SparkSession, root: str, out: str | None = None, prefix: str = "feed") -> DataFrame:
    """Land the three feeds as JSON-lines topic folders; rows and files per (topic, partition)."""
    lake = out or run_folder(spark, "land_topic_files")
    feeds = _inputs(spark, root, ("feeds",))[0]
    result = None
    for entity in ("pin", "geo", "user"):
        name = topics.topic_name(prefix, entity)
        topics.land_topic(feeds[entity], lake, name)
        part = topics.landed_file_counts(spark, lake, name)
        result = part if result is None else result.unionByName(part)
    return result


def source_extract(spark: SparkSession, root: str, lower: int | None = None, upper: int | None = None,
                   ranges: int = 8,
                   out: str | None = None) -> DataFrame:
    """Copy the three sources into lake tables with key-range reads; return the pin extract.

    The ranges divide the keys between ``lower`` and ``upper``, by default each
    table's own smallest and largest.
    """
    lake = out or run_folder(spark, "source_extract")
    written = {}
    for entity in ("pin", "geo", "user"):
        key = schemas.ENTITIES[entity][3]
        path = table_path(root, f"{entity}_source")

        def read(pred, path=path, schema=schemas.ENTITIES[entity][1]):
            return spark.read.schema(schema).parquet(path).where(pred)

        ends = read("true").agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
        low = lower if lower is not None else ends["low"] or 0
        high = upper if upper is not None else ends["high"] or 0
        written[entity] = save_table(extract.read_ranges(read, key, low, high, ranges),
                                     table_path(lake, f"{entity}_extract"))
    return written["pin"]


def daily_feed_reports(spark: SparkSession, root: str, out: str | None = None,
                       buckets: int | None = None) -> DataFrame:
    """The scheduled daily run over the landed feeds: clean tables and all eight reports stored.

    ``buckets`` stores the clean tables bucketed by ``ind`` in the session
    catalog, so the joins read co-located buckets without shuffling.
    """
    from feedlens.plans.daily import read_feed_tables, run_daily_reports
    return run_daily_reports(spark, read_feed_tables(spark, root), out or run_folder(spark, "daily_feed_reports"),
                             buckets)


# Similarity, clustering and classification.
def near_duplicate_descriptions(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of source pins whose descriptions are near copies (3-word shingle Jaccard >= threshold)."""
    from feedlens.operators.similarity import near_duplicate_pairs
    pins = _sources(spark, root)["pin"]
    pairs = near_duplicate_pairs(pins, "index", "description", threshold,
                                 stage=run_folder(spark, "near_duplicate_descriptions"))
    return pairs.select(F.col("id_a").alias("index_a"), F.col("id_b").alias("index_b"), "similarity")


def repost_groups(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Source pins whose descriptions are near copies of each other, gathered in groups with their first pin."""
    from feedlens.operators.similarity import near_duplicate_groups
    pins, folder = nullify_sentinel(_sources(spark, root)["pin"].select("index", "description")), run_folder(spark, "repost_groups")
    groups = near_duplicate_groups(pins, "index", "description", folder, threshold)
    return save_table(groups.select(F.col("id").alias("index"), F.col("group").alias("group_index"),
                                    F.col("size").alias("group_size")), f"{folder}/groups")


def geo_location_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Regions of posting locations found by k-means on the globe."""
    from feedlens.operators.learning import location_clusters
    (geo_feed,) = _inputs(spark, root, ("geo_feed",))
    return location_clusters(geo_feed, k)


def category_text_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Categories predicted from text for clean pins whose category is missing.

    The model trains on most pins that have a category; its accuracy on the
    held-out rest is reported on every row so the labels can be judged.
    """
    from feedlens.operators.learning import (category_label, holdout_split, predict_categories,
                                             train_category_model)
    (pins,) = _inputs(spark, root, ("pin",))
    labelled = pins.where(F.col("category").isNotNull())
    train, test = holdout_split(labelled)
    model = train_category_model(train)
    scored = predict_categories(model, test, keep=("category",))
    accuracy = scored.agg(F.avg((F.col("predicted_category") == category_label(F.col("category"))).cast("double")))
    missing = pins.where(F.col("category").isNull())
    return predict_categories(model, missing).withColumn("holdout_accuracy", accuracy.scalar())
