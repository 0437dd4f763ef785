"""Analytics over the clean tables: trends, shares, profiles, tags, maps and
approximate variants of the counts for very large feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from feedlens.functions import SENTINEL, age_group, coordinates_ok, follower_tier, split_tags
from feedlens.operators.aggregates import exact_median, top_n_per_group
from feedlens.operators.cleaning import clean_pin, nullify_sentinel
from feedlens.operators.joins import inner_join, left_join
from feedlens.operators.sampling import bernoulli_by_hash


def _count(alias: str):
    return F.count(F.lit(1)).alias(alias)


def posts_per_country_month(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts per country and calendar month (UTC) of the location time, over pins joined to locations."""
    joined = inner_join(pins.select("ind"), geo.select("ind", "country", "timestamp"))
    return joined.where(F.col("timestamp").isNotNull()) \
        .groupBy("country", F.to_date(F.date_trunc("month", "timestamp")).alias("month")).agg(_count("posts"))


def category_share_by_country(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Each (country, category) count and its share of the country's posts."""
    counts = left_join(pins.select("ind", "category"), geo.select("ind", "country")) \
        .groupBy("country", "category").agg(_count("category_count"))
    # Window over aggregated rows only: one row per category in each country.
    total = F.sum("category_count").over(Window.partitionBy("country"))
    return counts.withColumn("share", (F.col("category_count") / total).cast("double"))


def top_posters_by_followers(pins: DataFrame, k: int = 100) -> DataFrame:
    """Posters ranked ``k`` or better by their largest follower count, ties kept.

    The k-th largest value is found with a distributed top-k (bounded per
    task) and applied as a scalar filter, so no global sort of all posters is
    needed. Ranks are computed over the at most ``k`` distinct kept values.
    """
    per_poster = pins.where(F.col("poster_name").isNotNull()).groupBy("poster_name") \
        .agg(F.max("follower_count").alias("max_follower_count"), _count("posts")) \
        .where(F.col("max_follower_count").isNotNull())
    kth = per_poster.select("max_follower_count").orderBy(F.desc("max_follower_count")).limit(k) \
        .agg(F.min("max_follower_count")).scalar()
    kept = per_poster.where(F.col("max_follower_count") >= kth)
    # At most k distinct values reach the threshold; rank those, then attach to
    # every poster holding one, however many posters tie.
    values = kept.groupBy("max_follower_count").agg(F.count(F.lit(1)).alias("__n"))
    ahead = F.sum("__n").over(Window.orderBy(F.desc("max_follower_count"))
                              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = values.select("max_follower_count", (F.coalesce(ahead, F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(F.broadcast(ranks), "max_follower_count") \
        .select("poster_name", "max_follower_count", "posts", "rank")


def poster_activity_summary(pins: DataFrame) -> DataFrame:
    """One profile row per poster: posts, distinct pins, categories, peak followers and video share."""
    return pins.where(F.col("poster_name").isNotNull()).groupBy("poster_name").agg(
        _count("posts"), F.countDistinct("unique_id").alias("distinct_pins"),
        F.countDistinct("category").alias("categories"),
        F.max("follower_count").alias("max_follower_count"),
        F.avg(F.when(F.col("is_image_or_video") == "video", 1.0).otherwise(0.0)).alias("video_share"))


def tag_counts_by_category(pins: DataFrame) -> DataFrame:
    """Occurrences of each trimmed, non-empty tag within each category."""
    tags = pins.select("category", F.explode(split_tags(F.col("tag_list"))).alias("tag"))
    return tags.groupBy("category", "tag").agg(_count("tag_count"))


def media_type_counts_by_category(pins: DataFrame) -> DataFrame:
    """Posts per category and media type (image, video, other)."""
    return pins.groupBy("category", "is_image_or_video").agg(_count("posts"))


def posts_by_hour_of_day(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts per UTC hour of the location time, over pins joined to locations."""
    joined = inner_join(pins.select("ind"), geo.select("ind", "timestamp"))
    return joined.where(F.col("timestamp").isNotNull()).groupBy(F.hour("timestamp").alias("hour")).agg(_count("posts"))


def signups_by_country_year(users: DataFrame, geo: DataFrame) -> DataFrame:
    """User rows per country, join year and age group; users without a location fall in the NULL country."""
    joined = left_join(users.where(F.col("date_joined").isNotNull()).select("ind", "age", "date_joined"),
                       geo.select("ind", "country"))
    return joined.groupBy("country", F.year("date_joined").alias("join_year"),
                          age_group(F.col("age")).alias("age_group")).agg(_count("signups"))


def posting_event_wide_table(pins: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Pins with their locations and users: m*n*k rows per key, NULLs for missing partners."""
    with_geo = left_join(pins.select("ind", "unique_id", "category", "poster_name", "follower_count"),
                         geo.select("ind", "country", "coordinates", "timestamp"))
    return left_join(with_geo, users.select("ind", "user_name", "age", "date_joined"))


def cohort_post_year_counts(pins: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Posts per poster join-year cohort and posting year, over pins joined to users and locations."""
    joined = inner_join(inner_join(pins.select("ind"), users.select("ind", "date_joined")),
                        geo.select("ind", "timestamp"))
    return joined.where(F.col("date_joined").isNotNull() & F.col("timestamp").isNotNull()) \
        .groupBy(F.year("date_joined").alias("join_year"), F.year("timestamp").alias("post_year")).agg(_count("posts"))


def category_yearly_trend(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts per (category, year) with the previous calendar year's posts and the change."""
    joined = inner_join(pins.select("ind", "category"), geo.select("ind", "timestamp"))
    counts = joined.where(F.col("timestamp").isNotNull()) \
        .groupBy("category", F.year("timestamp").alias("post_year")).agg(_count("posts"))
    prev = counts.select(F.col("category").alias("p_category"), (F.col("post_year") + 1).alias("p_year"),
                         F.col("posts").alias("prev_posts"))
    cond = F.col("category").eqNullSafe(F.col("p_category")) & (F.col("post_year") == F.col("p_year"))
    trend = counts.join(prev, cond, "left").select(
        "category", "post_year", "posts", F.coalesce("prev_posts", F.lit(0)).alias("prev_posts"))
    return trend.withColumn("change", F.col("posts") - F.col("prev_posts"))


def follower_tier_counts(pins: DataFrame) -> DataFrame:
    """Pins per follower-count tier (unknown, <1k, 1k-10k, 10k-100k, 100k-1M, 1M+)."""
    return pins.groupBy(follower_tier(F.col("follower_count")).alias("tier")).agg(_count("pins"))


def median_followers_by_category(pins: DataFrame) -> DataFrame:
    """Exact median follower count per category."""
    return exact_median(pins, ["category"], "follower_count", "median_follower_count")


def save_folder_counts(pins: DataFrame) -> DataFrame:
    """Posts per extracted save folder path, empty and NULL paths included."""
    return pins.groupBy("save_location").agg(_count("posts"))


def country_bounding_boxes(geo_feed: DataFrame) -> DataFrame:
    """Per country: rows, rows with valid coordinates, and the box those coordinates span."""
    ok = coordinates_ok(F.col("latitude"), F.col("longitude"))

    def valid(c):
        return F.when(ok, F.col(c))

    return geo_feed.groupBy("country").agg(
        _count("rows"), F.count(F.when(ok, 1)).alias("valid_rows"),
        F.min(valid("latitude")).alias("min_lat"), F.max(valid("latitude")).alias("max_lat"),
        F.min(valid("longitude")).alias("min_lon"), F.max(valid("longitude")).alias("max_lon"))


def posts_per_grid_cell(pins: DataFrame, geo_feed: DataFrame) -> DataFrame:
    """Posts per one-degree latitude/longitude cell, over pins joined to landed locations."""
    located = geo_feed.where(F.col("ind").isNotNull() & coordinates_ok(F.col("latitude"), F.col("longitude"))) \
        .select(F.col("ind").try_cast("int").alias("ind"), "latitude", "longitude")
    joined = inner_join(pins.select("ind"), located)
    return joined.groupBy(F.floor("latitude").cast("int").alias("cell_lat"),
                          F.floor("longitude").cast("int").alias("cell_lon")).agg(_count("posts"))


def distinct_posters_by_country(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Exact number of different posters per country, over pins joined to locations."""
    joined = left_join(pins.select("ind", "poster_name"), geo.select("ind", "country"))
    return joined.groupBy("country").agg(F.countDistinct("poster_name").alias("posters"))


def approx_distinct_posters_by_country(pins: DataFrame, geo: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct posters per country (relative std. error ``rsd``)."""
    joined = left_join(pins.select("ind", "poster_name"), geo.select("ind", "country"))
    return joined.groupBy("country").agg(
        F.approx_count_distinct("poster_name", rsd).cast("double").alias("posters_est"))


def approx_follower_quantiles_by_category(pins: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style sketch quantiles; rank error about 1/``accuracy``."""
    q = F.percentile_approx("follower_count", [0.5, 0.9, 0.99], accuracy)
    agg = pins.groupBy("category").agg(F.count("follower_count").alias("values"), q.alias("__q"))
    return agg.select("category", "values", *[F.col("__q")[i].cast("double").alias(n)
                                                for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_posters(pins: DataFrame, share: float = 0.01, tracked: int = 10000) -> DataFrame:
    """Posters holding at least ``share`` of all named posts, found in one bounded-memory pass.

    Each task tracks at most ``tracked`` names, so counts are off by a few
    times N / ``tracked`` at most. A tenth of the share is allowed for that, so
    that no true heavy hitter is missed.
    """
    named = pins.where(F.col("poster_name").isNotNull())
    most = int(2 / share)  # no more names than this can hold half the share
    top = named.agg(F.expr(f"approx_top_k(poster_name, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return top.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= 0.9 * share * F.col("n")) \
        .select(F.col("t.item").alias("poster_name"), F.col("t.count").cast("bigint").alias("posts_est"))


def sampled_category_counts(raw_pins: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Category counts estimated from a seeded Bernoulli sample of the landed pins.

    The sample is drawn before cleaning (see
    :func:`feedlens.operators.sampling.bernoulli_by_hash`): the same seed and
    input give the same sample on any cluster layout, with no shuffle to draw it.
    """
    sample = clean_pin(bernoulli_by_hash(raw_pins, fraction, seed))
    return sample.groupBy("category").agg((F.count(F.lit(1)) / F.lit(fraction)).alias("posts_est"))


def tags_used_together(pins: DataFrame) -> DataFrame:
    """Pairs of tags on the same source pins, with their share of tagged pins and their lift.

    Pairs are counted in each task before they are shuffled; a tag's pins follow from pairing it with itself.
    """
    tags = F.array_sort(F.array_distinct(split_tags(F.when(F.col("tag_list") != SENTINEL, F.col("tag_list")))))
    listed = pins.select(tags.alias("tags")).where(F.size("tags") > 0)
    pairs = listed.select("tags", F.explode("tags").alias("tag_a")) \
        .select("tag_a", F.explode(F.filter("tags", lambda t: t >= F.col("tag_a"))).alias("tag_b")) \
        .groupBy("tag_a", "tag_b").agg(_count("pins"))
    single = pairs.where("tag_a = tag_b").select(F.col("tag_a").alias("tag"), F.col("pins").alias("with"))
    total = listed.agg(F.count(F.lit(1))).scalar()
    both = pairs.where("tag_a <> tag_b").join(single.withColumnsRenamed({"tag": "tag_a", "with": "with_a"}), "tag_a") \
        .join(single.withColumnsRenamed({"tag": "tag_b", "with": "with_b"}), "tag_b")
    return both.select("tag_a", "tag_b", "pins", (F.col("pins") / total).alias("support"),
                       (F.col("pins") * total / (F.col("with_a") * F.col("with_b"))).alias("lift"))


def category_keywords(pins: DataFrame, most: int = 20) -> DataFrame:
    """The words that are most particular to each category: frequent in its pins and rarer in all.

    Words and categories are compared in lower case, and a pin counts once for each of its words.
    Words up to rank ``most`` are kept, ties included.
    """
    pins = nullify_sentinel(pins)
    text = F.lower(F.concat_ws(" ", "title", "description"))
    words = F.filter(F.array_distinct(F.split(text, "[ \\t\\n\\r]+")), lambda w: w != "")
    listed = pins.where(F.col("category").isNotNull()).select(F.lower("category").alias("category"), words.alias("words"))
    held = listed.groupBy("category").agg(_count("own"))  # one row for each category
    counts = listed.select("category", F.explode("words").alias("word")).groupBy("category", "word").agg(_count("pins"))
    overall = counts.groupBy("word").agg(F.sum("pins").alias("all"))
    share = F.col("pins") / F.col("own")
    score = share * F.log(share / (F.col("all") / held.agg(F.sum("own")).scalar()))
    scored = counts.join(held, "category").join(overall, "word").select("category", "word", "pins", score.alias("score"))
    return top_n_per_group(scored, ["category"], F.desc("score"), most, "rank")
