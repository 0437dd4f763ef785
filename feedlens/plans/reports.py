"""The eight daily reports, and close variants, over the clean tables.

Each report is an aggregation over one of two joined tables -- clean pins
left-joined to clean locations, or to clean users, on ``ind`` with bag
semantics (see :mod:`feedlens.operators.joins`) -- or over the users alone.
The functions taking clean tables build the join with just the columns the
report needs; the daily run builds each join once, stores it, and feeds every
report from it (see :mod:`feedlens.plans.daily`). Sorting is applied last,
to the aggregated result only, so a global sort never touches raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from feedlens.functions import age_group, poster_key
from feedlens.operators.aggregates import exact_median, top_n_per_group
from feedlens.operators.joins import left_join

POST_YEARS = (2018, 2022)
JOIN_YEARS = (2015, 2020)

# Columns of the joined tables that the daily reports read.
PIN_GEO_COLUMNS = (("category", "poster_name", "follower_count"), ("country", "timestamp"))
PIN_USER_COLUMNS = (("category", "follower_count"), ("age", "date_joined"))


def pins_with_geo(pins: DataFrame, geo: DataFrame, pin_cols=("category",), geo_cols=("country",)) -> DataFrame:
    """Clean pins left-joined to clean locations, carrying only the named columns."""
    return left_join(pins.select("ind", *pin_cols), geo.select("ind", *geo_cols))


def pins_with_users(pins: DataFrame, users: DataFrame, pin_cols=("category",), user_cols=("age",)) -> DataFrame:
    """Clean pins left-joined to clean users, carrying only the named columns."""
    return left_join(pins.select("ind", *pin_cols), users.select("ind", *user_cols))


def _count(alias: str):
    return F.count(F.lit(1)).alias(alias)


# Aggregations over the joined tables.
def country_counts_of(joined: DataFrame) -> DataFrame:
    counts = joined.groupBy("country", "category").agg(_count("category_count"))
    return counts.orderBy(F.desc_nulls_last("country"), F.desc_nulls_last("category_count"))


def year_counts_of(joined: DataFrame, years=POST_YEARS) -> DataFrame:
    dated = joined.withColumn("post_year", F.year("timestamp"))
    counts = dated.where(F.col("post_year").between(*years)).groupBy("post_year", "category") \
        .agg(_count("category_count"))
    return counts.orderBy(F.desc_nulls_last("post_year"), F.desc_nulls_last("category_count"))


def follower_sums_of(joined: DataFrame, fill: int | None = None) -> DataFrame:
    value = F.col("follower_count") if fill is None else F.coalesce("follower_count", F.lit(fill))
    sums = joined.groupBy("country", "poster_name").agg(F.sum(value).cast("bigint").alias("follower_count"))
    return sums.orderBy(F.desc_nulls_last("follower_count"))


def age_group_counts_of(joined: DataFrame) -> DataFrame:
    banded = joined.withColumn("age_group", age_group(F.col("age")))
    counts = banded.groupBy("category", "age_group").agg(_count("category_count"))
    return counts.orderBy(F.desc_nulls_last("age_group"), F.desc_nulls_last("category_count"))


def age_group_medians_of(joined: DataFrame) -> DataFrame:
    banded = joined.withColumn("age_group", age_group(F.col("age")))
    return exact_median(banded, ["age_group"], "follower_count", "median_follower_count").orderBy("age_group")


def join_year_medians_of(joined: DataFrame, years=JOIN_YEARS) -> DataFrame:
    dated = joined.withColumn("date_joined", F.year("date_joined"))
    return exact_median(dated.where(F.col("date_joined").between(*years)), ["date_joined"], "follower_count",
                        "median_follower_count")


def joined_age_group_medians_of(joined: DataFrame, years=JOIN_YEARS) -> DataFrame:
    kept = joined.where(F.year("date_joined").between(*years)).withColumn("age_group", age_group(F.col("age")))
    return exact_median(kept, ["age_group"], "follower_count", "median_follower_count")


# Reports over the clean tables.
def category_counts_by_country(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts per (country, category); country then count, both descending, NULLs last."""
    return country_counts_of(pins_with_geo(pins, geo))


def category_counts_by_year(pins: DataFrame, geo: DataFrame, years=POST_YEARS) -> DataFrame:
    """Posts per (post year, category) for years in ``years`` (both ends included)."""
    return year_counts_of(pins_with_geo(pins, geo, geo_cols=("timestamp",)), years)


def followers_by_country_poster(pins: DataFrame, geo: DataFrame, fill: int | None = None) -> DataFrame:
    """Sum of follower counts per (country, poster), largest first.

    A poster's count is added once per post and per matching location. With
    ``fill`` set, missing counts add ``fill`` instead of being skipped.
    """
    return follower_sums_of(pins_with_geo(pins, geo, ("poster_name", "follower_count")), fill)


def category_counts_by_age_group(pins: DataFrame, users: DataFrame) -> DataFrame:
    """Posts per (category, age group); group label then count, both descending."""
    return age_group_counts_of(pins_with_users(pins, users))


def median_followers_by_age_group(pins: DataFrame, users: DataFrame) -> DataFrame:
    """Exact median follower count per age group, ascending by label."""
    return age_group_medians_of(pins_with_users(pins, users, ("follower_count",)))


def users_joined_by_year(users: DataFrame, years=JOIN_YEARS) -> DataFrame:
    """User rows per join year within ``years``, ascending."""
    by_year = users.select(F.year("date_joined").alias("date_joined"))
    counts = by_year.where(F.col("date_joined").between(*years)).groupBy("date_joined") \
        .agg(_count("number_users_joined"))
    return counts.orderBy("date_joined")


def median_followers_by_join_year(pins: DataFrame, users: DataFrame, years=JOIN_YEARS) -> DataFrame:
    """Exact median follower count per poster join year within ``years``."""
    return join_year_medians_of(pins_with_users(pins, users, ("follower_count",), ("date_joined",)), years)


def median_followers_by_age_group_joined(pins: DataFrame, users: DataFrame, years=JOIN_YEARS) -> DataFrame:
    """Exact median follower count per age group, for posters who joined within ``years``."""
    return joined_age_group_medians_of(
        pins_with_users(pins, users, ("follower_count",), ("age", "date_joined")), years)


def top_category_by_country(pins: DataFrame, geo: DataFrame, n: int = 1) -> DataFrame:
    """Categories ranked ``n`` or better by post count within each country, ties kept."""
    counts = category_counts_by_country(pins, geo)
    # The window puts all NULL-country rows in one partition: NULL is one country here.
    return top_n_per_group(counts, ["country"], F.desc("category_count"), n) \
        .select("country", "category", "category_count")


def category_counts_by_country_folded(pins: DataFrame, geo: DataFrame) -> DataFrame:
    """Posts per country and category with spellings folded (case and white space ignored).

    Same joined rows as :func:`category_counts_by_country`; the keys are the
    folded names, so upper-case countries and recased categories count together.
    """
    joined = pins_with_geo(pins, geo)
    counts = joined.groupBy(poster_key(F.col("country")).alias("country_key"),
                            poster_key(F.col("category")).alias("category_key")).agg(_count("category_count"))
    return counts.orderBy(F.desc_nulls_last("country_key"), F.desc_nulls_last("category_count"))


# The daily reports: name -> (report over clean tables, clean inputs, aggregation, joined input).
DAILY_REPORTS = {
    "category_counts_by_country": (category_counts_by_country, ("pin", "geo"), country_counts_of, "pin_geo"),
    "category_counts_by_year": (category_counts_by_year, ("pin", "geo"), year_counts_of, "pin_geo"),
    "followers_by_country_poster": (followers_by_country_poster, ("pin", "geo"), follower_sums_of, "pin_geo"),
    "category_counts_by_age_group": (category_counts_by_age_group, ("pin", "user"), age_group_counts_of,
                                     "pin_user"),
    "median_followers_by_age_group": (median_followers_by_age_group, ("pin", "user"), age_group_medians_of,
                                      "pin_user"),
    "users_joined_by_year": (users_joined_by_year, ("user",), users_joined_by_year, "user"),
    "median_followers_by_join_year": (median_followers_by_join_year, ("pin", "user"), join_year_medians_of,
                                      "pin_user"),
    "median_followers_by_age_group_joined": (median_followers_by_age_group_joined, ("pin", "user"),
                                             joined_age_group_medians_of, "pin_user"),
}
