"""Cleaners for the three record types. Each is one projection of built-in
expressions, so it runs unchanged on batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from feedlens import schemas
from feedlens.functions import (SENTINEL, extract_save_path, join_name, pack_coordinates,
                                parse_compact_count, parse_iso_timestamp)
from feedlens.functions.time import format_iso_timestamp

RAW_PIN_COLUMNS = [f.name for f in schemas.PIN_PAYLOAD.fields]


def nullify_sentinel(df: DataFrame, sentinels=(SENTINEL,), columns=None) -> DataFrame:
    """Turn string cells exactly equal to a sentinel (whole cell, case-sensitive) into NULL."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[
        F.when(~F.col(c).isin(*sentinels), F.col(c)).alias(c) if c in targets else F.col(c)
        for c in df.columns])


def as_timestamp(df: DataFrame, name: str) -> Column:
    """Column ``name`` as a UTC timestamp, whether it holds ISO text or a timestamp."""
    kind = df.schema[name].dataType
    c = F.col(name)
    if isinstance(kind, T.StringType):
        return parse_iso_timestamp(c)
    if isinstance(kind, T.TimestampNTZType):
        return parse_iso_timestamp(format_iso_timestamp(c))
    return c.cast("timestamp")


def clean_pin(raw: DataFrame, sentinels=(SENTINEL,), keep=()) -> DataFrame:
    """Raw pins (feed, source or stream payload) to the clean pin table.

    Sentinel cells become NULL first; then compact follower counts are parsed,
    the key is renamed ``ind`` and the save path is extracted. Columns named in
    ``keep`` are passed through unchanged after the clean ones.
    """
    text = [c for c in RAW_PIN_COLUMNS if isinstance(raw.schema[c].dataType, T.StringType)]
    df = nullify_sentinel(raw.select(*RAW_PIN_COLUMNS, *[k for k in keep if k not in RAW_PIN_COLUMNS]),
                          sentinels, text)
    return df.select(
        F.col("index").try_cast("int").alias("ind"), "unique_id", "title", "description",
        parse_compact_count(F.col("follower_count")).alias("follower_count"),
        "poster_name", "tag_list", "is_image_or_video", "image_src",
        extract_save_path(F.col("save_location")).alias("save_location"), "category", *keep)


def clean_geo(raw: DataFrame, keep=()) -> DataFrame:
    """Raw locations to the clean table: coordinates packed, time parsed as UTC."""
    return raw.select(
        F.col("ind").try_cast("int").alias("ind"), "country",
        pack_coordinates(F.col("latitude"), F.col("longitude")).alias("coordinates"),
        as_timestamp(raw, "timestamp").alias("timestamp"), *keep)


def clean_user(raw: DataFrame, sep: str = "  ", keep=()) -> DataFrame:
    """Raw users to the clean table: names joined by ``sep``, join time parsed as UTC."""
    return raw.select(
        F.col("ind").try_cast("int").alias("ind"),
        join_name(F.col("first_name"), F.col("last_name"), sep).alias("user_name"),
        F.col("age").try_cast("int").alias("age"),
        as_timestamp(raw, "date_joined").alias("date_joined"), *keep)


CLEANERS = {"pin": clean_pin, "geo": clean_geo, "user": clean_user}
