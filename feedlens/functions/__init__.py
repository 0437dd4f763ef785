"""Column expressions: parsing, formatting, banding. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from feedlens.functions.bands import age_group, band, follower_tier
from feedlens.functions.geo import coordinates_ok, latitude_ok, longitude_ok, pack_coordinates
from feedlens.functions.text import (SENTINEL, extract_save_path, join_name, parse_compact_count,
                                     poster_key, split_tags, strip_space)
from feedlens.functions.time import format_iso_timestamp, is_unreadable_timestamp, parse_iso_timestamp

__all__ = [
    "SENTINEL", "age_group", "band", "coordinates_ok", "extract_save_path", "follower_tier",
    "format_iso_timestamp", "is_unreadable_timestamp", "join_name", "latitude_ok", "longitude_ok",
    "pack_coordinates", "parse_compact_count", "parse_iso_timestamp", "poster_key", "split_tags",
    "strip_space",
]
