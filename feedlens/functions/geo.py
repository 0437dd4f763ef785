"""Coordinate expressions."""

from pyspark.sql import Column, functions as F


def pack_coordinates(lat: Column, lon: Column) -> Column:
    """Two-element ``[latitude, longitude]``; NULL elements stay in place."""
    return F.array(lat.cast("double"), lon.cast("double"))


def latitude_ok(lat: Column) -> Column:
    return lat.isNotNull() & lat.between(-90.0, 90.0)


def longitude_ok(lon: Column) -> Column:
    return lon.isNotNull() & lon.between(-180.0, 180.0)


def coordinates_ok(lat: Column, lon: Column) -> Column:
    """Both present and inside the valid range, bounds included."""
    return latitude_ok(lat) & longitude_ok(lon)
