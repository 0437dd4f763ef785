"""String column expressions used by the cleaners and reports."""

from pyspark.sql import Column, functions as F

# Marker the profile lookup writes into a cell when it fails.
SENTINEL = "User Info Error"

# Optional sign, digits, optional fraction, optional thousand/million suffix.
_COMPACT = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?([kM]?)$"
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_compact_count(c: Column) -> Column:
    """Read compact counts such as ``892``, ``23k``, ``1.5k`` or ``2M`` as INT.

    The text is trimmed; ``k`` multiplies by a thousand and ``M`` by a million
    (case-sensitive) and the result is floored. The multiplication is done by
    moving the decimal point in the text, so it is exact for any number of
    fraction digits. Anything else, and values outside INT range, give NULL.
    """
    t = strip_space(c)
    sign, whole, frac, suffix = (F.regexp_extract(t, _COMPACT, i) for i in (1, 2, 3, 4))
    # Fraction digits that move in front of the point, and those left behind it.
    moved = F.when(suffix == "k", F.rpad(frac, 3, "0")) \
        .when(suffix == "M", F.rpad(frac, 6, "0")).otherwise(F.lit(""))
    behind = F.when(suffix == "k", F.substring(frac, 4, 1 << 30)) \
        .when(suffix == "M", F.substring(frac, 7, 1 << 30)).otherwise(frac)
    magnitude = F.concat(whole, moved).try_cast("decimal(38,0)")
    floored = F.when(sign != "-", magnitude) \
        .when(behind.rlike("[1-9]"), F.try_subtract(-magnitude, F.lit(1))) \
        .otherwise(-magnitude)
    return F.when(t.rlike(_COMPACT), floored.try_cast("int"))


def extract_save_path(c: Column) -> Column:
    """First ``/`` and the run of non-white-space characters after it; ``''`` if none."""
    return F.regexp_extract(c, r"/\S+", 0)


def join_name(first: Column, last: Column, sep: str = "  ") -> Column:
    """First and last name joined by ``sep``; NULL when either part is NULL."""
    return F.concat(first, F.lit(sep), last)


def poster_key(c: Column) -> Column:
    """Name folded for matching: trimmed, inner white space collapsed, lower-cased."""
    return F.lower(F.regexp_replace(strip_space(c), r"\s+", " "))


def split_tags(c: Column) -> Column:
    """Comma-separated tags, each trimmed, empty pieces dropped; NULL gives []."""
    pieces = F.transform(F.split(F.coalesce(c, F.lit("")), ","), strip_space)
    return F.filter(pieces, lambda p: p != "")
