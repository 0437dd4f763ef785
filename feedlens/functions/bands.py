"""Banding of ages and follower counts into labelled groups."""

from pyspark.sql import Column, functions as F

# Age bands of the reports: label, lowest age, highest age (both included).
AGE_BANDS = (("18-24", 18, 24), ("25-35", 25, 35), ("36-50", 36, 50))
# Label for everything else: over 50, under 18, unknown age and no user.
AGE_OTHER = "50+"

# Follower tiers: label and the exclusive upper bound of the tier.
FOLLOWER_TIERS = (("<1k", 1000), ("1k-10k", 10000), ("10k-100k", 100000), ("100k-1M", 1000000))
FOLLOWER_TOP = "1M+"
FOLLOWER_UNKNOWN = "unknown"


def band(c: Column, bands=AGE_BANDS, other: str = AGE_OTHER) -> Column:
    """Label of the first inclusive ``(label, lo, hi)`` band holding ``c``, else ``other``."""
    out = None
    for label, lo, hi in bands:
        cond = c.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(other)


def age_group(age: Column) -> Column:
    return band(age)


def follower_tier(f: Column) -> Column:
    out = F.when(f.isNull(), FOLLOWER_UNKNOWN)
    for label, upper in FOLLOWER_TIERS:
        out = out.when(f < upper, label)
    return out.otherwise(FOLLOWER_TOP)
