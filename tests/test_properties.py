"""Property tests: parsers against exact Python references on generated text, and report laws."""

import datetime as dt
import decimal
import math
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from feedlens.functions import parse_compact_count, parse_iso_timestamp
from feedlens.operators.cleaning import clean_geo, clean_pin
from feedlens.operators.joins import left_join
from feedlens.plans import reports
from feedlens.sources.lake import read_feed

COMPACT = re.compile(r"^([+-]?)([0-9]+)(?:\.([0-9]+))?([kM]?)$")


def compact_reference(text):
    if text is None:
        return None
    m = COMPACT.match(text.strip(" \t\n\r\f\v"))
    if not m:
        return None
    sign, whole, frac, suffix = m.groups()
    value = decimal.Decimal(f"{whole}.{frac or '0'}") * {"": 1, "k": 1000, "M": 1000000}[suffix]
    value = -value if sign == "-" else value
    out = math.floor(value)
    return out if -2**31 <= out < 2**31 else None


compact_texts = st.one_of(
    st.builds(lambda sp, sg, w, f, sx, sp2: f"{sp}{sg}{w}{f}{sx}{sp2}",
              st.sampled_from(["", " ", "\t"]), st.sampled_from(["", "+", "-"]),
              st.text("0123456789", min_size=0, max_size=12),
              st.one_of(st.just(""), st.text("0123456789", min_size=0, max_size=9).map(lambda d: "." + d)),
              st.sampled_from(["", "k", "M", "K", "m", "x"]), st.sampled_from(["", " "])),
    st.text(max_size=8), st.none())


@settings(max_examples=5, deadline=None)
@given(st.lists(compact_texts, min_size=50, max_size=200))
def test_parse_compact_count_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_compact_count(F.col("t"))).collect()]
    assert got == [compact_reference(t) for t in texts]


ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?$")


def iso_reference(text):
    m = ISO.match(text) if text is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


iso_texts = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac: f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}",
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["T", " ", "  ", "t"]),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    st.one_of(st.just(""), st.text("0123456789", min_size=0, max_size=7).map(lambda d: "." + d)))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(iso_texts, st.text(max_size=12)), min_size=50, max_size=200))
def test_parse_iso_timestamp_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("t"))).collect()]
    assert got == [iso_reference(t) for t in texts]


def test_country_counts_add_up_to_joined_rows(spark, medium):
    pins, geo = clean_pin(read_feed(spark, medium, "pin")), clean_geo(read_feed(spark, medium, "geo"))
    total = reports.category_counts_by_country(pins, geo).agg(F.sum("category_count")).first()[0]
    assert total == left_join(pins.select("ind"), geo.select("ind")).count()
    assert total >= pins.count()
