"""Column expressions on hand-made values, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions import (age_group, extract_save_path, follower_tier, format_iso_timestamp, join_name,
                                parse_compact_count, parse_iso_timestamp, poster_key, split_tags)

COUNTS = [
    ("10k", 10000), ("1.5k", 1500), ("2M", 2000000), ("75", 75), ("12K", None), (" 23k ", 23000),
    ("", None), (None, None), ("3000M", None), ("-1.5", -2), ("1.2345k", 1234), ("0.0000001M", 0),
    ("1.", None), ("+5", 5), ("2147483647", 2147483647), ("2147483648", None), ("1e3", None),
    ("User Info Error", None), ("1.5000", 1), ("4.35k", 4350), ("0.9999999M", 999999), ("\t7k\n", 7000),
]


def test_parse_compact_count(spark):
    df = spark.createDataFrame([(t,) for t, _ in COUNTS], "t string")
    got = [r[0] for r in df.select(parse_compact_count(F.col("t"))).collect()]
    assert got == [want for _, want in COUNTS]


def test_extract_save_path(spark):
    rows = [("Local save in /data/my art/board", "/data/my"), ("not saved", ""), (None, None),
            ("/data/art", "/data/art"), ("x/y z", "/y")]
    df = spark.createDataFrame([(a,) for a, _ in rows], "t string")
    assert [r[0] for r in df.select(extract_save_path(F.col("t"))).collect()] == [b for _, b in rows]


def test_join_name_keeps_two_spaces_and_nulls(spark):
    df = spark.createDataFrame([("Ann", "Ash"), ("Bo", None), (None, "X")], "a string, b string")
    assert [r[0] for r in df.select(join_name(F.col("a"), F.col("b"))).collect()] == ["Ann  Ash", None, None]


STAMPS = [
    ("2019-12-04T00:08:08", dt.datetime(2019, 12, 4, 0, 8, 8)),
    ("2019-12-04 00:08:08", dt.datetime(2019, 12, 4, 0, 8, 8)),
    ("2019-12-04T00:08:08.5", dt.datetime(2019, 12, 4, 0, 8, 8, 500000)),
    ("2019-12-04T00:08:08.123456", dt.datetime(2019, 12, 4, 0, 8, 8, 123456)),
    ("2019-12-04T00:08:08.1234567", None), ("2021-02-30T10:00:00", None), ("2020-02-29T10:00:00",
                                                                          dt.datetime(2020, 2, 29, 10)),
    ("not a time", None), ("", None), (None, None), ("2019/07/04 10:00", None), ("2019-07-04T24:00:00", None),
    ("2019-07-04T10:00:60", None), ("2019-07-04", None), ("2019-07-04T10:00:00Z", None),
    (" 2019-07-04T10:00:00", None), ("2019-07-04  10:00:00", None),
]


def test_parse_iso_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _ in STAMPS], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("t"))).collect()]
    assert got == [w for _, w in STAMPS]


def test_parse_iso_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([("2019-12-04T00:08:08",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = df.select(F.unix_micros(parse_iso_timestamp(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == int(dt.datetime(2019, 12, 4, 0, 8, 8, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_format_iso_timestamp_round_trip(spark):
    texts = ["2019-12-04T00:08:08", "2019-12-04T00:08:08.000001", "1999-01-01T23:59:59.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = [r[0] for r in df.select(format_iso_timestamp(parse_iso_timestamp(F.col("t")))).collect()]
    assert out == ["2019-12-04T00:08:08", "2019-12-04T00:08:08.000001", "1999-01-01T23:59:59.500000"]


@pytest.mark.parametrize("age,label", [(17, "50+"), (18, "18-24"), (24, "18-24"), (25, "25-35"), (35, "25-35"),
                                       (36, "36-50"), (50, "36-50"), (51, "50+"), (None, "50+")])
def test_age_group(spark, age, label):
    df = spark.createDataFrame([(age,)], "a int")
    assert df.select(age_group(F.col("a"))).first()[0] == label


def test_follower_tier(spark):
    vals = [None, 0, 999, 1000, 9999, 10000, 99999, 100000, 999999, 1000000]
    df = spark.createDataFrame([(v,) for v in vals], "f int")
    got = [r[0] for r in df.select(follower_tier(F.col("f"))).collect()]
    assert got == ["unknown", "<1k", "<1k", "1k-10k", "1k-10k", "10k-100k", "10k-100k", "100k-1M", "100k-1M", "1M+"]


def test_split_tags_and_poster_key(spark):
    df = spark.createDataFrame([("a, b,,a , ", "  Maple   Lantern\tStudio "), (None, None)], "t string, n string")
    rows = df.select(split_tags(F.col("t")), poster_key(F.col("n"))).collect()
    assert rows[0][0] == ["a", "b", "a"] and rows[0][1] == "maple lantern studio"
    assert rows[1][0] == [] and rows[1][1] is None


def test_exact_median_of_large_and_null_values(spark):
    from feedlens.operators.aggregates import exact_median
    rows = [("a", 2147483647), ("a", 2147483646), ("b", None), ("c", 1), ("c", 2), ("c", 2), ("c", 9),
            ("d", 5), (None, 3), (None, 4)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m").collect()}
    assert got == {"a": 2147483646.5, "b": None, "c": 2.0, "d": 5.0, None: 3.5}


def test_exact_median_against_brute_force(spark):
    import random
    import statistics
    rnd = random.Random(9)
    rows = [(rnd.choice(["a", "b", None]), rnd.choice([None, rnd.randint(-5000, 5000), rnd.randint(0, 2**31 - 1)]))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int")
    from feedlens.operators.aggregates import exact_median
    got = {r["g"]: r["m"] for r in exact_median(df, ["g"], "v", "m").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        want[g] = float(statistics.median(vals)) if vals else None
    assert got == want
