"""Approximate and sampled queries stay within their stated error bounds."""

import collections
import math

import pytest

from feedlens.operators.cleaning import clean_pin
from feedlens.plans import jobs
from feedlens.sources.lake import read_feed


@pytest.fixture(scope="module")
def pins(spark, medium):
    return clean_pin(read_feed(spark, medium, "pin")).collect()


def test_approx_distinct_posters(spark, medium):
    exact = {r["country"]: r["posters"] for r in jobs.distinct_posters_by_country(spark, medium).collect()}
    est = {r["country"]: r["posters_est"] for r in jobs.approx_distinct_posters_by_country(spark, medium).collect()}
    assert set(est) == set(exact)
    for country, n in exact.items():
        assert abs(est[country] - n) <= 0.05 * n


def test_approx_quantiles(spark, medium, pins):
    values = collections.defaultdict(list)
    cats = set()
    for p in pins:
        cats.add(p["category"])
        if p["follower_count"] is not None:
            values[p["category"]].append(p["follower_count"])
    got = {r["category"]: r for r in jobs.approx_follower_quantiles_by_category(spark, medium).collect()}
    assert set(got) == cats
    for cat in cats:
        vs = sorted(values.get(cat, []))
        assert got[cat]["values"] == len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            if not vs:
                assert v is None
                continue
            at_most = sum(x <= v for x in vs) / len(vs)
            below = sum(x < v for x in vs) / len(vs)
            assert at_most >= q - 0.01 and below <= q + 0.01


def test_heavy_hitters(spark, medium, pins):
    counts = collections.Counter(p["poster_name"] for p in pins if p["poster_name"] is not None)
    n = sum(counts.values())
    got = {r["poster_name"]: r["posts_est"] for r in jobs.heavy_hitter_posters(spark, medium).collect()}
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * n


def test_sampled_category_counts(spark, medium, pins):
    f = 0.01
    true = collections.Counter(p["category"] for p in pins)
    got = {r["category"]: r["posts_est"] for r in jobs.sampled_category_counts(spark, medium).collect()}
    assert set(got) <= set(true)
    for cat, c in true.items():
        assert abs(got.get(cat, 0.0) - c) <= 4 * math.sqrt(c * (1 - f) / f) + 1 / f
    again = {r["category"]: r["posts_est"] for r in jobs.sampled_category_counts(spark, medium).collect()}
    assert again == got


def test_heavy_hitters_of_made_up_posters(spark):
    # Made-up posters: one holds a third of all rows, the rest follow a long tail.
    import random
    from feedlens.plans.analytics import heavy_hitter_posters
    rnd = random.Random(3)
    names = ["hot"] * 3000 + [f"t{int(rnd.paretovariate(1.2))}" for _ in range(6000)] + [None] * 50
    df = spark.createDataFrame([(x,) for x in names], "poster_name string").repartition(6)
    got = {r["poster_name"]: r["posts_est"] for r in heavy_hitter_posters(df).collect()}
    true = collections.Counter(x for x in names if x is not None)
    assert all(abs(n - true[x]) <= 9 for x, n in got.items())
    assert {x for x, n in true.items() if n >= 90} <= set(got) and all(true[x] >= 45 for x in got)
    assert heavy_hitter_posters(df.where("false")).count() == 0
