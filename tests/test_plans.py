"""Physical-plan guards: no pairwise joins, and pruning reaches the Parquet scan."""

import inspect

import pytest
from pyspark.sql import types as T

from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user
from feedlens.plans import analytics, reports
from feedlens.sources.lake import read_feed

PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def clean(spark, medium):
    return {"pin": clean_pin(read_feed(spark, medium, "pin")), "geo": clean_geo(read_feed(spark, medium, "geo")),
            "user": clean_user(read_feed(spark, medium, "user")),
            "pin_feed": read_feed(spark, medium, "pin"), "geo_feed": read_feed(spark, medium, "geo"),
            "user_feed": read_feed(spark, medium, "user")}


@pytest.mark.parametrize("name", sorted(reports.DAILY_REPORTS))
def test_reports_have_no_pairwise_joins(clean, name):
    build, needs = reports.DAILY_REPORTS[name][:2]
    plan = _plan(build(*[clean[n] for n in needs]))
    assert not any(p in plan for p in PAIRWISE)


ANALYTICS = [n for n, f in inspect.getmembers(analytics, inspect.isfunction)
             if f.__module__ == analytics.__name__ and not n.startswith("_")]


@pytest.mark.parametrize("name", ANALYTICS)
def test_analytics_have_no_pairwise_joins(clean, name):
    fn = getattr(analytics, name)
    params = list(inspect.signature(fn).parameters)
    args = {"pins": clean["pin"], "geo": clean["geo"], "users": clean["user"], "geo_feed": clean["geo_feed"],
            "raw_pins": clean["pin_feed"]}
    plan = _plan(fn(*[args[p] for p in params if p in args]))
    assert not any(p in plan for p in PAIRWISE)


def test_pruning_reaches_the_scan(clean):
    plan = _plan(reports.category_counts_by_country(clean["pin"], clean["geo"]))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    pin_scan = next(s for s in scans if "pin_feed" in s)
    assert "description" not in pin_scan and "title" not in pin_scan and "category" in pin_scan
    geo_scan = next(s for s in scans if "geo_feed" in s)
    assert "latitude" not in geo_scan and "IsNotNull(ind)" in geo_scan
