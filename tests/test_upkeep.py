"""Stored tables that are merged, synced, purged and released. All records here are made up for the tests."""

import collections
import datetime as dt

import pytest

from conftest import as_bag
from feedlens import schemas
from feedlens.plans import jobs, upkeep
from feedlens.sources.lake import read_stored, write_stored
from feedlens.streaming import jobs as stream_jobs
from feedlens.workspace import run_folder


def rows(df):
    return as_bag(df.collect())


GEO = schemas.GEO_SOURCE


def test_a_profile_needs_different_events(spark):
    users = [(i, 20, dt.datetime(2020, 1, 1)) for i in range(5)] + [(i, None, None) for i in (10, 10, 10, 10, 11)]
    pins = spark.createDataFrame([(i, "c") for i in {u[0] for u in users}] + [(0, "c"), (None, "c")], "ind int, category string")
    geo = spark.createDataFrame([(i, "Land") for i in range(5)], "ind int, country string")
    users = spark.createDataFrame(users, "ind int, age int, date_joined timestamp")
    assert rows(upkeep.anonymous_events(pins, geo, users)) == [("Land", "18-24", 2020, "c")] * 6
    assert len(rows(upkeep.anonymous_events(pins, geo, users, least=2))) == 11


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_stored_texts_come_back_unchanged(spark, fmt):
    texts = ["", None, " a ", "\n", "a\r\nb", 'say "no"', '"', '""', "a,b", "\\", '\\"', "\\n", "é😀", "null", "\t", "#x", "'"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)] + [(None, None, None)], "i int, a string, b string")
    path = f"{run_folder(spark, 'formats')}/t"
    write_stored(df.repartition(3), path, fmt)
    assert rows(read_stored(spark, path, fmt, df.schema)) == rows(df)


def test_named_tables_are_continued(spark, small):
    folder = run_folder(spark, "named")
    names = {e: f"test_{e}_{folder[-8:]}" for e in ("pin", "geo", "user")}
    first = rows(stream_jobs.stream_named_tables(spark, small, names, folder))
    keys = collections.Counter(r[0] for r in spark.read.parquet(f"{small}/stream_records.parquet").select("partitionKey").collect())
    for entity in names:
        assert sum(r[2] for r in first if r[0] == entity) == keys[f"df_{entity}"] == spark.table(names[entity]).count()
    assert rows(stream_jobs.stream_named_tables(spark, small, names, folder)) == first


def test_reposts_form_groups(spark):
    """A chain of 100 texts, each a near copy of the one before only; 300 equal texts; and texts of their own."""
    from feedlens.operators.similarity import near_duplicate_groups
    words = [f"w{i}" for i in range(300)]
    chain = [(i, " ".join(words[i * 2:i * 2 + 60])) for i in range(1, 101)]
    same = [(i, "Just  one text\n") for i in range(1000, 1300)] + [(999, "just one TEXT")]
    alone = [(2000, "two words"), (2001, "two words"), (2002, None), (2003, "on its own here"), (2004, "")]
    df = spark.createDataFrame(chain + same + alone, "index long, text string")
    got = {r[0]: (r[1], r[2]) for r in near_duplicate_groups(df, "index", "text", run_folder(spark, "g"), near=4).collect()}
    assert {got[i] for i, _ in same} == {(999, 301)}
    assert {got[i] for i, _ in chain} == {(1, 100)} and len(got) == 401


def test_job_groups_equal_linked_pairs(spark, medium):
    pairs = jobs.near_duplicate_descriptions(spark, medium).collect()
    group = {}
    for a, b, _ in pairs:
        members = group.get(a, {a}) | group.get(b, {b})
        for m in members:
            group[m] = members
    got = {r[0]: (r[1], r[2]) for r in jobs.repost_groups(spark, medium).collect()}
    sentinel = {r[0] for r in spark.read.parquet(f"{medium}/pin_source.parquet").where("description = 'User Info Error'")
                .select("index").collect()}
    assert got == {i: (min(m), len(m)) for i, m in group.items() if i not in sentinel}
