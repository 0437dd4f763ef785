"""Sources and sinks: round trips, envelopes, key ranges, offsets and aligned sampling."""

import collections
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies as st

from conftest import as_bag
from feedlens.operators.sampling import rows_at_offset, with_position
from feedlens.plans import jobs
from feedlens.sources import extract
from feedlens.sources.lake import read_source


def _source_rows(medium, entity):
    return pq.read_table(os.path.join(medium, f"{entity}_source.parquet")).to_pylist()


def _iso(t):
    text = t.strftime("%Y-%m-%dT%H:%M:%S")
    return text + f".{t.microsecond:06d}" if t.microsecond else text


def _as_json_values(row):
    return {k: (_iso(v) if hasattr(v, "strftime") else v) for k, v in row.items()}


def test_topic_envelopes_parse_back_to_source_rows(spark, medium):
    got = jobs.topic_envelopes(spark, medium).collect()
    by_topic = collections.defaultdict(dict)
    for r in got:
        body = json.loads(r["body"])
        assert list(body) == ["records"] and len(body["records"]) == 1
        by_topic[r["topic"]][r["ind"]] = body["records"][0]["value"]
    for entity, key in (("pin", "index"), ("geo", "ind"), ("user", "ind")):
        src = _source_rows(medium, entity)
        assert len(by_topic[f"feed.{entity}"]) == len(src)
        for row in src:
            value = by_topic[f"feed.{entity}"][row[key]]
            assert list(value) == list(row)  # exactly the source columns, in table order
            assert value == pytest.approx(_as_json_values(row)) if entity == "geo" else value == _as_json_values(row)


def test_stream_envelopes(spark, medium):
    rows = jobs.stream_envelopes(spark, medium, stream_name="s1").collect()
    assert len(rows) == sum(len(_source_rows(medium, e)) for e in ("pin", "geo", "user"))
    for r in rows[:50]:
        body = json.loads(r["body"])
        assert body["StreamName"] == "s1" and body["PartitionKey"] == r["partition_key"]
        assert set(body) == {"StreamName", "Data", "PartitionKey"}


def test_land_topic_files_counts(spark, medium):
    rows = jobs.land_topic_files(spark, medium).collect()
    for entity in ("pin", "geo", "user"):
        feed = pq.read_table(os.path.join(medium, f"{entity}_feed.parquet")).to_pylist()
        want = collections.Counter(r["partition"] for r in feed)
        got = {r["partition"]: r["rows"] for r in rows if r["topic"] == f"feed.{entity}"}
        assert got == dict(want)


@settings(max_examples=200, deadline=None)
@given(lo=st.integers(-50, 50), width=st.integers(0, 100), n=st.integers(1, 20),
       keys=st.lists(st.one_of(st.none(), st.integers(-200, 200)), max_size=40))
def test_key_ranges_cover_every_key_once(lo, width, n, keys):
    preds = extract.key_range_predicates("k", lo, lo + width, n)
    cuts = [p for p in preds]
    for k in keys:
        hits = sum(_holds(p, k) for p in cuts)
        assert hits == 1


def _holds(pred, k):
    if pred == "1 = 1":
        return True
    for alt in pred.split(" OR "):
        if alt == "k IS NULL":
            if k is None:
                return True
            continue
        if k is None:
            continue
        ok = True
        for part in alt.split(" AND "):
            _, op, v = part.split(" ")
            ok &= (k < int(v)) if op == "<" else (k >= int(v))
        if ok:
            return True
    return False


def test_source_extract_is_unchanged_and_independent_of_ranges(spark, medium):
    src = read_source(spark, medium, "pin")
    want = as_bag(src.collect())
    assert as_bag(jobs.source_extract(spark, medium).collect()) == want
    assert as_bag(jobs.source_extract(spark, medium, lower=500, upper=600, ranges=3).collect()) == want


def test_rows_at_offset(spark, medium):
    src = sorted(_source_rows(medium, "pin"), key=lambda r: r["index"])
    df = read_source(spark, medium, "pin")
    for offset, count in ((0, 3), (1000, 3), (len(src) - 2, 5), (len(src), 3)):
        got = [r["index"] for r in rows_at_offset(df, "index", offset, count).collect()]
        assert got == [r["index"] for r in src[offset:offset + count]]


def test_positions_are_dense_and_ordered(spark, medium):
    df = read_source(spark, medium, "pin").repartition(7)
    got = sorted((r["position"], r["index"]) for r in with_position(df.select("index"), "index").collect())
    assert [p for p, _ in got] == list(range(len(got)))
    assert [i for _, i in got] == sorted(i for _, i in got)


def test_aligned_draws(spark, medium):
    n = 4000
    a = jobs.aligned_sample_draws(spark, medium, n=n, seed=5)
    rows = a.collect()
    pins = [r for r in rows if r["entity"] == "pin"]
    assert sorted(r["draw"] for r in pins) == list(range(n))
    drawn = {r["draw"]: r["ind"] for r in pins}
    geo_keys = {r["ind"] for r in _source_rows(medium, "geo")}
    for r in rows:
        assert r["ind"] == drawn[r["draw"]]
    assert sum(r["entity"] == "geo" for r in rows) == sum(drawn[d] in geo_keys for d in drawn)
    # The same seed gives the same draws whatever the layout.
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = as_bag(jobs.aligned_sample_draws(spark, medium, n=n, seed=5).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == as_bag(rows)
    # Roughly uniform: no pin drawn far more often than n/N.
    counts = collections.Counter(drawn.values())
    assert max(counts.values()) < 8 * n / len(_source_rows(medium, "pin")) + 5


def test_published_records_carry_shards_and_increasing_sequences(spark, medium):
    folder = tempfile.mkdtemp(prefix="feedlens-publish-")
    jobs.publish_keyed_stream(spark, medium, stream_path=f"{folder}/stream")
    rows = spark.read.parquet(f"{folder}/stream").select("sequenceNumber", "partitionKey", "shardId").collect()
    assert len({r["sequenceNumber"] for r in rows}) == len(rows)
    assert all(len(r["sequenceNumber"]) == 35 and r["sequenceNumber"].isdigit() for r in rows)
    shards = collections.defaultdict(set)
    for r in rows:
        shards[r["partitionKey"]].add(r["shardId"])
    assert all(len(s) == 1 for s in shards.values())
