"""Near duplicates against brute force, clustering and classification sanity, the daily run."""

import collections
import itertools
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedlens.functions import coordinates_ok
from feedlens.operators.cleaning import clean_pin
from feedlens.operators.learning import category_label, holdout_split, predict_categories, train_category_model
from feedlens.plans import jobs
from feedlens.sources.lake import read_feed


def _shingles(text):
    words = text.lower().split()
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) >= 3 else set()


def test_near_duplicates_against_brute_force(spark, medium):
    rows = pq.read_table(os.path.join(medium, "pin_source.parquet"), columns=["index", "description"]).to_pylist()
    sets = {r["index"]: _shingles(r["description"]) for r in rows if r["description"] is not None}
    sets = {k: v for k, v in sets.items() if v}
    by_shingle = collections.defaultdict(set)
    for k, v in sets.items():
        for s in v:
            by_shingle[s].add(k)
    candidates = set()
    for ids in by_shingle.values():
        candidates.update(itertools.combinations(sorted(ids), 2))
    true = {}
    for a, b in candidates:
        sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if sim >= 0.8:
            true[(a, b)] = sim
    got = {(r[0], r[1]): r[2] for r in jobs.near_duplicate_descriptions(spark, medium).collect()}
    assert set(got) <= set(true)
    for pair, sim in got.items():
        assert abs(sim - true[pair]) < 1e-12
    assert len(got) >= 0.95 * len(true) and len(true) > 0


def test_near_duplicates_handle_copies_and_short_texts(spark):
    # Made-up descriptions: an exact copy, a one-word change, a short text and a NULL.
    base = "one two three four five six seven eight nine ten eleven twelve"
    df = spark.createDataFrame([(1, base), (2, base), (3, base.replace("six", "SIX!")), (4, "too short"),
                                (5, None), (6, "  ONE two THREE four five six seven eight nine ten eleven twelve ")],
                               "index long, description string")
    from feedlens.operators.similarity import near_duplicate_pairs
    got = {(r[0], r[1]): r[2] for r in near_duplicate_pairs(df, "index", "description").collect()}
    assert got == {(1, 2): 1.0, (1, 6): 1.0, (2, 6): 1.0}


def test_location_clusters(spark, medium):
    out = jobs.geo_location_clusters(spark, medium, k=5).collect()
    geo = spark.read.parquet(os.path.join(medium, "geo_feed.parquet"))
    valid = geo.where(coordinates_ok(F.col("latitude"), F.col("longitude"))).count()
    assert len(out) == 5 and sum(r["locations"] for r in out) == valid
    for r in out:
        assert -90 <= r["center_lat"] <= 90 and -180 <= r["center_lon"] <= 180 and r["mean_km"] >= 0


def test_classifier_beats_or_matches_the_prior(spark, medium):
    pins = clean_pin(read_feed(spark, medium, "pin")).where(F.col("category").isNotNull())
    train, test = holdout_split(pins)
    scored = predict_categories(train_category_model(train), test, keep=("category",))
    acc = scored.select(F.avg((F.col("predicted_category") == category_label(F.col("category"))).cast("double"))).first()[0]
    prior = train.groupBy(category_label(F.col("category")).alias("c")).count().orderBy(F.desc("count")).first()["c"]
    base = test.select(F.avg((category_label(F.col("category")) == prior).cast("double"))).first()[0]
    assert acc >= base - 0.02
    labelled = jobs.category_text_classifier(spark, medium).collect()
    missing = pins.sparkSession.read.parquet(os.path.join(medium, "pin_feed.parquet"))
    assert len(labelled) == clean_pin(missing).where(F.col("category").isNull()).count()


def test_daily_feed_reports_store_every_table(spark, medium):
    summary = {r["table"]: r["rows"] for r in jobs.daily_feed_reports(spark, medium).collect()}
    assert set(summary) == {"clean_pin", "clean_geo", "clean_user", "category_counts_by_country",
                            "category_counts_by_year", "followers_by_country_poster",
                            "category_counts_by_age_group", "median_followers_by_age_group",
                            "users_joined_by_year", "median_followers_by_join_year",
                            "median_followers_by_age_group_joined"}
    assert summary["category_counts_by_country"] == jobs.category_counts_by_country(spark, medium).count()
    assert summary["clean_pin"] == read_feed(spark, medium, "pin").count()


def test_daily_reports_equal_the_standalone_reports(spark, medium):
    import tempfile
    from conftest import as_bag
    from feedlens.plans.daily import read_feed_tables, run_daily_reports
    from feedlens.plans.reports import DAILY_REPORTS
    out = tempfile.mkdtemp(prefix="feedlens-daily-")
    run_daily_reports(spark, read_feed_tables(spark, medium), out).collect()
    clean = {"pin": clean_pin(read_feed(spark, medium, "pin"))}
    from feedlens.operators.cleaning import clean_geo, clean_user
    clean["geo"] = clean_geo(read_feed(spark, medium, "geo"))
    clean["user"] = clean_user(read_feed(spark, medium, "user"))
    for name, (build, needs, _, _) in DAILY_REPORTS.items():
        stored = spark.read.parquet(f"{out}/{name}.parquet").collect()
        assert as_bag(stored) == as_bag(build(*[clean[n] for n in needs]).collect()), name


def test_bucketed_daily_run_equals_the_plain_one_without_join_shuffles(spark, medium):
    import tempfile
    from conftest import as_bag
    from feedlens.plans.daily import _bucketed_left_join, _store_clean, read_feed_tables, run_daily_reports
    from feedlens.plans.reports import PIN_GEO_COLUMNS
    tables = read_feed_tables(spark, medium)
    out = tempfile.mkdtemp(prefix="feedlens-bucketed-")
    plain = run_daily_reports(spark, tables, f"{out}/plain")
    bucketed = run_daily_reports(spark, tables, f"{out}/bucketed", buckets=8)
    assert as_bag(plain.collect()) == as_bag(bucketed.collect())
    for name in ("category_counts_by_country", "followers_by_country_poster", "median_followers_by_age_group"):
        a = spark.read.parquet(f"{out}/plain/{name}.parquet").collect()
        b = spark.read.parquet(f"{out}/bucketed/{name}.parquet").collect()
        assert as_bag(a) == as_bag(b)
    from feedlens.operators.cleaning import clean_geo
    pins = _store_clean(clean_pin(tables["pin"]), f"{out}/probe", "pin", 8, "probe")
    geo = _store_clean(clean_geo(tables["geo"]), f"{out}/probe", "geo", 8, "probe")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # show the plan a large table would get
    try:
        plan = _bucketed_left_join(pins, geo["keyed"], *PIN_GEO_COLUMNS)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    join_part = plan[plan.index("SortMergeJoin"):] if "SortMergeJoin" in plan else plan
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning(ind" not in join_part
