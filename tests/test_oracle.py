"""Every batch query with reference SQL returns the same bag of rows as DuckDB running that SQL."""

import pytest

from conftest import assert_same_bag, data_dir, duck
from feedlens.plans import jobs
from feedlens.plans import sql as reference_sql
from feedlens.streaming import jobs as stream_jobs
from feedlens.streaming import sql as stream_sql

NAMES = [n for n in reference_sql.available() if hasattr(jobs, n)]


def test_every_sql_has_a_job():
    assert set(reference_sql.available()) <= set(NAMES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same_bag(getattr(jobs, name)(spark, root), duck(root, reference_sql.load(name)))


SORTED = {
    "category_counts_by_country": [("country", True), ("category_count", True)],
    "category_counts_by_year": [("post_year", True), ("category_count", True)],
    "followers_by_country_poster": [("follower_count", True)],
    "category_counts_by_age_group": [("age_group", True), ("category_count", True)],
    "median_followers_by_age_group": [("age_group", False)],
    "users_joined_by_year": [("date_joined", False)],
}


@pytest.mark.parametrize("name", sorted(SORTED))
def test_sorted_reports_come_in_order(spark, medium, name):
    rows = getattr(jobs, name)(spark, medium).collect()
    keys = SORTED[name]

    def sort_key(r):
        out = []
        for col, desc in keys:
            v = r[col]
            if desc:  # descending with NULLs last
                out.append((v is None, _neg(v)))
            else:     # ascending with NULLs first
                out.append((v is not None, v))
        return out

    assert [sort_key(r) for r in rows] == sorted(sort_key(r) for r in rows)


def _neg(v):
    if v is None:
        return 0
    if isinstance(v, str):
        return tuple(-ord(c) for c in v) + (1,)
    return -v


STREAM_NAMES = stream_sql.available()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", STREAM_NAMES)
def test_stream_queries_match_reference_sql(spark, name, scale):
    root = data_dir(scale)
    assert_same_bag(getattr(stream_jobs, name)(spark, root), duck(root, stream_sql.load(name)))
