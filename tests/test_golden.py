"""Hand-made feed rows with every edge the reports care about, and their expected reports.

Key 6 is repeated in every feed, key 7 has only a pin, key 9 has no pin.
"""

import pytest

from conftest import as_bag
from feedlens import schemas
from feedlens.operators.cleaning import clean_geo, clean_pin, clean_user
from feedlens.plans import reports

PINS = [  # index, poster_name, follower_count, category, save_location
    (1, "ann", "10k", "art", "saved in /data/art"), (2, "ann", "25", "art", "/data/my art"),
    (3, "bo", "2M", "diy", "not saved"), (4, "User Info Error", "User Info Error", "diy", None),
    (5, "cy", "1.5k", "art", "/data/art"), (6, "di", "75", "food", "/data/food"),
    (6, "di", "75", "food", "/data/food"), (7, "ed", "", "food", "User Info Error"),
    (8, "fay", "3000M", "art", "/data/art"),
]
GEO = [
    (1, "2018-01-01T00:00:00", -33.5, -70.5, "Chile"), (2, "2022-12-31T23:59:59", -33.5, -70.5, "Chile"),
    (3, "2017-12-31T23:59:59", -1.25, 36.75, "Kenya"), (4, "2023-01-01T00:00:00", None, 36.75, "Kenya"),
    (5, "2020-06-15T12:00:00", -1.25, 36.75, "Kenya"), (6, "2020-02-29T08:00:00", -33.5, -70.5, "Chile"),
    (6, "2020-02-29T08:00:00", -33.5, -70.5, "Chile"), (8, "not a time", -33.5, -70.5, "Chile"),
    (9, "2019-05-05T05:05:05", 27.75, 85.25, "Nepal"),
]
USERS = [
    (1, "Ann", "Ash", 18, "2015-01-01T00:00:00"), (2, "Ann", "Elm", 24, "2020-12-31T23:59:59"),
    (3, "Bo", None, 25, "2014-12-31T23:59:59"), (4, "Al", "Oak", 35, "2021-01-01T00:00:00"),
    (5, "Cy", "Fir", 36, "2017-03-01T00:00:00"), (6, "Di", "Yew", 50, "2017-04-01T00:00:00"),
    (6, "Di", "Yew", 50, "2017-04-01T00:00:00"), (8, "Fay", "Bay", 17, "2015-07-01T00:00:00"),
    (9, "Gil", "Box", 51, "2020-01-01T00:00:00"),
]


@pytest.fixture(scope="module")
def clean(spark):
    pin_rows = [(i, f"p-{i}", "t", "d", name, fc, "a,b", "image", "src", 1, loc, cat, 0)
                for i, name, fc, cat, loc in PINS]
    pins = clean_pin(spark.createDataFrame(pin_rows, schemas.PIN_FEED))
    geo = clean_geo(spark.createDataFrame([r + (0,) for r in GEO], schemas.GEO_FEED))
    users = clean_user(spark.createDataFrame([r + (0,) for r in USERS], schemas.USER_FEED))
    return pins, geo, users


def test_clean_pins(clean):
    got = as_bag(clean[0].select("ind", "poster_name", "follower_count", "save_location").collect())
    assert got == as_bag([(1, "ann", 10000, "/data/art"), (2, "ann", 25, "/data/my"), (3, "bo", 2000000, ""),
                          (4, None, None, None), (5, "cy", 1500, "/data/art"), (6, "di", 75, "/data/food"),
                          (6, "di", 75, "/data/food"), (7, "ed", None, None), (8, "fay", None, "/data/art")])


def test_clean_geo_and_users(clean):
    geo = {r["ind"]: r for r in clean[1].collect()}
    assert geo[4]["coordinates"] == [None, 36.75] and geo[8]["timestamp"] is None
    users = {r["ind"]: r for r in clean[2].collect()}
    assert users[1]["user_name"] == "Ann  Ash" and users[3]["user_name"] is None


EXPECTED = {
    "category_counts_by_country": [("Kenya", "diy", 2), ("Kenya", "art", 1), ("Chile", "food", 4),
                                   ("Chile", "art", 3), (None, "food", 1)],
    "category_counts_by_year": [(2022, "art", 1), (2020, "food", 4), (2020, "art", 1), (2018, "art", 1)],
    "followers_by_country_poster": [("Kenya", "bo", 2000000), ("Chile", "ann", 10025), ("Kenya", "cy", 1500),
                                    ("Chile", "di", 300), ("Chile", "fay", None), ("Kenya", None, None),
                                    (None, "ed", None)],
    "category_counts_by_age_group": [("art", "50+", 1), ("food", "50+", 1), ("food", "36-50", 4),
                                     ("art", "36-50", 1), ("diy", "25-35", 2), ("art", "18-24", 2)],
    "median_followers_by_age_group": [("18-24", 5012.5), ("25-35", 2000000.0), ("36-50", 75.0), ("50+", None)],
    "users_joined_by_year": [(2015, 2), (2017, 3), (2020, 2)],
    "median_followers_by_join_year": [(2015, 10000.0), (2017, 75.0), (2020, 25.0)],
    "median_followers_by_age_group_joined": [("18-24", 5012.5), ("36-50", 75.0), ("50+", None)],
}


SORT_COLUMN = {"category_counts_by_country": 0, "category_counts_by_year": 0, "followers_by_country_poster": 2,
               "category_counts_by_age_group": 1, "median_followers_by_age_group": 0, "users_joined_by_year": 0}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(clean, name):
    build, needs = reports.DAILY_REPORTS[name][:2]
    tables = {"pin": clean[0], "geo": clean[1], "user": clean[2]}
    rows = build(*[tables[n] for n in needs]).collect()
    assert as_bag(rows) == as_bag(EXPECTED[name])
    if name in SORT_COLUMN:  # the leading sort key comes in the documented order
        i = SORT_COLUMN[name]
        assert [tuple(r)[i] for r in rows] == [r[i] for r in EXPECTED[name]]


def test_filled_followers_and_top_category(clean):
    filled = reports.followers_by_country_poster(clean[0], clean[1], fill=0).collect()
    assert {(r[0], r[1]): r[2] for r in filled}[("Chile", "fay")] == 0
    top = as_bag(reports.top_category_by_country(clean[0], clean[1]).collect())
    assert top == as_bag([("Kenya", "diy", 2), ("Chile", "food", 4), (None, "food", 1)])
