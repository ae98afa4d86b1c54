"""Query tests on small synthetic datasets with hand-computed expected results."""

import json
import math
from datetime import UTC, datetime

from stayscout.plans import lodging, pulse, release, streams, zones
from tests.support import assert_same_rows, write_tables

# A single-word text with this lexicon weight has a sentiment score of 0.5.
HALF_SCORE_WEIGHT = math.sqrt(5)
LEXICON = [
    ("good", "word", HALF_SCORE_WEIGHT),
    ("bad", "word", -HALF_SCORE_WEIGHT),
    ("clean", "word", 2.0),
    ("noisy", "word", -1.0),
    ("not", "negate", -0.75),
]
NORTH = {"city": "North", "state": "ON", "latitude": 10.0, "longitude": 10.0}
SOUTH = {"city": "South", "state": "TX", "latitude": -10.0, "longitude": -10.0}
SITES = [(1, 10.0, 10.0), (2, -10.0, -10.0)]
BUSINESSES = [{"business_id": "n", **NORTH}, {"business_id": "s", **SOUTH}]


def test_business_release_changes(spark, tmp_path):
    records = [
        {"business_id": "a", "name": "Superseded"},
        {"business_id": "a", "name": "Same"},
        {"business_id": "b", "name": "Renamed", "stars": None},
        {"business_id": "c"},
    ]
    data_dir = write_tables(
        tmp_path,
        dump_lines=[
            (n, "business.json", json.dumps(record)) for n, record in enumerate(records)
        ],
        businesses=[
            {"business_id": "a", "name": "Same"},
            {"business_id": "b", "name": "Old", "stars": 4.0},
            {"business_id": "gone"},
        ],
    )
    expected = [
        ("a", "unchanged", None),
        ("b", "changed", "name, stars"),
        ("c", "new", None),
    ]
    assert_same_rows(release.business_release_changes(spark, data_dir), expected)


def test_listing_revenue_coverage(spark, tmp_path):
    valid_row = {**NORTH, "price": "$90", "reviews_per_month": 1.0}
    overrides = [
        {"latitude": None, "price": None},
        {"price": " "},
        {"price": None},
        {"price": "N/A"},
    ]
    listings = [
        valid_row | override
        for override in [*overrides, {"reviews_per_month": None}, {}, {}, {}]
    ]
    actual = lodging.listing_revenue_coverage(
        spark, write_tables(tmp_path, listings=listings)
    )
    assert_same_rows(actual, [("North", "ON", 8, 1, 2, 1, 1, 3, 0.375)])


def test_listing_review_pace(spark, tmp_path):
    reviews = [
        (1, 1, "2023-01-01"),
        (1, 1, "2023-01-01"),
        (2, 1, "2023-02-01"),
        (3, 1, "unknown"),
    ]
    reported_rates = [(1, 0.5), (1, 2.0), (2, None), (3, 1.0)]
    data_dir = write_tables(
        tmp_path,
        lodging_reviews=[(*review, "") for review in [*reviews, (4, 2, "2023-04-30")]],
        listings=[
            {"id": listing_id, "reviews_per_month": rate}
            for listing_id, rate in reported_rates
        ],
    )
    actual = lodging.listing_review_pace(spark, data_dir).drop("first_day", "last_day")
    assert_same_rows(actual, [(1, 2.0, 2, 0.5), (2, None, 1, 1.0), (3, 1.0, 0, 0.0)])


def test_listing_nearby_demand(spark, tmp_path):
    def make_coords(lat_cell: int) -> dict:
        return {
            "latitude": (lat_cell + 0.5) * zones.markets.NEARBY_CELL_DEGREES,
            "longitude": 0,
        }

    data_dir = write_tables(
        tmp_path,
        businesses=[
            {"business_id": str(n), "review_count": 10**n, **make_coords(n)}
            for n in range(3)
        ],
        checkins=[("0", "a, b"), ("1", "c"), ("2", "d, e, f, g")],
        listings=[{"id": n, "price": "$5", **make_coords(n)} for n in (-1, 0, 1, 4)],
    )
    actual = zones.listing_nearby_demand(spark, data_dir)
    assert_same_rows(
        actual.select("id", "nearby_businesses", "nearby_reviews", "nearby_checkins"),
        [(-1, 1, 1, 2), (0, 2, 11, 3), (1, 3, 111, 7), (4, 0, 0, 0)],
    )


def test_market_review_growth(spark, tmp_path):
    venue_years = [2020, 2020, 2021, 2021, 2021, 2023, 0]
    lodging_years = [2020, 2020, 2021]
    data_dir = write_tables(
        tmp_path,
        businesses=BUSINESSES,
        listings=[{"id": 1, **NORTH}],
        reviews=[{"business_id": "n", "date": f"{year}-06-01"} for year in venue_years],
        lodging_reviews=[
            {"listing_id": 1, "date": f"{year}-06-01"} for year in lodging_years
        ],
    )
    expected = [
        ("North", "ON", 2020, 2, None, 2, None, None),
        ("North", "ON", 2021, 3, 0.5, 1, -0.5, 1.0),
        ("North", "ON", 2023, 1, None, 0, None, None),
    ]
    assert_same_rows(zones.market_review_growth(spark, data_dir), expected)


def test_zone_category_demand(spark, tmp_path):
    venues = [("a", NORTH, "Bars, Food, Bars", 4.0), ("b", NORTH, "Food", 3.0)]
    data_dir = write_tables(
        tmp_path,
        zone_sites=SITES,
        checkins=[("a", "x, y")],
        businesses=[
            {
                "business_id": business_id,
                **location,
                "categories": categories,
                "stars": stars,
                "review_count": 5,
            }
            for business_id, location, categories, stars in [
                *venues,
                ("c", SOUTH, "Food,", 1.0),
            ]
        ],
    )
    expected = [
        (1, "Bars", 1, 4.0, 5, 2),
        (1, "Food", 2, 3.5, 10, 2),
        (2, "Food", 1, 1.0, 5, 0),
    ]
    assert_same_rows(zones.zone_category_demand(spark, data_dir), expected)


def test_zone_lodging_complaints(spark, tmp_path):
    comments = [
        (1, "Not clean"),
        (1, "noisy, noisy"),
        (1, "clean"),
        (2, "not noisy"),
        (9, "bad"),
    ]
    data_dir = write_tables(
        tmp_path,
        lexicon=LEXICON,
        zone_sites=SITES,
        listings=[{"id": 1, **NORTH}, {"id": 2, **SOUTH}],
        lodging_reviews=[
            {"listing_id": listing_id, "comments": text}
            for listing_id, text in comments
        ],
    )
    expected = [(1, 1, "noisy", False, 2, -2.0), (1, 2, "clean", True, 1, -1.5)]
    assert_same_rows(pulse.zone_lodging_complaints(spark, data_dir), expected)


def test_market_visitor_origins(spark, tmp_path):
    reviews = [
        ("tied", "s", "bad"),
        ("tied", "n", "good"),
        (None, "n", "good"),
        ("tied", "?", ""),
    ]
    reviews += [
        ("southerner", "s", "good"),
        ("southerner", "s", None),
        ("southerner", "n", "bad"),
    ]
    data_dir = write_tables(
        tmp_path,
        lexicon=LEXICON,
        businesses=BUSINESSES * 2,
        reviews=[
            {"user_id": user_id, "business_id": business_id, "text": text}
            for user_id, business_id, text in reviews
        ],
    )
    expected = [
        ("North", "ON", "North", "ON", True, 1, 1, 1 / 2, 0.5),
        ("North", "ON", "South", "TX", False, 1, 1, 1 / 2, -0.5),
        ("South", "TX", "North", "ON", False, 1, 1, 1 / 3, -0.5),
        ("South", "TX", "South", "TX", True, 1, 2, 2 / 3, 0.25),
    ]
    assert_same_rows(pulse.market_visitor_origins(spark, data_dir), expected)


def test_stream_market_pulse(spark, tmp_path):
    reviews = [
        ("n", "2023-01-31", "good"),
        ("n", "2023-01-02", ""),
        ("s", "2023-01-31", "bad"),
    ]
    values = [
        json.dumps({"business_id": business_id, "date": date, "text": text})
        for business_id, date, text in reviews
    ]
    data_dir = write_tables(
        tmp_path,
        lexicon=LEXICON,
        businesses=BUSINESSES,
        listings=[{"id": 1, **NORTH}],
        lodging_reviews=[(1, 1, "2023-01-15", "bad")],
        review_messages=[(0, datetime.now(UTC), value.encode()) for value in values],
    )
    actual = streams.stream_market_pulse(spark, data_dir).drop(
        "year_month", "tourism_status"
    )
    jan_2 = datetime(2023, 1, 2)
    jan_3 = datetime(2023, 1, 3)
    expected = [
        ("North", "ON", jan_2, 0.25, -0.5, 2, 1, -0.75),
        ("North", "ON", jan_3, 0.5, -0.5, 1, 1, -1.0),
        ("South", "TX", jan_2, -0.5, None, 1, None, None),
        ("South", "TX", jan_3, -0.5, None, 1, None, None),
    ]
    assert_same_rows(
        actual.filter("window_start BETWEEN '2023-01-02' AND '2023-01-03'"), expected
    )
    assert actual.count() == 59 + 30
