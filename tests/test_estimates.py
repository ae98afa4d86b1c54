"""Tests that samples and approximate aggregations stay within their error bounds."""

import bisect
import math

import pytest
from pyspark.sql.functions import col

from stayscout.operators import estimates
from stayscout.plans import (
    cities,
    cities_sql,
    lodging,
    pulse,
    pulse_sql,
    zones,
    zones_sql,
)
from stayscout.session import session_settings
from tests.support import assert_same_rows, run_sql, read_table_rows, to_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_reviewers_per_city_within_tolerance(spark, data_dir):
    actual = sorted(to_tuples(cities.approx_city_reviewers(spark, data_dir)))
    exact = sorted(to_tuples(run_sql(cities_sql.CITY_REVIEW_COUNTS, data_dir)))
    assert actual == [(*row[:3], pytest.approx(row[3], rel=0.05)) for row in exact]


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    df = spark.range(200_000).selectExpr(
        "'A' AS city", "'B' AS state", "string(id) AS user_id"
    )
    [baseline] = to_tuples(estimates.estimate_market_reviewers(df.coalesce(1)))
    [with_duplicates] = to_tuples(
        estimates.estimate_market_reviewers(df.union(df).repartition(7))
    )
    assert baseline[3] == with_duplicates[3] == pytest.approx(200_000, rel=0.05)


def test_approx_reviewers_and_businesses_per_window_within_tolerance(spark, data_dir):
    actual = sorted(to_tuples(pulse.approx_window_reviewers(spark, data_dir)))
    exact = sorted(to_tuples(run_sql(pulse_sql.EXACT_WINDOW_REVIEWERS, data_dir)))
    assert actual == [
        (*row[:2], *(pytest.approx(n, rel=0.05) for n in row[2:])) for row in exact
    ]


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices_sql = f"""
        SELECT zone_id, list(price_clean ORDER BY price_clean) FROM ({zones_sql.ZONED_LISTINGS})
        WHERE price_clean IS NOT NULL GROUP BY zone_id"""
    prices = dict(to_tuples(run_sql(prices_sql, data_dir)))
    actual = to_tuples(zones.approx_zone_price_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        zone: len(vals) for zone, vals in prices.items()
    }
    for zone, count, *quantiles in actual:
        for probability, value in zip((0.25, 0.5, 0.9), quantiles, strict=True):
            min_rank = prices[zone].index(value) + 1
            max_rank = bisect.bisect(prices[zone], value)
            tolerance = 0.01 * count + 1
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_sample_keeps_all_rows_for_ten_percent_of_ids(spark, data_dir):
    rows = to_tuples(read_table_rows(data_dir, "lodging_reviews"))
    actual = to_tuples(lodging.sample_lodging_reviews(spark, data_dir))
    sampled_ids = {row[0] for row in actual}
    id_count = len({row[0] for row in rows})
    assert abs(len(sampled_ids) - id_count / 10) <= 1.5 * math.sqrt(id_count) + 2
    assert_same_rows(actual, [row for row in rows if row[0] in sampled_ids])


def test_hash_sample_depends_only_on_key_and_seed(spark):
    small_sample_df = estimates.hash_sample(spark.range(1000), ["id"])
    large_sample_df = estimates.hash_sample(spark.range(5000).repartition(3), ["id"])
    assert_same_rows(small_sample_df, large_sample_df.filter(col("id") < 1000))
    assert to_tuples(small_sample_df) != to_tuples(
        estimates.hash_sample(spark.range(1000), ["id"], seed=1)
    )


def test_sampled_monthly_sentiment_is_within_tolerance_and_deterministic(
    spark, data_dir
):
    monthly_rows = to_tuples(run_sql(pulse_sql.LODGING_MONTHLY_SENTIMENT, data_dir))
    exact_by_month = {row[0]: row[1:] for row in monthly_rows}
    actual = to_tuples(pulse.sampled_monthly_sentiment(spark, data_dir))
    for month, mean, count in actual:
        exact_mean, exact_count = exact_by_month[month]
        assert abs(count - exact_count / 10) <= 2 * math.sqrt(exact_count) + 2
        assert abs(mean - exact_mean) <= 4 / math.sqrt(count)
    total = sum(count for _, count in exact_by_month.values())
    assert abs(sum(row[2] for row in actual) - total / 10) <= math.sqrt(total)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        assert_same_rows(pulse.sampled_monthly_sentiment(spark, data_dir), actual)
