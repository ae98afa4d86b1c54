"""Deterministic sampling and approximate aggregations using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from stayscout.functions.dates import valid_day
from stayscout.operators.cities import MARKET_COLUMNS
from stayscout.operators.pulse import aggregate_sliding_windows

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42

# Identifies a row of a Parquet scan, regardless of how the scan is partitioned.
PARQUET_ROW_ID_COLUMNS = (
    "_metadata.file_name",
    "_metadata.file_size",
    "_metadata.row_index",
)

# Sketches of 2**14 entries have a standard error of 0.8%, and are exact for small sets.
_SKETCH_BITS = 14
_QUANTILES = {"price_p25": 0.25, "price_p50": 0.5, "price_p90": 0.9}
_QUANTILE_ACCURACY = 1000
_HASH_BUCKETS = 1 << 53


def hash_sample(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample each key with probability ``fraction``. Inclusion depends only on the key and seed."""
    hash_bucket = pmod(xxhash64(lit(seed), *keys), lit(_HASH_BUCKETS))
    return df.filter(hash_bucket < int(fraction * _HASH_BUCKETS))


def estimate_market_reviewers(market_reviews: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct reviewers per market.

    A theta sketch retains the smallest hashes, so duplicates and row order don't affect it.
    """
    reviewer_sketch = theta_sketch_agg(_sketch_key("user_id"), _SKETCH_BITS)
    return market_reviews.groupBy(*MARKET_COLUMNS).agg(
        count("*").alias("review_count"),
        theta_sketch_estimate(reviewer_sketch).alias("approx_reviewers"),
    )


def estimate_window_reviewers(reviews: DataFrame) -> DataFrame:
    """Count reviews and estimate distinct reviewers and businesses per sliding window.

    Reviews are pre-aggregated into daily sketches; only the sketches are merged into windows.
    """
    daily_sketches = reviews.groupBy(valid_day(col("date")).alias("day")).agg(
        count("*").alias("reviews"),
        hll_sketch_agg(_sketch_key("user_id"), _SKETCH_BITS).alias("users"),
        hll_sketch_agg(_sketch_key("business_id"), _SKETCH_BITS).alias("businesses"),
    )
    window_aggs = [
        F.sum("reviews").alias("review_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_reviewers"),
        hll_sketch_estimate(hll_union_agg("businesses")).alias("approx_businesses"),
    ]
    return aggregate_sliding_windows(daily_sketches, window_aggs)


def estimate_price_quantiles(zoned_listings: DataFrame) -> DataFrame:
    """Estimate three price quantiles per zone. Each is an observed price within 0.1% rank error."""
    quantiles = percentile_approx(
        "price_clean", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        zoned_listings.filter(col("price_clean").isNotNull())
        .groupBy("zone_id")
        .agg(
            count("*").alias("price_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def _sketch_key(key: str) -> Column:
    """Prefix the id so that empty ids are counted, since sketches skip empty strings."""
    return concat(lit("#"), key)
