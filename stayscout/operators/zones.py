"""Assign points to the nearest zone centre and compute per-zone aggregates.

Distances are Euclidean in raw degrees, and ties are broken by lowest ``zone_id``. The centres are
inlined as literals, so zone assignment needs neither a join nor a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    split,
    substring,
    trim,
    try_divide,
    var_pop,
    zip_with,
)

from stayscout.functions.dates import valid_day
from stayscout.operators.markets import (
    aggregate_demand,
    filter_with_coordinates,
    estimate_listing_revenue,
    aggregate_supply,
)
from stayscout.sources.tables import collect_small_table

MAX_SITES = 100_000

# Maximum number of distance expressions to unroll for codegen. Beyond this, the generated code
# exceeds the JVM's compilation limit and a loop is faster.
_MAX_UNROLLED = 48

_SQUARED_DISTANCE_SQL = (
    "(latitude - {0}) * (latitude - {0}) + (longitude - {1}) * (longitude - {1})"
)


class Site(NamedTuple):
    """A zone's ID and centre coordinates."""

    zone_id: int
    center_lat: float
    center_lon: float


@dataclass(frozen=True)
class ZoneMap:
    """Zone centres sorted by ``zone_id``."""

    sites: tuple[Site, ...]

    @classmethod
    def of(cls, sites: DataFrame) -> Self:
        """Collect a table of at most :data:`MAX_SITES` zone centres to the driver."""
        rows = collect_small_table(
            sites.select(*Site._fields), MAX_SITES, "A table of zone centres"
        )
        return cls(tuple(sorted(Site(*row) for row in rows)))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest ``zone_id`` and its ``squared_distance``; drop rows without coordinates."""
        zone_ids = _array_literal([site.zone_id for site in self.sites], "bigint")
        distances = _squared_distances(
            [(site.center_lat, site.center_lon) for site in self.sites]
        )
        candidates = filter_with_coordinates(df) if self.sites else df.limit(0)
        return _with_nearest_zone(candidates, distances, zone_ids)

    def with_centres(self, zones: DataFrame) -> DataFrame:
        """Add ``center_lat`` and ``center_lon`` to a table with one row per zone."""
        zone_ids, lats, lons = (
            zip(*self.sites, strict=True) if self.sites else ((), (), ())
        )
        index = (
            array_position(_array_literal(zone_ids, "bigint"), col("zone_id")) - 1
        ).cast("int")
        return zones.withColumns(
            {
                "center_lat": get(_array_literal(lats, "double"), index),
                "center_lon": get(_array_literal(lons, "double"), index),
            }
        )


def assign_zones_from_arrays(df: DataFrame, lats_col: str, lons_col: str) -> DataFrame:
    """Like :meth:`ZoneMap.assign`, but read centres from array columns indexed by ``zone_id``."""
    distances = expr(_squared_distances_sql(lats_col, lons_col))
    return _with_nearest_zone(filter_with_coordinates(df), distances).drop(
        lats_col, lons_col
    )


def union_location_points(businesses: DataFrame, listings: DataFrame) -> DataFrame:
    """Union the businesses and listings that have coordinates, keeping duplicates."""
    coordinate_cols = ("latitude", "longitude")
    business_points = businesses.select(
        lit("business").alias("source"), "business_id", *coordinate_cols
    )
    listing_points = listings.select(
        lit("listing").alias("source"), col("id").alias("listing_id"), *coordinate_cols
    )
    points = filter_with_coordinates(
        business_points.unionByName(listing_points, allowMissingColumns=True)
    )
    return points.select("source", "business_id", "listing_id", *coordinate_cols)


def resolve_zone_per_key(df: DataFrame, key: str, zones: ZoneMap) -> DataFrame:
    """Return the lowest assigned ``zone_id`` per key, so joins on that key cannot fan out."""
    return zones.assign(df).groupBy(key).agg(F.min("zone_id").alias("zone_id"))


def build_supply_demand_features(
    businesses: DataFrame,
    checkins: DataFrame,
    priced_listings: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Inner join the demand and supply aggregates per group, filling null metrics with 0."""
    return (
        aggregate_demand(businesses, checkins, group_cols)
        .join(aggregate_supply(priced_listings, group_cols), list(group_cols))
        .fillna(0)
    )


def zone_features(
    businesses: DataFrame, checkins: DataFrame, listings: DataFrame, zones: ZoneMap
) -> DataFrame:
    """Build the revenue models' training table: demand, supply and centre of each zone."""
    priced_listings = zones.assign(estimate_listing_revenue(listings))
    features = build_supply_demand_features(
        zones.assign(businesses), checkins, priced_listings, ["zone_id"]
    )
    return zones.with_centres(features)


def aggregate_category_demand(
    businesses: DataFrame, checkins: DataFrame, zones: ZoneMap
) -> DataFrame:
    """Aggregate demand by zone and category. A business counts towards each of its categories."""
    categories = array_distinct(split(trim("categories"), " *, *"))
    by_category = (
        zones.assign(businesses)
        .withColumn("category", explode(categories))
        .filter(col("category") != "")
    )
    return aggregate_demand(by_category, checkins, ["zone_id", "category"])


def count_monthly_checkins(
    businesses: DataFrame, checkins: DataFrame, zones: ZoneMap
) -> DataFrame:
    """Count valid check-ins and distinct visited businesses per zone and month."""
    checkin_time = trim("piece")
    per_business = (
        checkins.select("business_id", explode(split("date", ",")).alias("piece"))
        .filter(valid_day(checkin_time).isNotNull())
        .groupBy("business_id", substring(checkin_time, 1, 7).alias("year_month"))
        .count()
    )
    return (
        per_business.join(
            resolve_zone_per_key(businesses, "business_id", zones), "business_id"
        )
        .groupBy("zone_id", "year_month")
        .agg(F.sum("count").alias("checkin_count"), count("*").alias("business_count"))
    )


def compute_silhouette_scores(points: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute each zone's exact mean silhouette score using squared Euclidean distance.

    The mean squared distance from a point to a zone's points equals its squared distance to their
    centroid plus their variance. This avoids pairwise distances: one pass computes the zone
    statistics, and a second scores the points.
    """
    zoned_points = zones.assign(points)
    zone_stats_df = zoned_points.groupBy("zone_id").agg(
        count("*").alias("size"),
        avg("latitude").alias("lat"),
        avg("longitude").alias("lon"),
        (var_pop("latitude") + var_pop("longitude")).alias("variance"),
    )
    zone_stats = sorted(
        collect_small_table(zone_stats_df, MAX_SITES, "A table of zones")
    )
    zone_ids = _array_literal([zone.zone_id for zone in zone_stats], "bigint")
    mean_distances = _squared_distances(
        [(zone.lat, zone.lon) for zone in zone_stats],
        [zone.variance for zone in zone_stats],
    )
    zone_index = col("own")
    distances_df = zoned_points.select(
        "zone_id",
        (array_position(zone_ids, col("zone_id")) - 1).cast("int").alias("own"),
        mean_distances.alias("to_zones"),
    )
    zone_size = get(
        _array_literal([zone.size for zone in zone_stats], "bigint"), zone_index
    )
    other_distances = (
        F.slice("to_zones", 1, zone_index),
        F.slice("to_zones", zone_index + 2, len(zone_stats)),
    )
    silhouette_terms_df = distances_df.select(
        "zone_id",
        try_divide(get("to_zones", zone_index) * zone_size, zone_size - 1).alias(
            "inside"
        ),
        least(*map(array_min, other_distances)).alias("outside"),
    )
    score = try_divide(col("outside") - col("inside"), greatest("inside", "outside"))
    return silhouette_terms_df.groupBy("zone_id").agg(
        count("*").alias("point_count"),
        avg(coalesce(score, lit(0.0))).alias("avg_silhouette"),
    )


def _with_nearest_zone(
    df: DataFrame, distances: Column, zone_ids: Column | None = None
) -> DataFrame:
    """Add the minimum distance and its zone ID, using the array index if ``zone_ids`` is omitted."""
    min_distance = array_min("_distances")
    index = (array_position("_distances", min_distance) - 1).cast("int")
    nearest_id = index if zone_ids is None else get(zone_ids, index)
    # A nearest zone always exists. The coalesce marks zone_id as non-nullable, so joins don't
    # evaluate the expression again in an inferred null filter.
    zone_cols = {
        "zone_id": coalesce(nearest_id, lit(-1)),
        "squared_distance": min_distance,
    }
    return (
        df.withColumn("_distances", distances).withColumns(zone_cols).drop("_distances")
    )


def _squared_distances(
    centres: Sequence[tuple[float, float]], offsets: Sequence[float] = ()
) -> Column:
    """Build an array of a row's squared distances to ``centres``, plus any per-centre ``offsets``."""
    if 0 < len(centres) <= _MAX_UNROLLED:
        terms = [
            _SQUARED_DISTANCE_SQL.format(f"{lat!r}D", f"{lon!r}D")
            for lat, lon in centres
        ]
        if offsets:
            terms = [
                f"{term} + {offset!r}D"
                for term, offset in zip(terms, offsets, strict=True)
            ]
        return expr(f"array({', '.join(terms)})")
    lats = _array_literal_sql([lat for lat, _ in centres], "double")
    lons = _array_literal_sql([lon for _, lon in centres], "double")
    distances = expr(_squared_distances_sql(lats, lons))
    if not offsets:
        return distances
    return zip_with(
        distances, _array_literal(offsets, "double"), lambda term, offset: term + offset
    )


def _squared_distances_sql(lats: str, lons: str) -> str:
    return f"zip_with({lats}, {lons}, (lat, lon) -> {_SQUARED_DISTANCE_SQL.format('lat', 'lon')})"


def _array_literal(numbers: Sequence[float], element_type: str) -> Column:
    return expr(_array_literal_sql(numbers, element_type))


def _array_literal_sql(numbers: Sequence[float], element_type: str) -> str:
    """Build an array literal as SQL, so it takes a single JVM call regardless of length."""
    suffix = {"bigint": "L", "double": "D"}[element_type]
    elements = ", ".join(f"{number!r}{suffix}" for number in numbers)
    return f"cast(array({elements}) AS array<{element_type}>)"
