"""Partition a raw release into one folder per city, leaving every line unchanged.

The output is ``home_city=<name>/entity=<entity>/part-*.txt``. The partition key is the exact city
name, so same-named cities in different states share a folder and spelling variants don't.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    lit,
    octet_length,
    when,
)

from stayscout.functions.json_fields import guess_string_field
from stayscout.functions.places import (
    CANADIAN_PROVINCES,
    US_STATES,
    city_or_unknown,
    first_state,
)
from stayscout.operators.cities import LARGE_CITY_MIN_BUSINESSES
from stayscout.operators.joins import join_lookup
from stayscout.operators.release import (
    ENTITIES,
    filter_entity_lines,
    parse_valid_records,
    extract_line_keys,
)
from stayscout.scratch import checkpoint
from stayscout.session import run_concurrently
from stayscout.sources.city_folders import CITY_FOLDER, CityFolders, to_safe_folder_name
from stayscout.sources.partitioned import (
    rebalance_by_partition,
    partitioned_io_settings,
    replace_partitions,
)
from stayscout.sources.release import read_release

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CityFilter:
    """Criteria for selecting the cities to write. An empty list disables that filter.

    ``states`` filters individual business records. ``first_states`` selects entire cities by the
    state of their first business, as the city conversion job does.
    """

    states: Sequence[str] = ()
    names: Sequence[str] = ()
    min_businesses: int = 1
    first_states: Sequence[str] = ()

    def signature(self) -> str:
        """Return a canonical string for this filter, which reruns use to identify their folders."""
        criteria = (
            sorted(set(values))
            for values in (self.states, self.names, self.first_states)
        )
        return json.dumps([*criteria, self.min_businesses])


ALL_CITIES = CityFilter()
CANADIAN_CITIES = CityFilter(CANADIAN_PROVINCES)
LARGE_US_CITIES = CityFilter(US_STATES, min_businesses=LARGE_CITY_MIN_BUSINESSES)


def split_release(
    spark: SparkSession,
    release_dir: str,
    output_dir: str,
    city_filter: CityFilter = ALL_CITIES,
) -> DataFrame:
    """Run :func:`split_lines` on the entity files found recursively under ``release_dir``."""
    return split_lines(read_release(spark, release_dir), output_dir, city_filter)


def split_lines(
    lines: DataFrame, output_dir: str, city_filter: CityFilter = ALL_CITIES
) -> DataFrame:
    """Write lines partitioned by city, and return line and byte counts per entity and city.

    Lines are routed to their business's city; user lines go to every city where the user wrote a
    review. Unmatched and invalid lines are reported under a null city. Multiple splits can share
    ``output_dir``: each overwrites the folders it writes to and clears stale folders left by earlier
    runs with the same filter.

    The first pass counts lines by key to build the routing table and the report. The second joins
    the lines to the routing table, so the raw text is shuffled and written only once.
    """
    spark = lines.sparkSession
    routes, totals = plan_routes(lines, city_filter)
    cities, report = run_concurrently(
        spark,
        lambda: _write(lines, routes, output_dir, city_filter),
        lambda: _build_report(totals),
    )
    if cities:
        log.info("Wrote %d cities to %s", len(cities), output_dir)
    else:
        log.warning("No city qualifies; nothing was written")
    return report


def assign_business_cities(lines: DataFrame, city_filter: CityFilter) -> DataFrame:
    """Assign each selected business one ``home_city``: its first matching city in sort order."""
    schema = "business_id string, city string, state string"
    businesses = (
        parse_valid_records(filter_entity_lines(lines, ["business"]), schema)
        .select("record.*")
        .withColumn("city", city_or_unknown(col("city")))
        .filter(col("business_id").isNotNull())
    )
    if city_filter.states:
        businesses = businesses.filter(col("state").isin(*city_filter.states))
    if city_filter.names:
        businesses = businesses.filter(col("city").isin(*city_filter.names))
    if city_filter.min_businesses > 1:
        businesses = checkpoint(businesses)
        city_sizes = businesses.groupBy("city").agg(
            count_distinct("business_id").alias("size")
        )
        businesses = join_lookup(
            businesses,
            city_sizes.filter(col("size") >= city_filter.min_businesses),
            "city",
        )
    business_cities = businesses.groupBy("business_id").agg(
        F.min("city").alias(CITY_FOLDER), F.min("state").alias("state")
    )
    if city_filter.first_states:
        business_cities = checkpoint(business_cities)
        is_selected = first_state(col("business_id"), col("state")).isin(
            *city_filter.first_states
        )
        selected_cities = (
            business_cities.groupBy(CITY_FOLDER)
            .agg(is_selected.alias("is_chosen"))
            .filter("is_chosen")
        )
        business_cities = join_lookup(business_cities, selected_cities, CITY_FOLDER)
    return business_cities.select("business_id", CITY_FOLDER)


def plan_routes(
    lines: DataFrame, city_filter: CityFilter
) -> tuple[DataFrame, DataFrame]:
    """Return a table mapping each ``route`` (business or user key) to its cities, and report totals."""
    author_key = when(col("entity") == "review", _user_route_key(col("user_id"))).alias(
        "author"
    )

    def count_lines() -> DataFrame:
        agg_exprs = count("*").alias("line_count"), F.sum(octet_length("line")).alias(
            "byte_count"
        )
        grouped = extract_line_keys(lines).groupBy(
            "entity", _route_key(col("key")), author_key
        )
        return checkpoint(grouped.agg(*agg_exprs))

    def build_business_routes() -> DataFrame:
        route_key = _business_route_key(col("business_id"))
        cities = assign_business_cities(lines, city_filter)
        return checkpoint(cities.select(route_key, CITY_FOLDER).toDF("route", "city"))

    counts, business_routes = run_concurrently(
        lines.sparkSession, count_lines, build_business_routes
    )
    user_routes = join_lookup(
        counts.dropna(subset="author"), business_routes, "route"
    ).select("author", "city")
    routes = checkpoint(business_routes.union(user_routes.distinct()))
    sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "byte_count")]
    routed_counts = (
        counts.groupBy("entity", "route").agg(*sum_exprs).join(routes, "route", "left")
    )
    return routes, routed_counts.groupBy("entity", "city").agg(*sum_exprs)


def route_lines(lines: DataFrame, routes: DataFrame) -> DataFrame:
    """Join lines to ``routes``, returning ``line``, ``entity`` and the route's columns per match."""
    user_id, business_id = (
        guess_string_field(col("line"), name) for name in ("user_id", "business_id")
    )
    approx_key = when(col("entity") == "user", user_id).otherwise(business_id)
    keyed_lines = extract_line_keys(lines).select(
        "line", "entity", _route_key(col("key"))
    )
    probe = filter_entity_lines(lines).select(_route_key(approx_key))
    return join_lookup(keyed_lines, routes, "route", probe=probe).drop("route")


def _write(
    lines: DataFrame, routes: DataFrame, output_dir: str, city_filter: CityFilter
) -> set[str]:
    """Write a folder for each city in ``routes`` and return the folder names."""
    if routes.isEmpty():
        return set()
    spark = lines.sparkSession
    partition_cols = [CITY_FOLDER, "entity"]
    city_folders = CityFolders(spark, output_dir)
    cities = routes.select("city").distinct()
    folder_routes = routes.select(
        "route", to_safe_folder_name(col("city")).alias(CITY_FOLDER)
    )
    previously_owned, routed = run_concurrently(
        spark,
        lambda: city_folders.claim(city_filter.signature(), cities),
        lambda: route_lines(lines, folder_routes),
    )
    with partitioned_io_settings(spark):
        return replace_partitions(
            rebalance_by_partition(routed, partition_cols),
            output_dir,
            partition_cols,
            "text",
            previously_owned,
        )


def _build_report(totals: DataFrame) -> DataFrame:
    """Materialize the report and log a warning for each missing entity."""
    report = checkpoint(totals)
    for entity in sorted(
        set(ENTITIES) - set(report.agg(collect_set("entity")).first()[0])
    ):
        log.warning("The release has no %s lines; skipping that entity", entity)
    return report


def _route_key(key: Column) -> Column:
    is_user = col("entity") == "user"
    return (
        when(is_user, _user_route_key(key))
        .otherwise(_business_route_key(key))
        .alias("route")
    )


def _user_route_key(user_id: Column) -> Column:
    return concat(lit("u"), user_id)


def _business_route_key(business_id: Column) -> Column:
    return concat(lit("b"), business_id)
