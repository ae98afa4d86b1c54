"""Extract file links from saved download pages and determine which still need to be downloaded."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    struct,
    substring_index,
    translate,
)

from stayscout.functions import markup

COUNTRIES = ("United States", "Canada")
SUFFIXES = (".csv", ".csv.gz")


def extract_download_links(
    pages: DataFrame,
    countries: Sequence[str] = COUNTRIES,
    suffixes: Sequence[str] = SUFFIXES,
) -> DataFrame:
    """Extract data links from the first table after each heading that names one of ``countries``.

    The result has one row per (heading, link) pair. ``folder`` and ``file_name`` give the file's
    destination, and ``position`` sorts the links in page order. Pages are parsed without a shuffle.
    """
    heading, href = col("heading"), col("href")
    tables = posexplode_outer(markup.extract_tables_with_headings(col("html")))
    country_tables = (
        pages.select("page_id", tables.alias("table_no", "table"))
        .select("*", posexplode("table.headings").alias("heading_no", "heading"))
        .withColumn("heading", markup.extract_heading_text(heading))
        .filter(reduce(or_, (heading.contains(country) for country in countries)))
    )
    links = (
        country_tables.select("*", posexplode("table.links").alias("link_no", "href"))
        .drop("table")
        .withColumn("href", markup.extract_href(href))
        .filter(reduce(or_, (href.endswith(suffix) for suffix in suffixes)))
    )
    return links.select(
        "page_id",
        "heading",
        "href",
        translate(heading, " ,", "_").alias("folder"),
        substring_index(href, "/", -1).alias("file_name"),
        struct("page_id", "table_no", "heading_no", "link_no").alias("position"),
    )


def build_download_plan(links: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Deduplicate ``links`` to one row per file, keeping the first link.

    ``is_stored`` flags files that already exist in any batch under their folder.
    """
    available_files = links.groupBy("folder", "file_name").agg(
        min_by("href", "position").alias("href"), count("*").alias("link_count")
    )
    stored_keys = stored_files.filter(col("path").contains("/")).select(
        substring_index("path", "/", 1).alias("folder"),
        substring_index("path", "/", -1).alias("file_name"),
        lit(True).alias("is_stored"),
    )
    plan = available_files.join(stored_keys.distinct(), ["folder", "file_name"], "left")
    return plan.fillna({"is_stored": False})
