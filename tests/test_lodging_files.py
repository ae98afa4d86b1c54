"""Tests for catalog link extraction and lodging CSV parsing."""

import csv
import gzip
import io
import logging
from datetime import UTC, date, datetime
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.csv
import pytest
from pyspark.sql.functions import col, substring_index

from stayscout.jobs.lodging_months import (
    build_monthly_table,
    build_monthly_table_or_empty,
)
from stayscout.operators.catalog import extract_download_links
from stayscout.plans import lodging
from stayscout.session import session_settings
from stayscout.sources import downloads
from stayscout.sources.tables import create_small_df
from tests.support import assert_same_rows, read_table_rows, to_tuples

TOWN = "Town, Ohio, United States"


class LinkFinder(HTMLParser):
    """Reference HTML parser that pairs each heading with the links in the next table."""

    def __init__(self):
        super().__init__()
        self.inside = None
        self.headings = []
        self.links = []

    def handle_starttag(self, tag, attrs):
        if tag in ("h3", "table"):
            self.inside = tag
            self.headings += [""] * (tag == "h3")
        elif tag == "a" and self.inside == "table":
            href = dict(attrs).get("href") or ""
            self.links += [(heading.strip(), href) for heading in self.headings]

    def handle_endtag(self, tag):
        if tag == self.inside:
            self.inside, self.headings = None, self.headings * (tag == "h3")

    def handle_data(self, data):
        if self.inside == "h3":
            self.headings[-1] += data


def extract_ordered_links(data_dir: str) -> list[tuple]:
    rows = []
    for page in sorted(
        read_table_rows(data_dir, "catalog_pages"), key=lambda page: page["page_id"]
    ):
        finder = LinkFinder()
        finder.feed(page["html"] or "")
        for heading, href in finder.links:
            folder = heading.replace(",", "").replace(" ", "_")
            is_target_country = "United States" in heading or "Canada" in heading
            if is_target_country and href.endswith((".csv", ".csv.gz")):
                rows.append(
                    (page["page_id"], heading, href, folder, href.split("/")[-1])
                )
    return rows


def capture_task_warnings(spark, query, data_dir: str) -> str:
    """Run the query and return the messages logged by its Python workers."""
    start_time = datetime.now(UTC)
    with session_settings(spark, {"spark.sql.pyspark.worker.logging.enabled": "true"}):
        query(spark, data_dir).collect()
        logs_df = (
            spark.tvf.python_worker_logs().filter(col("ts") >= start_time).select("msg")
        )
        return "\n".join(message for [message] in logs_df.collect())


def test_links_match_reference_html_parser(spark, sample_dir):
    expected = extract_ordered_links(sample_dir)
    assert expected
    assert_same_rows(lodging.catalog_download_links(spark, sample_dir), expected)


def test_extracts_links_from_edge_case_pages(spark, awkward_dir):
    hrefs = [
        "b/listings.csv",
        "get?a=1&region=2&copy=3/café.csv.gz",
        "bare.csv",
        "c/listings.csv",
    ]
    headings = ("No table of its own, Canada", TOWN)
    expected = [(4, heading, href) for heading in headings for href in hrefs]
    links_df = lodging.catalog_download_links(spark, awkward_dir).select(
        "page_id", "heading", "href"
    )
    assert_same_rows(links_df, [*expected, (3, TOWN, "a/listings.csv")])


def test_pairs_heading_with_all_links_in_next_table_regardless_of_nesting(spark):
    nested_table = "<h3>A, Canada</h3><table><a href=1.csv><table><a href=2.csv></table><a href=3.csv>"
    layout_table = "<table><a href=4.csv><h3>B, Canada</h3><a href=5.csv></table><TABLE><a href=6.csv>"
    nested_heading = "<h3>C, Canada</h3><table><h3><a href=7.csv>D</a>, Canada</h3><table><a href=8.csv>"
    pages = enumerate(
        f"{page}</table><a href=9.csv>"
        for page in (nested_table, layout_table, nested_heading)
    )
    links_df = extract_download_links(
        create_small_df(spark, list(pages), "page_id bigint, html string")
    )
    expected = {"A": "123", "B": "6", "C": "789", "D": "8"}
    assert_same_rows(
        links_df.select("heading", "href"),
        [
            (f"{name}, Canada", f"{n}.csv")
            for name, numbers in expected.items()
            for n in numbers
        ],
    )


def test_invalid_utf8_byte_does_not_drop_reviews(spark):
    # The Latin-1 byte and the truncated copy are synthetic test data.
    compressed = gzip.compress(b"id,comments\n1,caf\xe9\n2,fine\n")
    rows = [
        ("A/b1/reviews.csv.gz", compressed),
        ("A/b2/reviews.csv.gz", compressed[:-4]),
    ]
    files_df = create_small_df(spark, rows, "path string, content binary")
    reviews_df = downloads.parse_lodging_reviews(files_df)
    assert_same_rows(
        reviews_df.select("id", "comments"), [(1, "caf\ufffd"), (2, "fine")]
    )


def test_download_plan_uses_first_link_and_flags_stored_files(spark, sample_dir):
    paths = [
        file["path"].split("/") for file in read_table_rows(sample_dir, "lodging_files")
    ]
    stored_files = {(path[0], path[-1]) for path in paths}
    links_by_file = {}
    for _, _, href, *file in extract_ordered_links(sample_dir):
        links_by_file.setdefault(tuple(file), []).append(href)
    expected = [
        (*file, hrefs[0], len(hrefs), file in stored_files)
        for file, hrefs in links_by_file.items()
    ]
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(lodging.catalog_download_plan(spark, sample_dir), expected)


def test_loads_edge_case_listing_files(spark, awkward_dir):
    expected = [
        (7, "two\nlines \\", None, None, 40.5, None, " $1,200 ", None),
        (None, None, None, None, None, -83.0, None, None),
        (2**63 - 1, "★", None, None, None, 0.01, "$5", None),
        (7, *[None] * 7),
    ]
    assert_same_rows(
        lodging.load_listing_csv(spark, awkward_dir).drop("path"), expected
    )
    warnings = capture_task_warnings(spark, lodging.load_listing_csv, awkward_dir)
    assert "b4/listings.csv: unreadable" in warnings


def test_loads_edge_case_review_files(spark, awkward_dir):
    expected = [
        (7, 1, date(2023, 1, 20), 'great, "really"\r\ngood\\'),
        (7, None, date(2023, 2, 1), None),
        (7, 3, None, "bad"),
        (8, 4, date(2023, 1, 2), "good"),
        (7, None, date(2023, 1, 21), ""),
    ]
    assert_same_rows(
        lodging.load_lodging_review_csv(spark, awkward_dir).drop("path"), expected
    )
    warnings = capture_task_warnings(
        spark, lodging.load_lodging_review_csv, awkward_dir
    )
    assert "Other/b1/reviews.csv.gz: no comments column" in warnings
    assert all(
        f"Other/{batch}/reviews.csv.gz: unreadable" in warnings
        for batch in ("b2", "b3")
    )


def test_audit_reports_every_edge_case_file(spark, awkward_dir):
    town = "Town_Ohio_United_States"
    missing_columns = "room_type, minimum_nights, {}reviews_per_month"
    expected = [
        (f"{town}/b1/listings.csv", 4, missing_columns.format(""), None),
        (
            f"{town}/b2/listings.csv",
            0,
            missing_columns.format("latitude, longitude, price, "),
            None,
        ),
        (f"{town}/b3/listings.csv", 0, None, "the file is empty"),
        (f"{town}/b4/listings.csv", 0, None, "UnicodeDecodeError"),
        (f"{town}/b1/reviews.csv.gz", 4, None, None),
        ("Other/b1/reviews.csv.gz", 1, "id, comments", None),
        ("Other/b2/reviews.csv.gz", 0, None, "EOFError"),
        ("Other/b3/reviews.csv.gz", 0, None, "BadGzipFile"),
    ]
    audit_df = lodging.lodging_file_audit(spark, awkward_dir)
    assert_same_rows(
        audit_df.withColumn("damage", substring_index("damage", ":", 1)), expected
    )


def test_audit_record_counts_match_loaded_rows(spark, sample_dir):
    loaders = (lodging.load_listing_csv, lodging.load_lodging_review_csv)
    listing_counts_df, review_counts_df = (
        load(spark, sample_dir).groupBy("path").count() for load in loaders
    )
    audit_df = lodging.lodging_file_audit(spark, sample_dir).filter("record_count > 0")
    assert_same_rows(
        audit_df.select("path", "record_count"),
        listing_counts_df.union(review_counts_df),
    )


def test_parses_blank_lines_and_ragged_rows(spark):
    contents = {"one": b"id\n1\n\n2\n", "ragged": b"id,name\n3\n\n4,x,surplus\n"}
    rows = [(f"{folder}/listings.csv", content) for folder, content in contents.items()]
    listings_df = downloads.parse_listings(
        create_small_df(spark, rows, "path string, content binary")
    )
    expected = [(1, None), (None, None), (2, None), (3, None), (4, "x")]
    assert_same_rows(listings_df.filter("price IS NULL").select("id", "name"), expected)


def test_listing_string_columns_match_pyarrow_csv_reader(spark, sample_dir):
    columns = ["name", "room_type", "price"]
    expected = []
    parse_options = pyarrow.csv.ParseOptions(newlines_in_values=True)
    convert_options = pyarrow.csv.ConvertOptions(
        column_types=dict.fromkeys(columns, pa.string()),
        include_columns=columns,
        null_values=[""],
        strings_can_be_null=True,
    )
    for file in read_table_rows(sample_dir, "lodging_files"):
        if file["path"].endswith("/listings.csv"):
            table = pyarrow.csv.read_csv(
                io.BytesIO(file["content"]), None, parse_options, convert_options
            )
            expected += [(file["path"], *row) for row in to_tuples(table)]
    assert_same_rows(
        lodging.load_listing_csv(spark, sample_dir).select("path", *columns), expected
    )


def test_large_file_with_large_field_round_trips_through_disk(spark, tmp_path):
    rows = [(review_id, f'"stay"\n{review_id},\\') for review_id in range(25_000)] + [
        (-1, "é" * 300_000)
    ]
    path = tmp_path / "Town" / "b1" / "reviews.csv.gz"
    path.parent.mkdir(parents=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("id", "comments"), *rows])
    reviews_df = downloads.parse_lodging_reviews(
        downloads.read_downloads(spark, str(tmp_path))
    )
    assert_same_rows(reviews_df.select("id", "comments"), rows)


def test_monthly_table_handles_missing_comments_column(spark, caplog):
    dates = ["2023-01-05", "2023-01-06", "2023-02-30", None]
    reviews_df = create_small_df(
        spark, [(1, day) for day in dates], "listing_id bigint, date string"
    )
    with caplog.at_level(logging.INFO, "stayscout"):
        monthly_df = build_monthly_table(
            reviews_df, create_small_df(spark, [(1,), (1,)], "id bigint"), {}
        )
    assert to_tuples(monthly_df) == [("2023-01", 0.0, 2)]
    assert (
        "no comments column" in caplog.text
        and "2 lodging reviews were left out" in caplog.text
    )


def test_missing_lodging_data_returns_empty_monthly_table(spark, tmp_path, caplog):
    assert build_monthly_table_or_empty(
        spark, lambda: spark.read.parquet(f"{tmp_path}/gone")
    ).isEmpty()
    assert "running on without it" in caplog.text


@pytest.mark.parametrize(
    "query",
    [
        lodging.catalog_download_plan,
        lodging.load_listing_csv,
        lodging.load_lodging_review_csv,
        lodging.lodging_file_audit,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
