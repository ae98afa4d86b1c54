"""Tests for the on-disk output of the split, conversion and table update jobs, including reruns."""

import json
from pathlib import Path
from urllib.parse import unquote

import pytest

from stayscout.jobs import city_conversion, stored_tables
from stayscout.jobs.city_split import CANADIAN_CITIES, CityFilter, split_release
from stayscout.operators.release import summarise_files, profile_fields
from stayscout.session import session_settings
from stayscout.sources.filesystem import FileStore
from stayscout.sources.release import read_numbered_release, read_release
from stayscout.sources.tables import SCHEMAS, conform_to_schema, create_small_df
from tests.support import assert_same_rows, to_records, to_tuples

NORTH_BUSINESS_JSON = (
    '{"business_id": "n",  "city": "A/B", "state": "ON", "hours": {"Monday": "9-5"}}'
)
SOUTH_BUSINESS_JSON = (
    '{"state":"TX","city":"A_B","business_id":"s","name":"Caf\\u00e9 ñ"}'
)
USER_JSON = '{"user_id":"u","badges":["early"]}'
EMPTY = {"_empty": None}


def review(review_id: str, business_id: str, date: str | None, text: str = "") -> str:
    fields = {
        "review_id": review_id,
        "business_id": business_id,
        "date": date,
        "text": text,
    }
    return json.dumps({**fields, "user_id": "u"})


def write_release(release_dir: Path, **lines_by_entity: list[str]) -> str:
    for entity, lines in lines_by_entity.items():
        path = release_dir / "deep" / entity / f"open_{entity}.json"
        path.parent.mkdir(parents=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(release_dir)


def read_split_output(output_dir: Path) -> dict[tuple[str, str], list[str]]:
    partitions = {}
    for file in output_dir.glob("*/*/part-*"):
        key = tuple(unquote(name.partition("=")[2]) for name in file.parts[-3:-1])
        partitions[key] = sorted(
            partitions.get(key, []) + file.read_text(encoding="utf-8").splitlines()
        )
    return partitions


@pytest.fixture
def first_release(tmp_path):
    # The truncated JSON line is synthetic test data.
    reviews = [
        review("1", "n", "2020-01-01"),
        review("2", "s", "2021-01-01"),
        '{"cut off',
    ]
    return write_release(
        tmp_path / "first",
        business=[NORTH_BUSINESS_JSON, SOUTH_BUSINESS_JSON],
        review=reviews,
        user=[USER_JSON],
    )


@pytest.fixture
def second_release(tmp_path):
    reviews = [review("1", "n", "2024-01-01", "edited")]
    return write_release(
        tmp_path / "second",
        business=[NORTH_BUSINESS_JSON, NORTH_BUSINESS_JSON],
        review=reviews,
    )


def test_split_preserves_lines_and_rerun_overwrites_selected_cities(
    spark, tmp_path, first_release, second_release, caplog
):
    output_dir = tmp_path / "cities"
    south_partitions = {
        ("A_B", "business"): [SOUTH_BUSINESS_JSON],
        ("A_B", "review"): [review("2", "s", "2021-01-01")],
        ("A_B", "user"): [USER_JSON],
    }
    split_release(spark, first_release, str(output_dir))
    assert read_split_output(output_dir) == south_partitions | {
        ("A/B", "business"): [NORTH_BUSINESS_JSON],
        ("A/B", "review"): [review("1", "n", "2020-01-01")],
        ("A/B", "user"): [USER_JSON],
    }
    assert "no photo lines" in caplog.text and "no review lines" not in caplog.text
    split_release(spark, second_release, str(output_dir), CANADIAN_CITIES)
    assert read_split_output(output_dir) == south_partitions | {
        ("A/B", "business"): [NORTH_BUSINESS_JSON, NORTH_BUSINESS_JSON],
        ("A/B", "review"): [review("1", "n", "2024-01-01", "edited")],
    }


def test_rerun_clears_stale_city_and_preserves_other_splits(
    spark, tmp_path, first_release
):
    output_dir = tmp_path / "cities"
    split_release(spark, first_release, str(output_dir), CANADIAN_CITIES)
    split_release(spark, first_release, str(output_dir), CityFilter(["TX"]))
    south_partitions = {
        key: lines
        for key, lines in read_split_output(output_dir).items()
        if key[0] == "A_B"
    }
    moved_business = NORTH_BUSINESS_JSON.replace("A/B", "New")
    later_release = write_release(tmp_path / "later", business=[moved_business])
    split_release(spark, later_release, str(output_dir), CANADIAN_CITIES)
    assert south_partitions and read_split_output(output_dir) == south_partitions | {
        ("New", "business"): [moved_business]
    }


def test_path_unsafe_city_names_round_trip_without_collisions(spark, tmp_path):
    # The city names are synthetic test data.
    cities = ["x" * 300, "x" * 301, "/" * 90, "é" * 125, "late._COPYING_"]
    lines = [json.dumps({"business_id": city, "city": city}) for city in cities]
    release_dir = write_release(tmp_path / "release", business=lines)
    report_df = split_release(spark, release_dir, f"{tmp_path}/cities")
    assert_same_rows(
        report_df.select("city", "line_count"), [(city, 1) for city in cities]
    )
    result = city_conversion.convert_cities(
        spark, f"{tmp_path}/cities", f"{tmp_path}/tables"
    )
    assert_same_rows(
        result.partitions().select("city", "row_count"), [(city, 1) for city in cities]
    )


def test_duplicate_json_keys_and_135_mb_line_are_processed_end_to_end(spark, tmp_path):
    business = '{"business_id":"b","city":"A","city":"X","attributes":{"WiFi":"no","WiFi":"free"}}'
    timestamps = "2023-01-01 10:00:00, " * 6_500_000
    checkin = json.dumps({"date": timestamps, "business_id": "b"})
    release_dir = write_release(
        tmp_path / "release", business=[business], checkin=[checkin]
    )
    new_session = spark.newSession()
    lines_df = read_release(new_session, release_dir)
    assert to_tuples(summarise_files(lines_df).select("bad_count")) == [(0,), (0,)]
    assert profile_fields(lines_df).filter("filled_count = 1").count() == 5
    split_release(new_session, release_dir, f"{tmp_path}/cities")
    result = city_conversion.convert_cities(
        new_session, f"{tmp_path}/cities", f"{tmp_path}/tables"
    )
    tables = dict(result.tables)
    assert to_tuples(tables["business"].select("home_city", "attributes.WiFi")) == [
        ("X", "free")
    ]
    assert to_tuples(tables["checkin"].selectExpr("length(date)")) == [
        (len(timestamps),)
    ]


def test_split_by_first_states_writes_only_matching_cities_in_full(spark, tmp_path):
    businesses = [
        ("1", "Twin", "ON"),
        ("2", "Twin", "TX"),
        ("3", "Other", "TX"),
        ("4", "Other", "ON"),
    ]
    fields = ("business_id", "city", "state")
    lines = [
        json.dumps(dict(zip(fields, business, strict=True))) for business in businesses
    ]
    release_dir = write_release(tmp_path / "release", business=lines)
    split_release(
        spark, release_dir, f"{tmp_path}/cities", CityFilter(first_states=["ON"])
    )
    assert read_split_output(tmp_path / "cities") == {("Twin", "business"): lines[:2]}


def test_split_by_name_requires_exact_city_match(spark, tmp_path, first_release):
    output_dir = tmp_path / "cities"
    report_df = split_release(
        spark, first_release, str(output_dir), CityFilter(names=["a_b"])
    )
    assert {row["city"] for row in to_records(report_df)} == {
        None
    } and not output_dir.exists()
    split_release(spark, first_release, str(output_dir), CityFilter(names=["A_B"]))
    assert {city for city, _ in read_split_output(output_dir)} == {"A_B"}


def test_conversion_preserves_nested_fields_and_rerun_overwrites_city_partitions(
    spark, tmp_path, first_release, second_release
):
    tables_dir = f"{tmp_path}/tables"
    for index, release_dir in enumerate((first_release, second_release)):
        split_release(spark, release_dir, f"{tmp_path}/cities{index}")
        result = city_conversion.convert_cities(
            spark, f"{tmp_path}/cities{index}", tables_dir
        )
    assert to_tuples(
        result.outcomes().filter("status <> 'skipped'").orderBy("entity")
    ) == [
        ("A/B", "business", "converted", 2, 1),
        ("A/B", "review", "converted", 1, 1),
    ]
    reviews_df = spark.read.parquet(f"{tables_dir}/review").select(
        "home_city", "year", "text"
    )
    assert_same_rows(reviews_df, [("A/B", 2024, "edited"), ("A_B", 2021, "")])
    city_df = spark.read.parquet(f"{tables_dir}/business/home_city=A%2FB")
    assert (
        to_tuples(city_df.select("city", "state", "hours.Monday"))
        == [("A/B", "ON", "9-5")] * 2
    )


def write_plain_folders(base_dir: Path, files: dict[str, list[dict]]) -> str:
    for name, records in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(
            "".join(f"{json.dumps(record)}\n" for record in records)
        )
    return str(base_dir)


def test_plain_folder_conversion_infers_schema_per_city_and_keeps_reviews_compatible(
    spark, tmp_path
):
    files = {
        "Añ a+%41=/business.json": [
            {"business_id": "a", "state": "ON", "hours": {"Mon": "9"}}
        ],
        "Añ a+%41=/review.json": [{"business_id": "a", "stars": 5, "extra": 1}],
        "_B[1]/business.json": [{"business_id": "b", "state": "ON", "hours": "None"}],
        "_B[1]/old/tip.json": [{"business_id": "b"}],
        "C/business.json": [{"business_id": "c", "state": "TX", "hours": {}}],
        "C/review.json": [{"business_id": "c", "stars": 4.5}, {"stars": "many"}],
    }
    cities_dir = write_plain_folders(tmp_path / "the cities", files)
    tables_dir = f"{tmp_path}/tables"
    north_result = city_conversion.convert_cities(spark, cities_dir, tables_dir, ["ON"])
    south_result = city_conversion.convert_cities(
        spark, cities_dir, tables_dir, ["TX"], declared_reviews=True
    )
    fields_df = (
        north_result.fields()
        .union(south_result.fields())
        .filter("field_name NOT IN ('business_id', 'state')")
    )
    expected = [
        ("Añ a+%41=", "business", "hours", "struct", 1, 1),
        ("Añ a+%41=", "review", "stars", "double", 1, 1),
        ("Añ a+%41=", "review", "extra", "bigint", 1, 1),
        ("_B[1]", "business", "hours", "string", 1, 1),
        ("C", "business", "hours", "struct", 1, 1),
        ("C", "review", "stars", "double", 2, 1),
    ]
    assert_same_rows(fields_df, expected)
    assert north_result.outcomes().filter("status = 'converted'").count() == 3
    stars_df = spark.read.parquet(f"{tables_dir}/review").select("stars")
    assert_same_rows(stars_df, [(5.0,), (4.5,), (None,)])


def test_unwritable_table_is_not_retried_per_city(spark, tmp_path, caplog):
    files = {f"city{n}/tip.json": [{"business_id": str(n)}] for n in range(8)}
    (tmp_path / "tip").write_text("a file where the table should be")
    cities_dir = write_plain_folders(tmp_path / "cities", files)
    result = city_conversion.convert_cities(spark, cities_dir, str(tmp_path))
    assert result.outcomes().filter("status = 'failed'").count() == 8
    assert caplog.text.count("Could not convert") == 1


def test_conversion_reports_failure_and_continues(spark, tmp_path, caplog):
    # The long synthetic label exceeds file system limits on directory name length.
    labels = {"n": "x" * 999, "s": "x"}
    photos = [
        json.dumps({"business_id": key, "label": label})
        for key, label in labels.items()
    ]
    release_dir = write_release(
        tmp_path / "release",
        business=[NORTH_BUSINESS_JSON, SOUTH_BUSINESS_JSON],
        photo=photos,
    )
    split_release(spark, release_dir, f"{tmp_path}/cities")
    result = city_conversion.convert_cities(
        spark, f"{tmp_path}/cities", f"{tmp_path}/tables"
    )
    expected = [
        ("A/B", "business", "converted", 1, 1),
        ("A/B", "photo", "failed", 0, 0),
        ("A_B", "business", "converted", 1, 1),
        ("A_B", "photo", "converted", 1, 1),
    ]
    assert_same_rows(result.outcomes().filter("status <> 'skipped'"), expected)
    assert "Could not convert the photo lines of 'A/B'" in caplog.text


def test_stored_businesses_preserve_all_fields(spark, tmp_path):
    lines = [
        '{"business_id":"1","Name":"x","a b":1,"mixed":[1],"attributes":{"Parking":{"lot":true}}}',
        '{"business_id":"2","a b":1.5,"mixed":2,"line_id":"own","OBJECT<`.":null,"empty":{}}',
    ]
    lines_df = read_numbered_release(
        spark, write_release(tmp_path / "release", business=lines)
    )
    stored_tables.store_business_lines(lines_df, f"{tmp_path}/table")
    first, second = to_records(
        spark.read.parquet(f"{tmp_path}/table").drop("state").sort("line_id")
    )
    assert first["attributes"] == {"Parking": {"lot": True}} and first["Name_2"] == "x"
    assert [(row["a b"], row["mixed"]) for row in (first, second)] == [
        (1.0, "[1]"),
        (1.5, "2"),
    ]
    assert (second["line_id_2"], second["OBJECT<`."], second["empty"]) == (
        "own",
        None,
        EMPTY,
    )


def test_line_ids_follow_path_and_line_order_across_input_splits(spark, tmp_path):
    lines = [f"line {index:05d}" for index in range(3000)]
    release_dir = write_release(
        tmp_path, business=lines[:10], review=lines[10:2900], tip=lines[2900:]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        numbered_rows = sorted(to_tuples(read_numbered_release(spark, release_dir)))
    assert [line for _, _, line in numbered_rows] == lines
    assert len({line_id for line_id, _, _ in numbered_rows}) == len(lines)


def test_refresh_preserves_files_in_other_city_partitions(
    spark, tmp_path, second_release
):
    rows = [("old", "A/B"), ("kept", "Other")]
    businesses_df = create_small_df(spark, rows, "business_id string, city string")
    table_dir = tmp_path / "table"
    stored_tables.store_businesses(
        conform_to_schema(businesses_df, SCHEMAS["businesses"]), str(table_dir)
    )
    unaffected_files = list(table_dir.glob("home_city=Other/*"))
    for _ in range(2):
        lines_df = read_release(spark, second_release)
        refreshed_df = stored_tables.refresh_cities(
            lines_df, str(table_dir), CANADIAN_CITIES
        )
        expected = [("n", "release"), ("n", "release"), ("kept", "stored")]
        assert_same_rows(refreshed_df.select("business_id", "origin"), expected)
    assert unaffected_files and all(file.exists() for file in unaffected_files)


@pytest.fixture
def review_table(spark, tmp_path):
    rows = [("1", "31/12/2020"), ("2", "2024-05-05"), ("3", None), ("4", "2021-01-01")]
    reviews_df = conform_to_schema(
        create_small_df(spark, rows, "review_id string, date string"),
        SCHEMAS["reviews"],
    )
    stored_tables.store_reviews(reviews_df, f"{tmp_path}/reviews")
    return tmp_path / "reviews"


MERGED = [
    ("1", "2024", "edited"),
    ("2", "2024", None),
    ("3", None, None),
    ("4", "2021", None),
]


def test_merge_moves_review_even_if_only_row_in_old_year_partition(
    spark, review_table, second_release
):
    unaffected_files = list(review_table.glob("year=2021/*"))
    for _ in range(2):
        lines_df = read_numbered_release(spark, second_release)
        merged_df = stored_tables.merge_reviews(lines_df, str(review_table))
        assert_same_rows(merged_df.select("review_id", "year", "text"), MERGED)
    assert unaffected_files and all(file.exists() for file in unaffected_files)
    assert not list(review_table.glob("_staged/*"))


def test_merge_recovers_from_interrupted_partition_swap(
    spark, review_table, second_release, monkeypatch
):
    def fail_after_partitions_cleared(_store, _moves):
        assert not list(review_table.glob("year=2024/*.parquet"))
        raise InterruptedError

    lines_df = read_numbered_release(spark, second_release)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileStore, "move_all", fail_after_partitions_cleared)
        stored_tables.merge_reviews(lines_df, str(review_table))
    merged_df = stored_tables.merge_reviews(lines_df, str(review_table))
    assert_same_rows(merged_df.select("review_id", "year", "text"), MERGED)
