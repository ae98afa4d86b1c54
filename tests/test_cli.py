"""End-to-end tests for the CLI commands, from raw files to the dashboard."""

import shlex
from collections import defaultdict

import pytest

from stayscout.cli import main
from stayscout.operators.pulse import PULSE_SCHEMA
from stayscout.plans import cities_sql, lodging, release_sql, sentiment_sql, streams_sql
from stayscout.sources.reports import read_report
from tests.support import assert_same_rows, run_sql, read_table_rows, write_tables

LEXICON = "--lexicon {data}/lexicon.parquet"
BUSINESSES = "--businesses {data}/businesses.parquet"
SITES = "--sites {data}/zone_sites.parquet"
LODGING = "--lodging {data}/lodging_reviews.parquet {data}/listings.parquet"


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    """Write the raw files to ``{tmp}`` and provide a CLI runner that returns captured stdout."""
    lines_by_path = defaultdict(list)
    for row in read_table_rows(awkward_dir, "dump_lines"):
        lines_by_path[row["path"]].append(f"{row['line']}\n".encode())
    files = {path: b"".join(lines) for path, lines in lines_by_path.items()}
    for row in read_table_rows(awkward_dir, "lodging_files"):
        files[f"downloads/{row['path']}"] = row["content"]
    for row in read_table_rows(awkward_dir, "catalog_pages"):
        files[f"pages/{row['page_id']}.html"] = (row["html"] or "").encode()
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)

    def run_command(command: str) -> str:
        main(shlex.split(command.format(tmp=tmp_path, data=awkward_dir)))
        return capsys.readouterr().out

    return run_command


def test_save_writes_query_result(spark, run, awkward_dir, tmp_path):
    run("--save {tmp}/top query top_cities --data {data}")
    expected = run_sql(cities_sql.TOP_CITIES, awkward_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/top"), expected)


def test_raw_release_to_city_map_end_to_end(spark, run, awkward_dir, tmp_path):
    assert "bad_count" in run("inspect --release {tmp}/release")
    assert "unknown_business" in run(
        "quarantine --release {tmp}/release --output {tmp}/rejected"
    )
    run(
        "--save {tmp}/split split --release {tmp}/release --output {tmp}/cities --states canada"
    )
    expected = run_sql(release_sql.SPLIT_DUMP_CANADA, awkward_dir)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/split"), expected)
    assert "converted" in run("convert --cities {tmp}/cities --output {tmp}/tables")
    city = "--businesses {tmp}/tables/business/home_city=Fairlume"
    (tmp_path / "listings.csv").write_text(
        'id,latitude,longitude,price\n1,44,-82.5,"$1,000"\n'
    )
    listings = "--listings {tmp}/listings.csv --listings-format csv"
    checkins = "--checkins {data}/checkins.parquet"
    run(f"study {city} {checkins} {listings} --zones 1 --output {{tmp}}/report")
    assert "Balanced Market" in run("dashboard map --report {tmp}/report")
    run("store-listings --downloads {tmp}/downloads --table {tmp}/stays")
    assert "center_lats" in run(
        f"elbow {city} --listings {{tmp}}/stays --first 1 --end 3 --step 1"
    )


def test_stored_tables_are_updated_from_release(run):
    run(
        "store-businesses --businesses {data}/businesses.parquet --table {tmp}/businesses"
    )
    assert "changed_fields" in run(
        "changes --release {tmp}/release --businesses {tmp}/businesses"
    )
    run("refresh-cities --release {tmp}/release --table {tmp}/businesses --states ON")
    run("store-reviews --reviews {data}/reviews.parquet --table {tmp}/reviews")
    assert "inserted" in run(
        "merge-reviews --release {tmp}/release --table {tmp}/reviews"
    )


def test_download_plan_is_same_from_directories_and_tables(
    spark, run, awkward_dir, tmp_path
):
    assert "bare.csv" in run("catalog --pages {tmp}/pages --countries Canada")
    run("--save {tmp}/plan catalog --pages {tmp}/pages --downloads {tmp}/downloads")
    plan_df = spark.read.parquet(f"{tmp_path}/plan")
    assert_same_rows(plan_df, lodging.catalog_download_plan(spark, awkward_dir))
    assert plan_df.filter("is_stored").count() == 1
    assert "BadGzipFile" in run("audit-downloads --downloads {tmp}/downloads")


def test_score_adds_sentiment_to_input_table(spark, run, awkward_dir, tmp_path):
    run(
        f"--save {{tmp}}/scored score --texts {{data}}/reviews.parquet {LEXICON} --rules emphasis"
    )
    scored_df = spark.read.parquet(f"{tmp_path}/scored").select(
        "review_id", "sentiment"
    )
    assert_same_rows(
        scored_df, run_sql(sentiment_sql.REVIEW_SENTIMENT_EMPHASIS, awkward_dir)
    )


def test_score_accepts_delimited_text_lexicon(spark, run, tmp_path):
    write_tables(tmp_path / "own", reviews=[{"text": "so splendid"}])
    (tmp_path / "words.csv").write_text("splendid;1\n")
    lexicon = "--lexicon {tmp}/words.csv --delimiter ;"
    assert "|0.25" in run("score --texts {tmp}/own/reviews.parquet " + lexicon).replace(
        " ", ""
    )


def test_rescoring_training_data_leaves_statuses_unchanged(spark, run, tmp_path):
    inputs = (
        BUSINESSES
        + " --checkins {data}/checkins.parquet --listings {data}/listings.parquet"
    )
    run(f"save-study {inputs} {SITES} --study {{tmp}}/study")
    run(f"--save {{tmp}}/again rescore {inputs} --study {{tmp}}/study")
    rescored_df = spark.read.parquet(f"{tmp_path}/again")
    assert not rescored_df.isEmpty() and rescored_df.filter("status_changed").isEmpty()


def test_replay_sends_large_reviews(spark, run, tmp_path):
    write_tables(
        tmp_path / "own", reviews=[{"text": "short"}, {"text": "long " * 220_000}]
    )
    run("replay --reviews {tmp}/own/reviews.parquet --folder {tmp}/topic")
    assert spark.read.parquet(f"{tmp_path}/topic").count() == 2


def test_backfill_is_same_from_downloads_and_stored_tables(spark, run, tmp_path):
    run("store-listings --downloads {tmp}/downloads --table {tmp}/listings")
    run("store-lodging-reviews --downloads {tmp}/downloads --table {tmp}/stays")
    backfill = f"backfill --reviews {{data}}/reviews.parquet {LEXICON}"
    run(backfill + " --downloads {tmp}/downloads --output {tmp}/raw")
    run(backfill + " --lodging {tmp}/stays {tmp}/listings --output {tmp}/typed")
    raw, typed = (
        read_report(spark, f"{tmp_path}/{out}", PULSE_SCHEMA)
        for out in ("raw", "typed")
    )
    assert_same_rows(raw, typed)
    assert not raw.dropna().isEmpty()


@pytest.mark.parametrize(
    ("command", "sql"),
    [
        ("decode", streams_sql.STREAM_PARSE_MESSAGES),
        ("drop-resent", streams_sql.STREAM_DROP_RESENT),
        (f"archive {LEXICON}", streams_sql.STREAM_SCORED_ARCHIVE),
        (f"business-totals {LEXICON}", streams_sql.STREAM_BUSINESS_TOTALS),
        (f"zone-pulse {LEXICON} {BUSINESSES} {SITES}", streams_sql.STREAM_ZONE_PULSE),
        (
            f"market-pulse {LEXICON} {BUSINESSES} {LODGING}",
            streams_sql.STREAM_MARKET_PULSE,
        ),
    ],
    ids=[
        "decode",
        "drop-resent",
        "archive",
        "business-totals",
        "zone-pulse",
        "market-pulse",
    ],
)
def test_stream_command_processes_all_messages(
    spark, run, awkward_dir, tmp_path, command, sql
):
    run(
        command + " --topic {data}/review_messages.parquet --output {tmp}/output "
        "--checkpoint {tmp}/checkpoint --trigger available-now"
    )
    expected = run_sql(sql, awkward_dir)
    actual_df = spark.read.parquet(f"{tmp_path}/output")
    assert_same_rows(actual_df.to(spark.createDataFrame(expected).schema), expected)


@pytest.mark.parametrize(
    "line", ["", "split --release here", "elbow --step 0", "query nothing"]
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_replay_to_dashboard_end_to_end(run):
    run("replay --reviews {data}/reviews.parquet --folder {tmp}/topic")
    run(
        "pulse --topic {tmp}/topic --lexicon {data}/lexicon.parquet --downloads {tmp}/downloads "
        "--output {tmp}/pulse --checkpoint {tmp}/checkpoint --trigger available-now"
    )
    assert "2024-02" in run("dashboard latest --report {tmp}/pulse")


def test_pulse_continues_when_lodging_data_is_missing(run, caplog):
    run(
        "pulse --topic {data}/review_messages.parquet --lexicon {data}/lexicon.parquet "
        "--lodging {tmp}/gone {tmp}/gone --output {tmp}/pulse --checkpoint {tmp}/checkpoint "
        "--trigger available-now"
    )
    assert "running on without it" in caplog.text
    assert "NULL" in run("dashboard latest --report {tmp}/pulse")
