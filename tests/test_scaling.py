"""Scalability tests for skew handling, distributed ordering, and partition and column pruning."""

import re
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from stayscout import scratch
from stayscout.jobs.stored_tables import store_reviews_by_market
from stayscout.operators import ordering
from stayscout.operators.joins import BROADCAST_SETTING, join_lookup
from stayscout.plans import lodging, pulse, release, sentiment, zones
from stayscout.session import session_settings
from stayscout.sources.keyed import KeyedTable
from stayscout.sources.partitioned import replace_table
from stayscout.sources.tables import Tables
from tests.support import assert_same_rows, to_tuples

CLUSTER_SETTINGS = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key and a quarter have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id) END AS key"
    )
    return spark.range(0, 40_000, numPartitions=32).selectExpr(key_expr)


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in to_tuples(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_spreads_hot_keys_across_partitions(spark, skewed, how):
    key_expr = "if(id < 2, 'hot', string(id)) AS key"
    lookup_df = spark.range(30_000).selectExpr(key_expr, "id AS found")
    with session_settings(spark, CLUSTER_SETTINGS):
        joined_df = scratch.checkpoint(join_lookup(skewed, lookup_df, "key", how))
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_fraction(joined_df) < 0.3


def test_unrepresentative_skew_probe_does_not_change_join_result(spark, skewed):
    lookup_df = skewed.distinct().withColumn("found", lit(True))
    probe_df = spark.range(9).selectExpr("'5' AS key")
    with session_settings(spark, CLUSTER_SETTINGS):
        joined_df = join_lookup(skewed, lookup_df, "key", "left", probe_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))


def test_small_lookup_is_broadcast(spark, skewed, capsys):
    plan = get_query_plan(join_lookup(skewed, skewed.limit(5), "key"), capsys)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_row_numbering_stays_distributed_with_skewed_keys(spark, skewed):
    with session_settings(spark, CLUSTER_SETTINGS):
        numbered_df = ordering.with_row_number(skewed.fillna(""), ["key"], "number")
    keys = sorted(key or "" for [key] in to_tuples(skewed))
    assert to_tuples(numbered_df) == list(enumerate(keys, start=1))
    assert get_max_partition_fraction(numbered_df) < 0.3


def test_preceding_max_propagates_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "if(id % 170 < 90, NULL, hash(id)) AS value")
    with session_settings(spark, CLUSTER_SETTINGS):
        actual_df = ordering.with_preceding_max(df, ["id"], "value", "earlier")
    window_spec = "ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    assert_same_rows(actual_df, df.selectExpr("*", f"max(value) OVER ({window_spec})"))


@pytest.mark.parametrize(
    "write",
    [
        lambda df, path: replace_table(df, path, ["city"]),
        lambda df, path: KeyedTable(path, key=["text"], partition="city").upsert(df),
    ],
    ids=["replace", "upsert"],
)
def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path, write):
    city_expr = "if(id % 1000 = 0, 'small', 'large') AS city"
    df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "sha(string(id)) AS text", city_expr
    )
    streaming_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
    }
    with session_settings(spark, streaming_settings):
        write(df, str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), df)
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("*/part-*"))
        < 20_000
    )


def test_city_and_year_filter_prunes_partitions(spark, sample_dir, tmp_path, capsys):
    tables = Tables(spark, sample_dir)
    stored_df = store_reviews_by_market(
        tables["reviews"], tables["businesses"], str(tmp_path)
    )
    plan = get_query_plan(
        stored_df.filter("city = 'Marrowgate' AND year = '2023'"), capsys
    )
    assert re.search(
        r"PartitionFilters: .*city#\d+ = Marrowgate.*year#\d+ = 2023", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        sentiment.review_sentiment,
        sentiment.review_sentiment_emphasis,
        sentiment.review_sentiment_full_rules,
    ],
)
def test_scoring_reads_two_columns_tokenises_once_and_never_shuffles(
    spark, sample_dir, capsys, query
):
    plan = get_query_plan(query(spark, sample_dir), capsys)
    assert "ReadSchema: struct<review_id:string,text:string>" in plan
    assert plan.count("match_lexicon(") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        sentiment.review_token_valence,
        sentiment.lexicon_gaps,
        pulse.zone_lodging_complaints,
    ],
)
def test_text_is_tokenised_once_before_explode(spark, sample_dir, capsys, query):
    plan = get_query_plan(query(spark, sample_dir), capsys)
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize("query", [zones.nearest_zone, lodging.catalog_download_links])
def test_row_wise_queries_do_not_join_or_shuffle(spark, sample_dir, capsys, query):
    assert not re.search(
        "Exchange|Join", get_query_plan(query(spark, sample_dir), capsys)
    )


def test_json_is_parsed_once_and_path_filter_is_pushed_down(spark, sample_dir, capsys):
    plan = get_query_plan(release.parse_review_lines(spark, sample_dir), capsys)
    assert (
        plan.count("from_json(ArrayType") == 1
        and "StringEndsWith(path,review.json)" in plan
    )


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = scratch.checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    with scratch.temporary_folder(spark) as temp_dir:
        assert Path(temp_dir).parent == checkpoint_dir and Path(temp_dir).is_dir()
    assert not Path(temp_dir).exists()


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_not_called()


def test_session_settings_are_restored_after_error(spark):
    with pytest.raises(InterruptedError), session_settings(
        spark, {BROADCAST_SETTING: "1"}
    ):
        raise InterruptedError
    assert spark.conf.get(BROADCAST_SETTING, None) is None
