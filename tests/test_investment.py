"""Tests for the revenue models and the investment studies that use them."""

import csv
import logging
import shutil
from collections import defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, count

from stayscout.functions.labels import market_status
from stayscout.jobs import saved_study, zone_study
from stayscout.operators import investment as models
from stayscout.operators import ridge
from stayscout.plans import investment, investment_sql, lodging, release_sql, zones_sql
from stayscout.session import map_concurrently
from stayscout.sources.tables import SCHEMAS, Tables, create_small_df
from tests.support import (
    assert_same_rows,
    to_records,
    run_sql,
    read_table_rows,
    to_tuples,
    write_parquet,
    write_tables,
)
from tests.test_clustering import assert_good_centres, extract_centres, load_coordinates

FEATURES = list(models.DEMAND_FEATURES)
MODEL_OUTPUT_COLUMNS = ["market_status", models.SCORE_COLUMN, models.PREDICTION_COLUMN]


def create_features_df(spark, features: np.ndarray, revenue: np.ndarray):
    schema = ", ".join(
        ["zone_id bigint", *(f"{n} double" for n in (*FEATURES, models.REVENUE_COLUMN))]
    )
    rows = np.column_stack([features, revenue]).tolist()
    return create_small_df(
        spark, [(zone_id, *row) for zone_id, row in enumerate(rows)], schema
    )


def fit_ridge_coefficients(df) -> list[float]:
    return [
        row.coefficient
        for row in ridge.explode_coefficients(models.fit_linear(df), FEATURES).collect()
    ]


def copy_tables_with_sites(
    data_dir: str, output_dir, zones: list[dict], market: tuple | None = None
) -> str:
    """Copy the tables with the fitted centres as zone sites and return the output path.

    If ``market`` is given, filter businesses and listings to that (city, state).
    """
    for name, schema in SCHEMAS.items():
        target = output_dir / f"{name}.parquet"
        if name == "zone_sites":
            write_parquet(target, zones, schema)
        elif name in ("businesses", "listings"):
            rows = read_table_rows(data_dir, name)
            market_rows = [
                row for row in rows if market in (None, (row["city"], row["state"]))
            ]
            write_parquet(target, market_rows, schema)
        else:
            shutil.copyfile(f"{data_dir}/{name}.parquet", target)
    return str(output_dir)


def assert_report_matches_centres(
    zones: list[dict], data_dir: str, skip_cols=()
) -> None:
    assert sorted(zone["zone_id"] for zone in zones) == list(range(len(zones)))
    assert_good_centres(load_coordinates(data_dir), extract_centres(zones), 35)
    expected_rows = to_records(run_sql(investment_sql.ZONE_MARKET_STATUS, data_dir))
    expected_by_zone = {zone["zone_id"]: zone for zone in expected_rows}
    for zone in zones:
        for name in zone.keys() - {
            "city",
            "state",
            "zone_id",
            "center_lat",
            "center_lon",
            *skip_cols,
        }:
            expected = expected_by_zone.get(zone["zone_id"], {}).get(name)
            if isinstance(expected, float):
                decimals = 1 if name == "avg_biz_rating" else 2
                assert zone[name] == round(zone[name], decimals)
                expected = pytest.approx(expected, abs=0.5 * 10**-decimals + 1e-6)
            assert zone[name] == expected, name


def test_ridge_matches_spark_ml(spark):
    rng = np.random.default_rng(5)
    features = rng.normal(5, 1, (30, 4)) * (1, 0.01, 1000, 50)
    revenue = features @ (0.1, 9, 0.0002, 0) + rng.normal(0, 0.1, 30)
    df = create_features_df(spark, features, revenue)
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df
    )
    model = LinearRegression(labelCol=models.REVENUE_COLUMN, regParam=0.1).fit(
        assembled_df
    )
    assert fit_ridge_coefficients(df) == pytest.approx(
        [model.intercept, *model.coefficients], rel=1e-8
    )


def test_ridge_with_constant_columns(spark):
    features = np.column_stack(
        [np.arange(9.0), np.full(9, 4.1), np.arange(9.0), np.zeros(9)]
    )
    _, first, constant, duplicate, zero = fit_ridge_coefficients(
        create_features_df(spark, features, np.arange(9.0))
    )
    assert (
        (constant, zero) == (0, 0)
        and first == pytest.approx(duplicate)
        and 0.45 < first < 0.5
    )
    for rows in (features, features[:1]):
        constant_revenue_df = create_features_df(spark, rows, np.full(len(rows), 0.7))
        assert fit_ridge_coefficients(constant_revenue_df) == pytest.approx(
            [0.7, 0, 0, 0, 0]
        )


def test_scores_at_threshold_are_balanced(spark):
    scores_df = create_small_df(
        spark, [(100.01,), (100.0,), (-100.0,), (-100.01,)], "score double"
    )
    labels = [
        label for [label] in to_tuples(scores_df.select(market_status(col("score"))))
    ]
    assert labels == [
        "Hidden Gem (Invest)",
        *["Balanced Market"] * 2,
        "Saturated (Avoid)",
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_linear_study(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    zones = to_records(investment.zone_investment_linear(spark, data_dir))
    assert_report_matches_centres(
        zones, copy_tables_with_sites(data_dir, tmp_path, zones)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_study_from_raw_files_matches_parsed_tables(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    zones = to_records(investment.zone_investment_from_files(spark, data_dir))
    parsed_dir = write_tables(
        tmp_path,
        businesses=to_records(run_sql(release_sql.RELEASED_BUSINESSES, data_dir)),
        checkins=to_records(run_sql(release_sql.RELEASED_CHECKINS, data_dir)),
        listings=to_records(lodging.load_listing_csv(spark, data_dir)),
        zone_sites=zones,
    )
    assert_report_matches_centres(zones, parsed_dir)


def test_study_overwrites_report_and_logs_coefficients(
    spark, awkward_dir, tmp_path, caplog
):
    tables = Tables(spark, awkward_dir)
    data = zone_study.MarketData(
        tables["businesses"], tables["checkins"], tables["listings"]
    )
    zone_study.study_zones(data, str(tmp_path), zone_count=3)
    with caplog.at_level(logging.INFO, "stayscout"):
        caplog.clear()
        zones = to_records(zone_study.study_zones(data, str(tmp_path)))
    assert all(term in caplog.text for term in ("intercept", *FEATURES))
    [report_path] = tmp_path.glob("*.csv")
    rows = list(csv.DictReader(report_path.read_text().splitlines()))
    scored_ids = sorted(zone["zone_id"] for zone in zones if zone["market_status"])
    assert [int(row["zone_id"]) for row in rows] == scored_ids and len(
        scored_ids
    ) < len(zones)
    assert list(rows[0]) == list(zones[0])


def test_boosted_study(spark, sample_dir, tmp_path):
    zones = to_records(investment.zone_investment_boosted(spark, sample_dir))
    assert_report_matches_centres(
        zones, copy_tables_with_sites(sample_dir, tmp_path, zones), MODEL_OUTPUT_COLUMNS
    )
    columns = (models.REVENUE_COLUMN, models.PREDICTION_COLUMN, models.SCORE_COLUMN)
    actual, predicted, score = np.array(
        [[zone[name] for name in columns] for zone in zones if zone["market_status"]]
    ).T
    assert score == pytest.approx(predicted - actual, abs=0.011)
    assert np.sqrt(np.mean(score**2)) <= actual.std() / 2


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_markets_are_fitted_independently(spark, request, tmp_path_factory, tables):
    data_dir = request.getfixturevalue(tables)
    zones_by_market = defaultdict(list)
    for zone in to_records(investment.zone_investment_per_market(spark, data_dir)):
        zones_by_market[zone["city"], zone["state"]].append(zone)
    markets_sql = "SELECT city, state FROM {} WHERE latitude + longitude IS NOT NULL"
    intersect_sql = (
        f"{markets_sql.format('businesses')} INTERSECT {markets_sql.format('listings')}"
    )
    assert set(zones_by_market) == set(to_tuples(run_sql(intersect_sql, data_dir)))
    for market, zones in zones_by_market.items():
        market_dir = copy_tables_with_sites(
            data_dir, tmp_path_factory.mktemp("market"), zones, market
        )
        assert_report_matches_centres(zones, market_dir)


def test_writes_report_per_market_even_without_scored_zones(
    spark, sample_dir, tmp_path
):
    tables = Tables(spark, sample_dir)
    data = zone_study.MarketData(
        tables["businesses"], tables["checkins"], tables["listings"]
    )
    zones_df = zone_study.study_markets(data, str(tmp_path))
    scored_counts = [
        n
        for *_, n in to_tuples(
            zones_df.groupBy("city", "state").agg(count("market_status"))
        )
    ]
    files = [
        file.read_text().splitlines() for file in tmp_path.glob("city=*/state=*/*.csv")
    ]
    assert (
        sorted(len(lines) - 1 for lines in files) == sorted(scored_counts)
        and 0 in scored_counts
    )
    assert {lines[0] for lines in files} == {",".join(zones_df.columns[2:])}
    stored_df = spark.read.schema(models.REPORT_SCHEMA).csv(str(tmp_path), header=True)
    assert_same_rows(
        stored_df.select(zones_df.columns), zones_df.dropna(subset="market_status")
    )


def test_saved_study_scores_new_data_without_refitting(spark, tmp_path):
    def create_market(
        name: str, prices: dict[int, int], business_lats: list[int]
    ) -> zone_study.MarketData:
        defaults = {"longitude": 0.0, "reviews_per_month": 1.0}
        data_dir = write_tables(
            tmp_path / name,
            businesses=[
                {"business_id": "b", "latitude": lat, "longitude": 0.0}
                for lat in business_lats
            ],
            listings=[
                defaults | {"id": n, "latitude": n, "price": f"${prices[n]}"}
                for n in prices
            ],
        )
        tables = Tables(spark, data_dir)
        return zone_study.MarketData(
            tables["businesses"], tables["checkins"], tables["listings"]
        )

    sites_df = create_small_df(
        spark, [(n, float(n), 0.0) for n in (1, 2, 3, 4)], SCHEMAS["zone_sites"]
    )
    study_dir = tmp_path / "study"
    saved_study.save_study(
        create_market("older", {1: 1000, 2: 3000}, [1, 2, 2, 2]),
        sites_df,
        str(study_dir),
    )
    saved_files = {file: file.read_bytes() for file in study_dir.iterdir()}
    new_data = create_market(
        "newer", {1: 1000, 2: 3000, 3: 1500, 4: 1}, [1, 1, 2, 2, 2, 3]
    )
    slope = 1000 / (1 + 0.1 / 1000)
    hidden_gem = "Hidden Gem (Invest)"
    balanced = "Balanced Market"
    saturated = "Saturated (Avoid)"
    expected = [
        (1, 1000.0, 2000.0, 1000.0, hidden_gem, 1000 - slope, balanced, True),
        (
            2,
            3000.0,
            2000 + slope,
            slope - 1000,
            balanced,
            slope - 1000,
            balanced,
            False,
        ),
        (3, 1500.0, 2000 - slope, 500 - slope, saturated, None, None, True),
    ]
    assert_same_rows(saved_study.rescore(spark, str(study_dir), new_data), expected)
    assert saved_files == {file: file.read_bytes() for file in study_dir.iterdir()}

    saved_study.save_study(create_market("none", {}, []), sites_df, str(study_dir))
    assert saved_study.rescore(spark, str(study_dir), new_data).isEmpty()


def test_rescoring_release_reports_previous_scores_and_statuses(spark, sample_dir):
    zones = to_records(run_sql(investment_sql.ZONE_MARKET_STATUS, sample_dir))
    saved = {
        zone["zone_id"]: (zone[models.SCORE_COLUMN], zone["market_status"])
        for zone in zones
    }
    rescored_df = investment.rescore_zones_saved_model(spark, sample_dir)
    actual = to_tuples(
        rescored_df.select("zone_id", "previous_score", "previous_status")
    )
    assert actual
    assert_same_rows(
        actual, [(row[0], *saved.get(row[0], (None, None))) for row in actual]
    )


def test_predictive_feature_has_highest_importance(spark):
    features = np.random.default_rng(6).uniform(0, 1, (40, 4)) * (1, 0, 1, 1)
    model = models.fit_trees(
        create_features_df(spark, features, 500 * features[:, 2] ** 2)
    )
    ranked = to_tuples(models.rank_feature_importances(spark, model))
    assert ranked[0][0] == "total_biz_reviews" and ranked[0][1] > 0.9
    assert dict(row[:2] for row in ranked)["avg_biz_stars"] == 0
    assert sum(row[1] for row in ranked) == pytest.approx(1)
    assert [row[2] for row in ranked] == [1, 2, 3, 4]


def test_feature_importances_are_zero_for_constant_revenue(spark):
    features = np.random.default_rng(7).uniform(0, 1, (35, 4))
    model = models.fit_trees(
        create_features_df(spark, features, np.full(35, 511.987654321))
    )
    expected = [
        (name, 0.0, rank) for rank, name in enumerate(sorted(FEATURES), start=1)
    ]
    assert to_tuples(models.rank_feature_importances(spark, model)) == expected


def test_feature_importances_are_deterministic(spark, awkward_dir):
    fit = partial(investment.boosted_feature_importance, spark)
    first_df, second_df = map_concurrently(spark, fit, [awkward_dir] * 2)
    assert len(to_tuples(first_df)) == 4 and to_tuples(first_df) == to_tuples(second_df)


def test_out_of_fold_predictions_use_models_fitted_on_other_folds(spark, awkward_dir):
    zones = to_records(
        run_sql(f"FROM ({zones_sql.ZONE_FEATURES}) ORDER BY zone_id", awkward_dir)
    )
    x = np.array([[zone[name] for name in FEATURES] for zone in zones])
    y = np.array([zone[models.REVENUE_COLUMN] for zone in zones])
    expected = []
    for i, zone in enumerate(zones):
        train_mask = np.arange(len(zones)) % 5 != i % 5
        centred = x[train_mask] - x[train_mask].mean(axis=0)
        penalty = 0.1 / y[train_mask].std() * np.diag((centred**2).sum(axis=0))
        coefficients = np.linalg.solve(
            centred.T @ centred + penalty, centred.T @ y[train_mask]
        )
        linear_pred = (
            y[train_mask].mean() + (x[i] - x[train_mask].mean(axis=0)) @ coefficients
        )
        expected.append(
            (zone["zone_id"], i % 5, y[i], y[train_mask].mean(), linear_pred)
        )
    actual_df = investment.compare_revenue_models(spark, awkward_dir)
    assert_same_rows(actual_df.drop("boosted_prediction"), expected)
    assert np.isfinite(to_tuples(actual_df.select("boosted_prediction"))).all()


def test_out_of_fold_predictions_have_no_target_leakage(spark):
    features = np.arange(12.0).reshape(3, 4) ** 2

    def predict_first_zone(held_out_revenue: float) -> list[tuple]:
        df = create_features_df(spark, features, np.array([held_out_revenue, 20, 50]))
        return to_tuples(
            models.predict_out_of_fold(df).where("fold = 0").drop(models.REVENUE_COLUMN)
        )

    low_revenue_preds, high_revenue_preds = map_concurrently(
        spark, predict_first_zone, [10, 9999]
    )
    assert low_revenue_preds == high_revenue_preds != []
    assert models.predict_out_of_fold(
        create_features_df(spark, features[:1], np.ones(1))
    ).isEmpty()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_listing_model_captures_at_least_half_of_explainable_variance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    actual_df = investment.listing_revenue_boosted(spark, data_dir)
    eligible_sql = f"""
        SELECT id, zone_id, room_type, minimum_nights, est_monthly_revenue
        FROM ({zones_sql.ZONED_LISTINGS}) SEMI JOIN ({zones_sql.ZONE_FEATURES}) USING (zone_id)
        WHERE est_monthly_revenue IS NOT NULL"""
    assert_same_rows(
        actual_df.drop("predicted_revenue"), run_sql(eligible_sql, data_dir)
    )
    pdf = actual_df.toPandas()
    groups = pdf.groupby(["zone_id", "room_type", "minimum_nights"], dropna=False)
    assert (groups.predicted_revenue.nunique() == 1).all()
    revenue = pdf.est_monthly_revenue
    baseline_sse, optimal_sse, model_sse = (
        ((revenue - pred) ** 2).sum()
        for pred in (
            revenue.mean(),
            groups[revenue.name].transform("mean"),
            pdf.predicted_revenue,
        )
    )
    assert baseline_sse - model_sse >= (baseline_sse - optimal_sse) / 2


@pytest.mark.parametrize(
    "query",
    [
        investment.zone_investment_linear,
        investment.zone_investment_boosted,
        investment.zone_investment_per_market,
        investment.zone_investment_from_files,
        investment.boosted_feature_importance,
        investment.compare_revenue_models,
        investment.listing_revenue_boosted,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
