"""Check that each query with a reference SQL statement matches its schema and rows."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from stayscout.operators.joins import BROADCAST_SETTING
from stayscout.plans import find_queries
from tests.support import assert_same_rows, run_sql

# Simulate cluster-scale joins, where lookups are too large to broadcast, in a session
# that does not use the project's default settings.
STRESS_SETTINGS = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def generate_query_cases():
    for name, query in find_queries().items():
        sql_module = importlib.import_module(f"{query.__module__}_sql")
        if hasattr(sql_module, name.upper()):
            yield pytest.param((query, getattr(sql_module, name.upper())), id=name)


@pytest.fixture(scope="module")
def cases(spark, sample_dir, awkward_dir, empty_dir) -> dict[str, tuple]:
    """Pair each of the three datasets with its own session so they can run concurrently."""
    stress_session = spark.newSession()
    for name, value in STRESS_SETTINGS.items():
        stress_session.conf.set(name, value)
    return {
        "generated": (spark, sample_dir),
        "awkward": (stress_session, awkward_dir),
        "empty": (spark.newSession(), empty_dir),
    }


@pytest.fixture(scope="module", params=list(generate_query_cases()))
def runs(request, cases) -> dict[str, Future]:
    """Run a query and its reference SQL, returning an (actual, expected) future per dataset."""
    query, sql = request.param

    def run_query_and_sql(session, data_dir: str) -> tuple[pa.Table, pa.Table]:
        return query(session, data_dir).toArrow(), run_sql(sql, data_dir)

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(run_query_and_sql, *case) for name, case in cases.items()
        }


def columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_matches(future: Future) -> pa.Table:
    actual, expected = future.result()
    assert columns(actual) == columns(expected)
    assert_same_rows(actual, expected)
    return actual


def test_matches_sql_on_generated_tables(runs):
    assert len(assert_matches(runs["generated"])) > 0


def test_matches_sql_on_edge_case_tables_with_stress_settings(runs):
    assert len(assert_matches(runs["awkward"])) > 0


def test_matches_sql_on_empty_tables(runs):
    assert_matches(runs["empty"])
