"""Compare each query with its reference SQL on realistic, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallybook.queries.catalog import all_queries
from tests.support import assert_matches_sql

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# One query for each operation that uses a different execution strategy on large tables.
SKEW_RESISTANT_QUERIES = [
    "export_lead_contacts",
    "invoice_to_estimate_match",
    "client_version_history",
    "revenue_concentration",
    "invoice_number_gaps",
    "repeated_document_numbers",
]


@pytest.fixture(scope="module")
def runs():
    """Cache query futures, keyed by test function and then by query name."""
    return {}


@pytest.fixture
def result_on(spark, request, runs, name):
    """Return a function that gets the result of the query under test for a data directory.

    One query leaves most cores idle, so the first case of a test runs the queries of all its cases, four at a time.
    """
    test_func = request.function

    def get_result(data_dir):
        if test_func not in runs:
            query_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(4) as pool:
                runs[test_func] = {
                    query_name: pool.submit(QUERIES[query_name], spark, data_dir)
                    for query_name in query_names
                }
        return runs[test_func][name].result()

    return get_result


def assert_scalable_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if node in plan
    ]


@pytest.fixture
def checked_writes(spark, monkeypatch):
    """Check the plan of every DataFrame a job writes or checkpoints, since the final plan may only scan that output."""

    def patch_with_plan_check(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            assert_scalable_plan(get_df(self))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_with_plan_check(DataFrameWriter, "parquet", lambda writer: writer._df)
    patch_with_plan_check(type(spark.range(0)), "checkpoint", lambda df: df)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(result_on, sample_dir, checked_writes, name):
    result_df = result_on(sample_dir)
    assert_matches_sql(result_df, get_reference_sql(name), sample_dir)
    assert_scalable_plan(result_df)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(result_on, awkward_dir, name):
    assert_matches_sql(result_on(awkward_dir), get_reference_sql(name), awkward_dir)


@pytest.mark.parametrize("name", SKEW_RESISTANT_QUERIES)
def test_matches_sql_without_broadcast_joins(result_on, awkward_dir, as_if_large, name):
    assert_matches_sql(result_on(awkward_dir), get_reference_sql(name), awkward_dir)


def test_every_query_is_documented():
    assert all(query.__doc__ for query in QUERIES.values())
    query_docs = (Path(__file__).parent.parent / "docs/queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
