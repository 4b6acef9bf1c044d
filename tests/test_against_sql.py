"""Check every entry point that has a SQL equivalent against its reference query on every dataset."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tablewarden.cli import QUERY_MODULES, discover_entry_points
from tablewarden.runtime.session import settings
from tests.support import DATASET_CONFS, assert_matches_sql, get_query_plan

ENTRY_POINTS = discover_entry_points(*QUERY_MODULES)

# These are checked against a brute-force implementation or held-out data in their own test modules.
QUERIES_WITHOUT_SQL = {
    "customer_linked_groups",
    "library_backup_compression",
    "retail_customer_load",
    "retail_invoice_load",
    "retail_database_run",
    "credential_hashing",
    "backup_duration_model",
    "layout_advice",
    "approx_distinct_counts",
    "approx_common_values",
    "approx_duration_histogram",
    "approx_statement_latency",
}


def check(spark, data_dir, name):
    entry_point = ENTRY_POINTS[name]
    sql_module = import_module(entry_point.__module__.replace(".queries", ".sql"))
    result_df = entry_point(spark, data_dir)
    assert_matches_sql(result_df, getattr(sql_module, name.upper()), data_dir)
    plan = get_query_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ]


@pytest.fixture(scope="module", params=DATASET_CONFS)
def checks(request, spark):
    """Return completed futures for one dataset's selected checks, run concurrently as they mostly wait on Spark."""
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "checks" in test.fixturenames
    ]
    names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    with settings(spark, DATASET_CONFS[request.param]), ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, spark, data_dir, name) for name in names}


@pytest.mark.parametrize(
    "name", [name for name in ENTRY_POINTS if name not in QUERIES_WITHOUT_SQL]
)
def test_result_matches_sql(checks, name):
    checks[name].result()
