"""Query tests on realistic, edge-case and empty tables. Results must match the reference SQL where it exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from homelake.catalog import all_queries, sql_definition, sql_files
from tests.comparing import assert_same_table, run_sql

QUERIES_WITH_SQL = [name for name in all_queries() if name in sql_files()]
QUERIES_WITHOUT_SQL = [name for name in all_queries() if name not in sql_files()]

# Expected row counts for queries that return rows even on empty input.
FIXED_ROW_COUNTS = {
    "approx_distinct_certs": 1,
    "business_analyses_run": 9,
    "discount_confidence_interval": 2,
    "hedonic_class_effects": 8,
    "ingest_cert_pages": 3,
    "lake_models_run": 8,
}


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, empty_dir):
    return {"realistic": data_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since a single query on tables this small leaves most cores idle."""

    def run_query(name: str, tables: str):
        return all_queries()[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    assert_same_table(
        results[name, tables].result(), run_sql(sql_definition(name), folders[tables])
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_handles_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
