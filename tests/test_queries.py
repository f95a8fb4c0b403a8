"""Tests comparing each built-in query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from costloom.queries.catalog import QUERIES
from tests.awkward import generate_extreme_tables
from tests.support import (
    to_multiset,
    run_sql,
    settings,
    get_reference_sql,
    write_tables,
)

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)

# Some of the edge-case timestamps fall in this time zone's daylight saving gap.
DST_SETTINGS = {"spark.sql.session.timeZone": "America/New_York"}


def run_selected_queries(spark, data_dir, request):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, to_multiset(result_df)

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample_data(spark, sample_dir, request):
    return run_selected_queries(spark, sample_dir, request)


@pytest.fixture(scope="module")
def on_awkward_data(spark, awkward_dir, request):
    with settings(spark, DST_SETTINGS):
        return run_selected_queries(spark, awkward_dir, request)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir, request):
    return run_selected_queries(spark, empty_dir, request)


@pytest.fixture(scope="module")
def on_extreme_values(spark, tmp_path_factory, request):
    return run_selected_queries(
        spark,
        write_tables(tmp_path_factory.mktemp("extreme"), **generate_extreme_tables()),
        request,
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(on_sample_data, sample_dir, name, capsys):
    result_df, rows = on_sample_data[name].result()
    assert (result_df.columns, rows) == run_sql(sample_dir, get_reference_sql(name))
    assert rows, "the sample data should give this query something to find"
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(on_awkward_data, awkward_dir, name):
    result_df, rows = on_awkward_data[name].result()
    assert (result_df.columns, rows) == run_sql(awkward_dir, get_reference_sql(name))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty_tables, empty_dir, name):
    result_df, rows = on_empty_tables[name].result()
    if name in QUERIES_WITH_SQL:
        assert (result_df.columns, rows) == run_sql(empty_dir, get_reference_sql(name))
    else:
        assert not rows


@pytest.mark.parametrize("name", QUERIES)
def test_query_does_not_fail_on_extreme_values(on_extreme_values, name):
    assert on_extreme_values[name].exception() is None
