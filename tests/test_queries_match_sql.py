import pytest

from nadirkit.plans import all_queries, documents
from tests.support import awkward_tables
from tests.support.compare import assert_matches_sql
from tests.support.stated_queries import REFERENCE_SQL_BY_QUERY


def parametrize_queries(queries):
    return pytest.mark.parametrize(
        "query", list(queries), ids=lambda query: query.__name__
    )


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return awkward_tables.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return awkward_tables.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def extreme(tmp_path_factory):
    return awkward_tables.write_boundary_value_tables(
        tmp_path_factory.mktemp("extreme")
    )


@parametrize_queries(REFERENCE_SQL_BY_QUERY)
def test_matches_sql_on_realistic_tables(request, run_ahead, data, query):
    result = run_ahead(request.node, lambda spark, query: query(spark, data).toArrow())
    assert result.num_rows > 0
    assert_matches_sql(result, data, REFERENCE_SQL_BY_QUERY[query])


@parametrize_queries(REFERENCE_SQL_BY_QUERY)
def test_matches_sql_on_edge_case_tables(request, run_ahead, awkward, query):
    result = run_ahead(
        request.node, lambda spark, query: query(spark, awkward).toArrow()
    )
    assert result.num_rows > 0
    assert_matches_sql(result, awkward, REFERENCE_SQL_BY_QUERY[query])


@parametrize_queries(all_queries().values())
def test_handles_boundary_values_without_error(request, run_ahead, extreme, query):
    def run_query(spark, query):
        query(spark, extreme).write.format("noop").mode("append").save()

    run_ahead(request.node, run_query)


# The scheduled refresh is expected to fail without a catalog; its own tests cover that case.
CATALOG_DEPENDENT_QUERIES = (
    documents.scheduled_refresh_run,
    documents.json_file_handoff,
)


@parametrize_queries(
    query for query in all_queries().values() if query not in CATALOG_DEPENDENT_QUERIES
)
def test_handles_empty_tables(request, run_ahead, empty, query):
    result = run_ahead(request.node, lambda spark, query: query(spark, empty).toArrow())
    if query in REFERENCE_SQL_BY_QUERY:
        assert_matches_sql(result, empty, REFERENCE_SQL_BY_QUERY[query])
    else:
        assert not any(any(row.values()) for row in result.to_pylist())
