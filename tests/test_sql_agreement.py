"""Test that every deterministic query matches its DuckDB reference SQL on three datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from operator import itemgetter

import pytest

from tests.support import diff_tables, run_sql

QUERY_MODULES = (
    "files",
    "profiling",
    "leakage",
    "preparation",
    "encoding",
    "scoring",
    "streams",
)


def discover_sql_queries():
    for module_name in QUERY_MODULES:
        query_module = import_module(f"flowsieve.queries.{module_name}")
        for name, statement in vars(
            import_module(f"flowsieve.queries.{module_name}_sql")
        ).items():
            query = getattr(query_module, name.lower(), None)
            if name[0].isupper() and callable(query):
                yield pytest.param(query, statement, id=query.__name__)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since serial execution would leave most cores idle."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    cases = [
        t.callspec.params for t in request.session.items if t.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (query, tables): pool.submit(run_query, query, request.getfixturevalue(tables))
        for query, tables in map(itemgetter("query", "tables"), cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "statement"), list(discover_sql_queries()))
def test_query_matches_sql(request, results, query, statement, tables):
    expected = run_sql(request.getfixturevalue(tables), statement)
    assert diff_tables(results[query, tables].result(), expected) == []
