"""Test every catalog query against its reference SQL on ordinary, edge-case and empty tables.

Queries on small inputs spend most of their time waiting, so several run concurrently in one session.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from streamgauge.operators import ordered
from streamgauge.plans.catalog import all_queries, get_reference_sql
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import SMALL_BLOCK_SIZE, assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@contextmanager
def running_checks(request, spark, data_dir):
    """Submit a check for each query selected in the requesting class and yield futures by name."""

    def check_query(name):
        result_df = QUERIES[name](spark, data_dir)
        if sql := get_reference_sql(QUERIES[name]):
            assert_matches_sql(result_df, data_dir, sql)
        else:
            assert result_df.collect() == []

    selected_tests = (item for item in request.session.items if item.cls is request.cls)
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


class TestOrdinaryTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, small_dir):
        with running_checks(request, spark, small_dir) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestEdgeCaseTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, tmp_path_factory):
        data_dir = write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        )
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(ordered, "BLOCK_WIDTH", SMALL_BLOCK_SIZE)
            with running_checks(request, spark, data_dir) as futures:
                yield futures

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, tmp_path_factory):
        data_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
        with running_checks(request, spark, data_dir) as futures:
            yield futures

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_matches_reference_sql_or_is_empty(self, checks, name):
        checks[name].result()
