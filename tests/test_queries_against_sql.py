"""Check that each query returns exactly the rows of its same-named reference SQL statement, if it has one."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql

AREAS = ("seed", "sync", "alerts", "loads", "checks", "summaries", "streams")


def iter_queries_with_sql():
    for area in AREAS:
        query_module = importlib.import_module(f"dashledger.plans.{area}")
        sql_module = importlib.import_module(f"dashledger.plans.{area}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if query.__module__ == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(
    spark, sample_dir, odd_dir, empty_dir, query, statement
):
    def assert_query_matches(input_dir):
        assert_matches_sql(query(spark, input_dir), input_dir, statement)

    with ThreadPoolExecutor() as pool:
        list(pool.map(assert_query_matches, (sample_dir, odd_dir, empty_dir)))
