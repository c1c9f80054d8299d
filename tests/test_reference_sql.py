"""Each query with reference SQL returns the same rows as DuckDB over the same exports."""

import os

import pytest

from adlake.plans import queries
from adlake.plans.reference_sql import ORDERED_QUERIES, SQL_BY_QUERY
from oracle import compare, duckdb_over


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
def test_query_matches_reference_sql(spark, folder, con, name):
    df = getattr(queries, name)(spark, folder)
    ok, message = compare(df, con, SQL_BY_QUERY[name], ordered=name in ORDERED_QUERIES)
    assert ok, message
