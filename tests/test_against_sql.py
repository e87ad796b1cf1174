"""Each query with a DuckDB statement of its result is compared with it row for row."""

import pytest

from billwatch.plans.duckdb_sql import BY_QUERY
from frames import compare, duckdb_over
from queries import query

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: duckdb_over(f"{data_dir}/{f}") for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql(spark, data_dir, connections, folder, name):
    df = query(name)(spark, f"{data_dir}/{folder}")
    assert compare(df, connections[folder], BY_QUERY[name]) == []
