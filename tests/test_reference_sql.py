"""Each analysis with a SQL statement must give the same rows as DuckDB running it."""

import os

import pytest

from shoplens import jobs
from shoplens.plans import sql
from sql_comparison import compare, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_matches_sql(spark, data_root, folder, name):
    table_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, table_dir)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(sql.statement(name), table_dir)
    assert compare(rows, df.columns, expected, cols) is None
