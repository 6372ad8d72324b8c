"""Every job that SQL can state, compared with its DuckDB statement over the same tables.

The statements compute scores the direct way (one log likelihood per token
occurrence and class), so they check the factorised Spark plans independently.
"""

import os

import duckdb
import pytest

from helpers import rows_of
from textbayes.jobs import JOBS, reference_sql

TABLES = ("news_docs", "class_catalog", "result_lines", "run_requests")
STATEMENTS = reference_sql()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    result = JOBS[name](spark, folder)
    expected = con.sql(STATEMENTS[name])
    assert result.columns == expected.columns
    assert rows_of(result.collect()) == rows_of(expected.fetchall())
