"""Every query that has reference SQL returns what the SQL returns on DuckDB."""

import os

import pytest

from compare import assert_same, data_root, duckdb_result
from tickframe.plans import jobs
from tickframe.plans.sql import load_all


SQL = load_all()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name):
    tables = os.path.join(data_root(), "sf0.01")
    got = getattr(jobs, name)(spark, tables).toPandas()
    want = duckdb_result(SQL[name], tables)
    assert_same(got, want)
