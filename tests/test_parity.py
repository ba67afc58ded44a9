"""Every query with reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

import duckdb_check
from cases import WITH_SQL


@pytest.mark.parametrize("name", sorted(WITH_SQL))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    query, sql = WITH_SQL[name]
    duckdb_check.assert_same(query(spark, tables), sql, tables)
