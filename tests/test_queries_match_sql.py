"""Every exact query returns the rows its plain DuckDB statement computes."""

from __future__ import annotations

import os

import pytest
from support import assert_same_rows, data_dir

from attackscope.plans import queries
from attackscope.plans.expected_sql import BY_QUERY

FOLDERS = [name for name in ("sf0.01", "odd") if os.path.isdir(data_dir(name))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(queries, name)(spark, path)
    assert_same_rows(df, BY_QUERY[name], path)
