"""Queries against DuckDB statements of their results on the sf0.01 and odd tables."""

import pytest

from compare import assert_same, duck
from ringlake.plans import batch, expected_sql

NAMES = sorted(expected_sql.all_sql())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, name, folder, sf001, odd):
    data_dir = sf001 if folder == "sf0.01" else odd
    cols, rows = duck(data_dir, expected_sql.sql_for(name))
    assert_same(getattr(batch, name)(spark, data_dir), rows, cols)
