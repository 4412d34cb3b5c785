"""Each query with an expected-rows SQL file equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os
from importlib import resources

import pytest

from shopledger.plans import runs
from tests.conftest import assert_same_rows, data_dir, duck_rows, duck_views, rows_of

SQL_DIR = resources.files("shopledger.operators") / "sql"
QUERIES = sorted(p.name[:-4] for p in SQL_DIR.iterdir() if p.name.endswith(".sql"))
FOLDERS = ("odd", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_equals_expected_sql(spark, name, folder):
    path = os.path.join(data_dir(), folder)
    got = rows_of(getattr(runs, name)(spark, path))
    expected = duck_rows(duck_views(path), (SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows(got, expected)
