"""Every query with a DuckDB statement must return the same rows at sf0.01."""

import os
from importlib import resources

import pytest

from ledgerhouse.plans import catalog
from tests.oracle import compare

SQL_DIR = resources.files("ledgerhouse.plans") / "sql"
NAMES = sorted(f.name[:-4] for f in SQL_DIR.iterdir() if f.name.endswith(".sql"))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, sf001, name):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    df = getattr(catalog, name)(spark, sf001)
    ok, detail = compare(df, sql, sf001)
    assert ok, f"{name}: {detail}"


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql_on_odd_rows(spark, data_dir, name):
    """The same agreement on a small copy with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables next to the scale folders")
    sql = (SQL_DIR / f"{name}.sql").read_text()
    ok, detail = compare(getattr(catalog, name)(spark, odd), sql, odd)
    assert ok, f"{name}: {detail}"
