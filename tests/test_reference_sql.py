"""Every query that has reference SQL gives the same rows as the SQL in DuckDB,
on the small tables and on the odd tables (NULLs, repeated rows and keys)."""

import pytest

from orderlens.plans import runs
from orderlens.reference_sql import available, reference_sql
from tests.helpers import duckdb_rows, rows, same_rows

QUERIES = [name for name in available() if hasattr(runs, f"run_{name}")]


def test_every_sql_file_has_a_query():
    assert set(QUERIES) == set(available())


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    tables = small_dir if which == "small" else odd_dir
    df = getattr(runs, f"run_{name}")(spark, tables)
    cols, expected = duckdb_rows(tables, reference_sql(name))
    assert df.columns == cols
    got = rows(df)
    assert same_rows(got, expected), f"{name}: {len(got)} rows vs {len(expected)} expected"
