"""Helpers shared by the tests: building frames and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from orderlens import schemas

TABLES = list(schemas.DECLARED)


def make(spark, schema, rows):
    """A DataFrame from tuples in schema order."""
    return spark.createDataFrame(rows, schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (0, "") if math.isnan(v) else (1, float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return (1, float(v))
    if isinstance(v, bool):
        return (5, str(v))
    if isinstance(v, int):
        return (1, float(v))
    if hasattr(v, "isoformat"):
        return (2, v.isoformat())
    if isinstance(v, (dict, tuple, list)):  # structs are rows in Spark and dicts in DuckDB
        return (3, str([_norm(x) for x in (v.values() if isinstance(v, dict) else v)]))
    return (4, str(v))


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def same_rows(got, expected) -> bool:
    """Multiset equality of row tuples; floats compared with a small tolerance."""
    a = sorted((tuple(_norm(x) for x in r) for r in got))
    b = sorted((tuple(_norm(x) for x in r) for r in expected))
    if a == b:
        return True
    if len(got) != len(expected):
        return False

    def key(r):
        return tuple(_norm(x) for x in r if not isinstance(x, float))

    return all(_close(x, y) for ra, rb in zip(sorted(got, key=key), sorted(expected, key=key))
               for x, y in zip(ra, rb))


def rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(tables_dir: str, sql: str):
    """Run reference SQL in DuckDB over the tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        try:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        except duckdb.IOException:
            continue
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()
