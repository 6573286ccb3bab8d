"""Result comparison for tests: a Spark DataFrame against DuckDB SQL over the same
Parquet tables, as multisets, with a relative tolerance on floating values."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = ("order_lines_raw", "order_line_updates", "order_csv_text")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__ in ("float", "int")), str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rounded_key(row, digits=6):
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            v = round(v, digits)
        out.append((v is None, str(v)))
    return tuple(out)


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-6, digits=4):
    """Multiset equality: rows are sorted by a rounded key, then compared value by value."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: rounded_key(r, digits))
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: rounded_key(r, digits))
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            assert _close(x, y, rel, abs_tol), f"rows differ:\n spark  {ra}\n duckdb {rb}"


def compare_with_sql(df, folder: str, sql: str, **kw):
    cols, rows = duckdb_rows(folder, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    assert_same_rows([tuple(r) for r in df.collect()], rows, **kw)
