"""Compare a Spark result with the same result stated in SQL and run by
DuckDB over the same Parquet tables."""

import datetime as dt
import glob
import math
import os

import duckdb


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if v is None:
        return ("",)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    return ("s", str(v))


def _key(row):
    return tuple((0, x[1] if len(x) > 1 else 0) if x[0] == "n" else (1, str(x)) for x in row)


def _close(a, b):
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_equal(spark_rows, duck_rows):
    """True when both multisets of rows agree (floats to 1e-9)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(left) != len(right):
        return False, f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: {a} != {b}"
    return True, ""


def check(df, sql: str, tables_dir: str):
    con = duck(tables_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    ok, why = rows_equal([tuple(r) for r in df.collect()], expected)
    assert ok, why
