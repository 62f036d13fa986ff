"""Order-insensitive comparison of a Spark result with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rounded(row):
    return tuple(round(x, 6) if isinstance(x, float) else x for x in row)


def assert_same_rows(spark_df, expected_rows, columns=None):
    """The Spark result equals the expected rows as multisets (floats within 1e-9)."""
    got_cols = spark_df.columns
    if columns is not None:
        assert list(got_cols) == list(columns), f"columns {got_cols} != {columns}"
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=lambda r: _key(rounded(r)))
    exp = sorted((tuple(_norm(x) for x in r) for r in expected_rows), key=lambda r: _key(rounded(r)))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert len(g) == len(e), f"width {len(g)} != {len(e)}"
        assert all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n spark {g}\n   ref {e}"


def duck_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()
