"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def normalized(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda r: [str(x) for x in r])


def assert_same_rows(df, sql_rel):
    """The DataFrame and the DuckDB relation hold the same multiset of rows and column names."""
    assert list(df.columns) == list(sql_rel.columns)
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(sql_rel.fetchall())
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == b
