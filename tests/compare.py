"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def canonical(value, digits: int = 9):
    """A hashable, engine-neutral form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return canonical(value.item(), digits)
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(canonical(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(canonical(row[i]) for i in idx) for row in rel.fetchall()]


def multiset_diff(left, right, limit=5):
    """Rows only in left and only in right, at most ``limit`` of each."""
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return only_left, only_right
