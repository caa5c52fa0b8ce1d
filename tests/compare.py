"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def normalize(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value + 0.0
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "asDict"):  # a Spark struct: compare as field -> value pairs
        return normalize(value.asDict(), digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v, digits)) for k, v in value.items()))
    return value


def _sortable(v):
    if isinstance(v, float):
        return f"{v:.5e}"
    if isinstance(v, tuple):
        return tuple(_sortable(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), str(_sortable(v))) for v in row)


def rows_of(df):
    return [tuple(normalize(v) for v in r) for r in df.collect()]


def close(a, b, rel: float = 1e-6, abs_tol: float = 0.0) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and (isinstance(a, float) or isinstance(b, float)):
        return abs(a - b) <= max(rel * max(1e-3, abs(a), abs(b)), abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-6, abs_tol: float = 0.0) -> None:
    """Same rows in any order; ``abs_tol`` admits a difference of one unit in a rounded last digit."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    bad = [(x, y) for x, y in zip(a, e) if not close(x, y, rel, abs_tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
