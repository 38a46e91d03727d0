"""Row comparison helpers for the tests."""

from __future__ import annotations

import decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(values) -> list[tuple]:
    """Rows as sorted tuples, floats rounded, so bags of rows compare equal."""
    return sorted((tuple(_norm(x) for x in r) for r in values), key=_key)
