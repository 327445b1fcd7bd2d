"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], tol: float = 1e-9) -> None:
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    a = {r[: len(key)]: r for r in rows_of(actual, key + [c for c in cols if c not in key])}
    e = {r[: len(key)]: r for r in rows_of(expected, key + [c for c in cols if c not in key])}
    assert len(a) == len(actual), "duplicate keys in result"
    assert set(a) == set(e), (sorted(set(a) - set(e))[:5], sorted(set(e) - set(a))[:5])
    names = key + [c for c in cols if c not in key]
    for k, row in a.items():
        for name, x, y in zip(names, row, e[k]):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (k, name, x, y)
            else:
                assert x == y, (k, name, x, y)
