"""Comparison of a Spark result with an expected one, value by value."""

from __future__ import annotations

import math

import pandas as pd


def frame(rows: pd.DataFrame) -> pd.DataFrame:
    """Time zone-aware columns as naive UTC, so Spark and DuckDB results compare."""
    out = rows.copy()
    for col in out.columns:
        if isinstance(out[col].dtype, pd.DatetimeTZDtype):
            out[col] = out[col].dt.tz_convert("UTC").dt.tz_localize(None)
    return out


def _missing(value) -> bool:
    return value is None or value is pd.NaT or (not isinstance(value, (str, bytes)) and pd.api.types.is_scalar(value)
                                               and pd.isna(value) and not isinstance(value, float))


def same_value(a, b, rel: float = 1e-6) -> bool:
    """Equal values; floats within ``rel``, NaN equal to NaN (pandas shows NULL floats as NaN on both sides)."""
    if _missing(a) or _missing(b):
        # pandas shows a NULL of a Spark integer column as float NaN, of a DuckDB one as <NA>.
        return all(_missing(v) or (isinstance(v, float) and math.isnan(v)) for v in (a, b))
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str]) -> None:
    """Same columns, same number of rows, and equal values row by row after sorting on ``key``."""
    actual, expected = frame(actual), frame(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    a = actual.sort_values(key, na_position="first").reset_index(drop=True)
    e = expected.sort_values(key, na_position="first").reset_index(drop=True)
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            assert same_value(x, y), f"{col} row {i}: {x!r} != {y!r}; key {a.loc[i, key].tolist()}"
