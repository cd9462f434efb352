"""Order-free comparison of query results; floats compare with a relative
tolerance, since parallel sums add in a different order."""

import datetime as dt
import math

import pandas as pd

REL_TOL = 1e-9


def _cell(x):
    if x is None or x is pd.NA or x is pd.NaT or (isinstance(x, float) and math.isnan(x)):
        return "None"
    if isinstance(x, (bytes, bytearray)):
        return x.decode()
    if isinstance(x, dt.date) and not isinstance(x, dt.datetime):
        x = pd.Timestamp(x)
    if isinstance(x, dt.datetime) and not isinstance(x, pd.Timestamp):
        x = pd.Timestamp(x)
    if isinstance(x, pd.Timestamp):
        if x.tzinfo is not None:
            x = x.tz_convert(None)
        return x.isoformat()
    if isinstance(x, float):
        return str(int(x)) if x.is_integer() and abs(x) < 2**53 else x
    if hasattr(x, "item"):
        return _cell(x.item())
    return str(x)


def _key(row):
    return tuple(f"{c:.5g}" if isinstance(c, float) else c for c in row)


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(rows, key=_key)


def _same(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        try:
            return math.isclose(float(x), float(y), rel_tol=REL_TOL, abs_tol=1e-9)
        except ValueError:
            return False
    return x == y


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = normalise(got), normalise(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        if not all(_same(x, y) for x, y in zip(ra, rb)):
            raise AssertionError(f"row {ra} differs from expected {rb}")
