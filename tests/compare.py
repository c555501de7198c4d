"""Order-insensitive comparison of result rows from Spark and DuckDB.

Rows are matched after sorting on a coarse form of every value, then compared
value by value: floating-point numbers within a relative tolerance (sums may
be added in any order), everything else exactly.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _scalar(value):
    """Plain Python value with every kind of NULL turned into None."""
    if value is None:
        return None
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_scalar(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _scalar(v)) for k, v in value.items()))
    try:
        import pandas as pd

        if value is pd.NaT or (not isinstance(value, (str, bytes)) and pd.isna(value)):
            return None
        if isinstance(value, pd.Timestamp):
            value = value.to_pydatetime()
    except (TypeError, ValueError):
        pass
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value.is_integer() and abs(value) < 2**53:
            return int(value)
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if value.time() == dt.time(0):
            return value.date().isoformat()
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _coarse(value):
    if isinstance(value, float):
        if value == 0:
            return 0.0
        return float(f"{value:.4g}")
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", _coarse(v) if v is not None else 0)
                 for v in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not (
            isinstance(a, int) and isinstance(b, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(pdf) -> list[tuple]:
    rows = [tuple(_scalar(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def diff(first_pdf, second_pdf, limit: int = 5) -> str:
    """Empty string when both frames hold the same rows and columns, else a report."""
    if list(first_pdf.columns) != list(second_pdf.columns):
        return f"columns differ: {list(first_pdf.columns)} vs {list(second_pdf.columns)}"
    a, b = rows_of(first_pdf), rows_of(second_pdf)
    if len(a) != len(b):
        return f"{len(a)} vs {len(b)} rows"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    if not bad:
        return ""
    lines = [f"{len(bad)} of {len(a)} rows differ"]
    for x, y in bad[:limit]:
        lines += ["  first : " + repr(x), "  second: " + repr(y)]
    return "\n".join(lines)
