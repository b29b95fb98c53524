"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(records: list[tuple], keys: list[int]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in (r[i] for i in keys)))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(spark_df, duck_con, sql: str, keys: list[str], rel: float = 1e-9, abs_: float = 1e-9,
                     ignore: tuple[str, ...] = ()) -> int:
    """Assert equal row multisets; returns the number of rows."""
    cols = [c for c in spark_df.columns if c not in ignore]
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    cur = duck_con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    pos = [names.index(c) for c in cols]
    ref_rows = [tuple(r[i] for i in pos) for r in cur.fetchall()]
    idx = [cols.index(k) for k in keys if k in cols]
    a, b = _rows(got, idx), _rows(ref_rows, idx)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel, abs_) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(a)
