"""Helpers shared by the tests: DuckDB views over a data folder and
order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

DIGITS = 6


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")


def data_folder(name: str) -> str:
    """A folder beside the scale folders; the test is skipped when it is absent
    (the small copy with nulls and repeated keys is optional)."""
    import pytest

    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder in TEST_DATA_DIR")
    return path


def duck_connect(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, DIGITS)
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return norm_value(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def diff_rows(got, want, limit: int = 5) -> str:
    """Empty when equal as multisets; otherwise a short description."""
    g, w = norm_rows(got), norm_rows(want)
    if g == w:
        return ""
    extra, missing = g - w, w - g
    lines = [f"got {sum(g.values())} rows, want {sum(w.values())}; "
             f"{sum(extra.values())} unexpected, {sum(missing.values())} missing"]
    lines += [f"  + {r}" for r in list(extra)[:limit]]
    lines += [f"  - {r}" for r in list(missing)[:limit]]
    return "\n".join(lines)
