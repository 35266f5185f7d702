"""Compare a Spark job's result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "route_points", "route_files", "grid_requests", "feed_endpoints",
    "solar_feed", "met_feed", "fetch_payloads",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        else:
            out[c] = s.astype(object).map(_plain)
    return out


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _plain(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    if v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT:
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def frames_match(spark_df, sql: str, data: str, key: list[str] | None = None,
                 rel: float = 1e-9, abs_tol: float = 1e-9) -> tuple[bool, str]:
    """Run both sides and compare as bags of rows (ordered by ``key`` or all
    columns). Returns (ok, message)."""
    left = _normalise(spark_df.toPandas())
    right = _normalise(duck(data).execute(sql).df())
    if sorted(left.columns) != sorted(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    right = right[list(left.columns)]
    if len(left) != len(right):
        return False, f"row counts differ: spark {len(left)} vs sql {len(right)}"
    order = key or list(left.columns)
    left = left.sort_values(order, kind="mergesort", na_position="last").reset_index(drop=True)
    right = right.sort_values(order, kind="mergesort", na_position="last").reset_index(drop=True)
    for c in left.columns:
        for i, (a, b) in enumerate(zip(left[c].tolist(), right[c].tolist())):
            a = None if a is pd.NaT else a
            b = None if b is pd.NaT else b
            if not _same(_plain(a), _plain(b), rel, abs_tol):
                return False, f"column {c} row {i}: spark {a!r} vs sql {b!r}"
    return True, f"{len(left)} rows match"
