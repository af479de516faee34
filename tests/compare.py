"""Comparing a Spark result with a DuckDB result over the same input tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["daily_bars", "bar_feed", "predictions", "price_files", "exchanges"]


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.map(lambda v: None if pd.isna(v) else (
            v.date().isoformat() if v == v.normalize() else v.isoformat()))
    return s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                 else (v.isoformat() if hasattr(v, "isoformat") else v))


def _is_numeric(s: pd.Series) -> bool:
    return pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s)


def _sort_key(s: pd.Series) -> pd.Series:
    return s.astype(str) if s.dtype == object else s


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rtol=1e-6, atol=1e-9):
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    assert len(spark_df) == len(duck_df), (len(spark_df), len(duck_df))
    if len(spark_df) == 0:
        return
    a, b = spark_df.copy(), duck_df.copy()
    for c in a.columns:
        a_num = _is_numeric(a[c].dropna()) if a[c].notna().any() else _is_numeric(b[c])
        if a_num and _is_numeric(b[c]) or (a[c].isna().all() and _is_numeric(b[c])):
            a[c] = pd.to_numeric(a[c], errors="coerce").astype("float64")
            b[c] = pd.to_numeric(b[c], errors="coerce").astype("float64")
        else:
            a[c], b[c] = _normalise(a[c]).astype(object), _normalise(b[c]).astype(object)
    def integral(s: pd.Series) -> bool:
        v = s.dropna()
        return s.dtype == "float64" and bool((v == v.round()).all())

    keys = ([c for c in a.columns if a[c].dtype == object]
            + [c for c in a.columns if integral(a[c]) and integral(b[c])])
    keys = keys or list(a.columns)

    def order(df: pd.DataFrame) -> pd.DataFrame:
        return df.sort_values(keys, na_position="last", key=_sort_key).reset_index(drop=True)

    a, b = order(a), order(b)
    for c in a.columns:
        if a[c].dtype == "float64":
            x, y = a[c].to_numpy(), b[c].to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True) | (np.isinf(x) & (x == y))
            bad = np.where(~ok)[0]
            assert len(bad) == 0, f"{c}: {len(bad)} rows differ, e.g. row {bad[0]}: {x[bad[0]]} vs {y[bad[0]]}"
        else:
            diff = [i for i, (x, y) in enumerate(zip(a[c], b[c])) if x != y]
            assert not diff, f"{c}: {len(diff)} rows differ, e.g. {a[c][diff[0]]!r} vs {b[c][diff[0]]!r}"
