"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "instruments", "quote_bars", "quote_ticks", "backup_ticks",
    "terminal_bars", "terminal_ticks", "spread_store", "demo_rows",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").astype("float64").where(s.notna())
        elif s.dtype == object and len(s) and any(hasattr(v, "isoformat") for v in s.dropna()[:5]):
            s = pd.to_datetime(s).astype("datetime64[us]").astype("int64").astype("float64").where(s.notna())
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and set(s.dropna().map(type)) <= {bool, np.bool_}:
            s = s.astype("object")
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        out[c] = s
    return out


def assert_same(spark_df, con, sql: str, rel: float = 1e-9) -> int:
    """Order-insensitive comparison with a relative tolerance on numbers."""
    got = _normalise(spark_df.toPandas())
    exp = _normalise(con.execute(sql).df())
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"rows: spark {len(got)} vs duckdb {len(exp)}"
    if len(got) == 0:
        return 0
    keys = list(got.columns)
    g = got.sort_values(keys, na_position="last").reset_index(drop=True)
    e = exp.sort_values(keys, na_position="last").reset_index(drop=True)
    for c in keys:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            both_nan = a.isna() & b.isna()
            close = np.isclose(a.fillna(0), b.fillna(0), rtol=rel, atol=1e-12)
            bad = ~(both_nan | (close & a.notna() & b.notna()))
        else:
            bad = ~((a == b) | (a.isna() & b.isna()))
        assert not bad.any(), f"column {c} differs in {int(bad.sum())} rows, e.g.\n{g[bad].head()}\n{e[bad].head()}"
    return len(got)
