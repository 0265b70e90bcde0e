"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "dns_requests", "access", "interval_access", "trends", "suffix_rules", "blocklist", "external_lists",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object:
            out[c] = s.astype(object).where(s.notna(), None)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
    return out


def differences(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Mismatches between two results: columns, row counts and values
    (doubles within ``rel``).  Empty when they agree."""
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns {list(got.columns)} != {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"rows {len(got)} != {len(want)}")
        return problems
    g, w = _normal(got), _normal(want)
    floats = [c for c in g.columns if g[c].dtype == "float64" and not np.allclose(g[c].dropna() % 1, 0)]
    keys = [c for c in g.columns if c not in floats]
    rounded = {c: 6 for c in floats}
    gs = g.round(rounded).sort_values(list(g.columns), na_position="last").reset_index(drop=True)
    ws = w.round(rounded).sort_values(list(w.columns), na_position="last").reset_index(drop=True)
    for c in keys:
        a, b = gs[c], ws[c]
        same = (a == b) | (a.isna() & b.isna())
        if not same.all():
            i = int(np.argmin(same.values))
            problems.append(f"column {c} differs at row {i}: {a.iloc[i]!r} != {b.iloc[i]!r}")
    for c in floats:
        a, b = gs[c].astype(float), ws[c].astype(float)
        same = np.isclose(a, b, rtol=rel, atol=1e-9) | (a.isna() & b.isna())
        if not same.all():
            i = int(np.argmin(same.values))
            problems.append(f"column {c} differs at row {i}: {a.iloc[i]!r} != {b.iloc[i]!r}")
    return problems
