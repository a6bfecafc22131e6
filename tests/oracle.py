"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_query(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 0.0, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v) + 0.0, 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-6):
    """Equal columns, row count and values (doubles within ``rel``), order ignored."""
    got = spark_df.toPandas() if not isinstance(spark_df, pd.DataFrame) else spark_df
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)

    def rows(frame):
        out = []
        for rec in frame.itertuples(index=False, name=None):
            out.append(tuple(_norm(v) for v in rec))
        return out

    if key is not None:
        idx = [cols.index(k) for k in key]
        ga = {tuple(r[i] for i in idx): r for r in rows(got)}
        ea = {tuple(r[i] for i in idx): r for r in rows(expected)}
        assert len(ga) == len(got), "duplicate keys in result"
        assert set(ga) == set(ea), (list(set(ga) - set(ea))[:5], list(set(ea) - set(ga))[:5])
        pairs = [(ga[k], ea[k]) for k in ga]
    else:
        ga = sorted(rows(got), key=lambda r: str([(x is None, x) for x in r]))
        ea = sorted(rows(expected), key=lambda r: str([(x is None, x) for x in r]))
        pairs = list(zip(ga, ea))
    bad = []
    for g, e in pairs:
        for c, x, y in zip(cols, g, e):
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, float) or isinstance(y, float):
                ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6)
            else:
                ok = x == y
            if not ok:
                bad.append((c, x, y, g[:3]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
