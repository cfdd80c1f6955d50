"""Compare a Spark result with a DuckDB statement of the same result over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["game_schedule", "lineup_entries", "player_day_entries", "roster_snapshots", "landed_files",
              "team_batting_payloads", "events", "orders"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return v + 0.0
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x) for x in rec))
    def cell(x):
        if x is None:
            return (0, "")
        if isinstance(x, bool):
            return (1, str(x))
        if isinstance(x, (int, float)):
            return (2, round(float(x), 4))
        return (3, str(x))

    def key(t):
        return tuple(cell(x) for x in t)
    return sorted(out, key=key)


def assert_same_rows(spark_df, duck_df: pd.DataFrame, tol: float = 1e-6) -> None:
    """Same multiset of rows; doubles equal within ``tol`` (absolute or relative)."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    a, b = rows_of(got, cols), rows_of(duck_df, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for col, x, y in zip(cols, ra, rb):
            numeric = (int, float)
            if isinstance(x, numeric) and isinstance(y, numeric) and not isinstance(x, bool) \
                    and not isinstance(y, bool):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (col, ra, rb)
            else:
                assert x == y, (col, ra, rb)
