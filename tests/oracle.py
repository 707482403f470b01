"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

# Columns holding the wall clock at processing time; they cannot match.
WALL_CLOCK_COLUMNS = {"processing_time", "processing_date", "aggregation_time", "aggregation_timestamp"}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in Path(base_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _is_missing(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    if isinstance(v, float) and math.isnan(v):
        return True
    try:
        return bool(pd.isna(v)) if not hasattr(v, "__len__") else False
    except (TypeError, ValueError):
        return False


def _norm(v):
    if _is_missing(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, str):
        return v
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(x) for x in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in sdf.collect()], columns=sdf.columns)


def compare(spark_df, sql: str, base_dir: str, ignore: set[str] | None = None) -> tuple[bool, str]:
    """Return (equal, message) comparing columns and rows (order-insensitive)."""
    skip = WALL_CLOCK_COLUMNS | (ignore or set())
    left = spark_rows(spark_df)
    right = duckdb_result(sql, base_dir)
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    cols = [c for c in left.columns if c not in skip]
    a, b = rows_of(left, cols), rows_of(right, cols)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    if diffs:
        return False, f"{len(diffs)} rows differ, first: {diffs[0]}"
    return True, f"{len(a)} rows equal"
