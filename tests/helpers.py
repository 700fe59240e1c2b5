"""Comparison helpers: a Spark result against DuckDB reference SQL or expected rows."""

from __future__ import annotations

import glob
import math
import os
from collections.abc import Iterable

import duckdb
import pandas as pd

# Tables of a warehouse folder exposed to the reference SQL.
PROJECT_TABLES = ("site_events", "product_catalog", "order_feed", "card_txns", "air_readings",
                  "landing_files")


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` with every ``<root>/<name>.parquet`` registered as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                  and pd.isna(x)) else _norm(x) for x in rec))
    return out


def _key(row: tuple):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     columns: Iterable[str] | None = None) -> None:
    """Order-insensitive multiset equality, with a relative tolerance on floats."""
    cols = list(columns) if columns is not None else list(expected.columns)
    assert list(actual.columns) == cols or set(cols) <= set(actual.columns), (
        f"columns differ: {list(actual.columns)} vs {cols}")
    a = sorted(_rows(actual[cols]), key=_key)
    e = sorted(_rows(expected[cols]), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"row {i} differs:\n{ra}\n{re_}"


def to_pandas(df) -> pd.DataFrame:
    """Collect a small Spark result for comparison."""
    return df.toPandas()
