"""Shared fixtures: one local session for the whole test run and the table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable; the small table copy with NULLs, repeats and
repeated keys sits beside them in ``odd``.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

from quarry.session import build_session

TABLES = ["subscribers", "account_updates", "shell_measures", "churn_scores", "training_runs",
          "registry_events", "webhook_deliveries", "webhook_subscriptions", "news_articles"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", shuffle_partitions=8, app="quarry-tests")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one in-memory table per table of ``sf_dir`` (loaded, not
    viewed: a view over Parquet lets DuckDB use file statistics that mishandle NaN)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    return v


def _close(a, b) -> bool:
    """Equal, or floats that a sum in another order may have rounded differently."""
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6))


def canonical(pdf: pd.DataFrame) -> list:
    """Rows as sorted tuples with floats rounded and NaN/NA as None."""
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(got: pd.DataFrame, exp: pd.DataFrame) -> None:
    assert list(got.columns) == list(exp.columns)
    a, b = canonical(got), canonical(exp)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x == y or all(_close(p, q) for p, q in zip(x, y)), (x, y)
