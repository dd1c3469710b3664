"""Shared fixtures: a local Spark session, the test tables and a DuckDB view of them.

The folder holding the scaled table sets (sf0.001, sf0.01, sf0.1) and the
small ``odd`` set (nulls, repeated rows, repeated keys) is taken from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["client_records", "listing_records", "upload_lines", "filter_requests"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("brickwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        ckpt = tempfile.mkdtemp(prefix="brickwise-tests-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", ckpt)
        session.sparkContext.setCheckpointDir(ckpt)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root()}/odd"


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _plain(v):
    if v is None:
        return None
    if v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_plain(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]

    def key(r):
        return tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in r)

    return sorted(rows, key=key)


def _close(u, v) -> bool:
    if u is None or v is None:
        return u is None and v is None
    if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
        return math.isclose(float(u), float(v), rel_tol=1e-9, abs_tol=1e-9)
    return str(u) == str(v)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as multisets of rows, columns in the same order, floats to 1e-9."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    for a, e in zip(_rows(actual), _rows(expected)):
        assert len(a) == len(e)
        assert all(_close(u, v) for u, v in zip(a, e)), f"{a} != {e}"
