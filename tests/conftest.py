"""Shared fixtures: a local Spark session, the test table folders and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["inspection_rows", "fetch_pages", "source_columns", "threshold_lists"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventcast-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("eventcast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as tuples of plain values (NaN and NaT as None), sorted."""
    rows = [tuple(_value(v) for v in row) for row in df[columns].astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(_sort_key(v) for v in r))


def _value(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(_value(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_value(x) for x in v.tolist())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(v):
    return (v is None, str(v))


def assert_same_rows(spark_df, sql: str, folder: str, approx: float = 1e-6) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows."""
    columns = spark_df.columns
    left = normalise(spark_df.toPandas(), columns)
    right = normalise(duck(folder).execute(sql).df(), columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (lr, rr) in enumerate(zip(left, right)):
        for c, a, b in zip(columns, lr, rr):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= approx * max(1.0, abs(b)), f"{c} row {i}: {a} != {b}\n{lr}\n{rr}"
            else:
                assert a == b, f"{c} row {i}: {a!r} != {b!r}\n{lr}\n{rr}"
