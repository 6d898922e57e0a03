"""Shared fixtures: one local Spark session, the test tables, and a DuckDB helper."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import duckdb
import pandas as pd
import pytest

# Collected timestamps become naive datetimes in the process time zone; the
# comparisons with DuckDB's UTC values assume UTC.
os.environ["TZ"] = "UTC"
time.tzset()

from tradewind.session import build_session

TABLES = ("tick_records", "feed_frames", "tick_rows", "bar_rows", "instruments")


def data_dir(name: str) -> str:
    """Folder of one table set (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tradewind-tests", shuffle_partitions=4,
                            extra={"spark.ui.enabled": "false", "spark.sql.adaptive.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tradewind-tests-"))
    yield session
    session.stop()


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL with each table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, tuple):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (list,)) or type(value).__name__ == "ndarray":
        return tuple(_norm(v) for v in list(value))
    if isinstance(value, pd.Timestamp):
        value = value.tz_localize(None) if value.tzinfo is not None else value
        return value.to_pydatetime()
    if type(value) is dt.date:  # pandas has dates as midnights
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(df) -> list[tuple]:
    """Rows of a Spark or pandas frame as plain tuples, timestamps naive UTC."""
    if isinstance(df, pd.DataFrame):
        records = df.astype(object).where(df.notna(), None).itertuples(index=False, name=None)
        return [tuple(_norm(v) for v in r) for r in records]
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(actual, expected, key: int, rel: float = 0.0):
    """Equal multisets of rows; floats equal exactly unless a relative tolerance is given."""
    a = sorted(rows_of(actual), key=lambda r: tuple(str(v) for v in r[:key]))
    e = sorted(rows_of(expected), key=lambda r: tuple(str(v) for v in r[:key]))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                elif rel == 0:
                    assert float(va) == float(ve), (ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_)
