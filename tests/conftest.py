"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import duckdb
import pytest

from tagweave.session import local_session
from tagweave.sources.tables import COMMUNITY_TABLES, SCHEMAS

# Python-side datetimes compared with Spark's must share Spark's UTC session zone.
os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1) or of the odd-rows copy."""
    if scale == "odd":
        return os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(data_dir(), "odd")) else os.path.join(data_dir(), "odd")
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tests-", dir="/tmp")})
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*SCHEMAS, *COMMUNITY_TABLES]:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def assert_same(got: list[tuple], expected: list[tuple], label: str = "") -> None:
    if got != expected:
        g, e = set(got), set(expected)
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(expected)} expected; "
            f"unexpected {sorted(g - e, key=repr)[:3]}; missing {sorted(e - g, key=repr)[:3]}"
        )


def rewrite_tables(spark, folder: str, contents: dict[str, list[tuple]]) -> None:
    """Write small tables with their declared schemas into ``folder``, replacing those of the same name."""
    for name, rows in contents.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
