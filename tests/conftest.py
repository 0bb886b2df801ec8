"""Shared fixtures: one local Spark session, the table folders, and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from tenantry import model, session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="tenantry-tests-")
    s = session.builder("local[4]", 4, ck).getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return table_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return table_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str, tables=None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables or (model.SHOP_TABLES + ["stock_movements", "dump_lines"]):
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", format(v.normalize(), "f"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", format(decimal.Decimal(v).normalize(), "f"))
    if isinstance(v, float):
        return ("float", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v))
    if isinstance(v, dict):
        return ("struct", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    if hasattr(v, "asDict"):
        return ("struct", tuple(_norm(x) for x in v))
    return ("str", v)


def normalise(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_same(spark_df, con, sql: str):
    got = normalise(spark_df.collect())
    want = normalise(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    for g, w in zip(got, want):
        assert g == w, f"Spark {g} != reference {w}"
