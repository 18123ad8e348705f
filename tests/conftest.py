"""Shared fixtures: one local Spark session, DuckDB views over the test tables, result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from tidewater.session import build_session
from tidewater.sources.tables import SCHEMAS, table_path

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tidewater-tests", master="local[8]", conf={"spark.sql.shuffle.partitions": "8"}
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-ckpt-"))
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.12g}"))
    if isinstance(value, dict):
        return ("map", tuple(sorted((normalize(k), normalize(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    picked = con.sql(f"SELECT {', '.join(columns)} FROM rel") if rel.columns != columns else rel
    return Counter(tuple(normalize(v) for v in row) for row in picked.fetchall())


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
