"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import sys
import tempfile
from datetime import datetime, timezone
from decimal import Decimal

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from ordermill.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ordermill-tests-")
    session = build_session("ordermill-tests", master="local[4]", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": scratch, "spark.ordermill.scanPartitions": "4",
                                  "spark.ordermill.statePartitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def norm(value):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.quantize(Decimal("0.01"))
    return value


def rows_of(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=repr)


def duck_rows(sql: str, base_dir: str, tables: list[str], columns: list[str]) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    rel = con.sql(sql)
    got = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    return sorted((tuple(norm(r[c]) for c in columns) for r in got), key=repr)
