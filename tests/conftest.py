"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from admitlens.session import build_session

TABLES = ["institutions", "school_aliases", "published_counts", "scenarios",
          "raw_submissions", "result_pages"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "admitlens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the stored tables of ``data_dir`` registered as views under their names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def normalized(rows, digits: int = 9) -> list[tuple]:
    """Rows with floats rounded, sorted with NULLs placed first, for order-free comparison."""
    def fix(v):
        if isinstance(v, float):
            return round(v, digits)
        return v
    out = [tuple(fix(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is not None, str(v)) for v in r))
