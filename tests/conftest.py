"""Shared fixtures: one local Spark session, the test-data folders and a
DuckDB connection over the same Parquet tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUTS = ("customers", "accounts", "txns", "account_updates", "segment_thresholds", "run_params")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]").appName("callwise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="callwise-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUTS:
        f = os.path.join(path, f"{t}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    return con
