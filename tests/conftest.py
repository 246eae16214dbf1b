"""Shared fixtures: one local Spark session, the test tables and DuckDB views over them.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from ledgerflow.session import build_session

TABLES = ["blocks", "txs", "logs", "token_transfers", "contracts", "topic_messages"]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "ledgerflow-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-tests-"))
    yield session
    session.stop()


_DUCK = {}


def duck(name: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ledger table of dataset ``name``."""
    if name not in _DUCK:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(name)}/{t}.parquet')")
        _DUCK[name] = con
    return _DUCK[name]
