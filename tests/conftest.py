"""Shared fixtures: one local Spark session, the test data folder and a DuckDB connection factory."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from nutrispark.session import build_session

    session = build_session(
        "nutrispark-tests", master="local[4]",
        **{"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4",
           "spark.checkpoint.dir": tempfile.mkdtemp(prefix="nutrispark-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def connect(root: str):
        con = duckdb.connect()
        for table in ("usda_foods", "off_products", "off_edits", "recipe_lines"):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
        return con

    return connect
