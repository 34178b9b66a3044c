"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from sightline.session import build_session
from sightline.sources.tables import SCHEMAS

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("sightline-tests", master="local[4]", shuffle_partitions=4,
                      checkpoint_dir=tempfile.mkdtemp(prefix="sightline-tests-"),
                      driver_memory="6g")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections with the raw tables as views, one per data folder."""
    conns = {}

    def get(root: str):
        if root not in conns:
            con = duckdb.connect()
            for t in SCHEMAS:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
            conns[root] = con
        return conns[root]
    yield get
    for c in conns.values():
        c.close()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="sightline-test-")
