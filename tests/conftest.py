"""Shared fixtures: one local Spark session, the test data folder, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from arbor.session import build_session, ensure_checkpoint_dir

TABLES = ["rep_roster", "official_roster", "account_volume", "campaign_calendar"]


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="arbor-test-warehouse-")
    session = build_session("local[4]", "arbor-tests", shuffle_partitions=4,
                            extra_conf={"spark.sql.warehouse.dir": warehouse})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="arbor-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    yield con
    con.close()


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="arbor-test-out-")
