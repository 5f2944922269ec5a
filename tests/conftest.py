"""Shared fixtures: one local session, the test table folders, a fresh store per test."""

from __future__ import annotations

import os
import tempfile

import pytest

from clickguard.session import build_session


def data_dir(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        **{
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.clickguard.warehouse": os.path.join(scratch, "warehouse"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "spark-warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def sf_small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf_mid():
    return data_dir("sf0.01")
