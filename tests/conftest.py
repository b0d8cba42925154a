"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os

import pytest

from pricepanel.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str = "sf0.01") -> str:
    return f"{data_root().rstrip('/')}/{sf}"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return f"{data_root().rstrip('/')}/odd"
