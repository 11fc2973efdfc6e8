"""Shared fixtures: one local Spark session and the folders of landed tables.

The tables live under the folder named by the ``TEST_DATA_DIR`` environment variable,
which holds ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` (a small copy with nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from tickerpulse.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="tickerpulse-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
