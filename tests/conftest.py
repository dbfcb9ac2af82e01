import os

import pytest

from tidewater.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def table_dir(scale: str) -> str:
    return f"{DATA_DIR}/{scale}"


@pytest.fixture(scope="session")
def spark():
    session = build_session("tidewater-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return table_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return table_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return table_dir("odd")
