import os
import tempfile

import pytest

from aerocast.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="aerocast-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        # the checkpoint folder is a static setting: restart the session with one
        session.stop()
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session = build_session("local[4]", 8, "aerocast-tests", {"spark.checkpoint.dir": folder})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")
