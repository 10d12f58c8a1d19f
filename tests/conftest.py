import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from hitlens.session import build_session

    session = build_session("local[4]", shuffle_partitions=8, app_name="hitlens-tests",
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="hitlens-test-ckpt-"),
                                   "spark.ui.showConsoleProgress": "false"})
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
