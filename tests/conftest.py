import os
import tempfile

import pytest

from stockroom.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("local[4]", 4, checkpoint_dir=scratch + "/checkpoints")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    # The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment, with no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
