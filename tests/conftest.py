import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _session():
    from cadastra.session import build_session
    return build_session("local[*]", "cadastra-tests", shuffle_partitions=8)


@pytest.fixture(scope="session")
def spark():
    session = _session()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def test_data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data_dir):
    return f"{test_data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(test_data_dir):
    return f"{test_data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(test_data_dir):
    return f"{test_data_dir}/odd"


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
