import os

import pytest

from playtrail.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(app="playtrail-tests", cores="*", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"
