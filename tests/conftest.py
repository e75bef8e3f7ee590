import os
import tempfile

import pytest

from skyledger.session import local_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 landing tables."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="skyledger-test-")
    session = local_session(cores=4, shuffle_partitions=4, app_name="skyledger-tests", checkpoint_dir=folder)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return data_dir("sf0.001")
