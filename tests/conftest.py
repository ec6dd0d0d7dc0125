import os

import pytest

from starmart.session import build_session, shared_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="starmart-tests", shuffle_partitions=8)
    shared_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
