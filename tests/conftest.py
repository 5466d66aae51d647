import os

import pytest

from kpiwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", 4, app_name="kpiwatch-tests")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
