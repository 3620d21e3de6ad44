import os

import pytest

from reusekit.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", "reusekit-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    checkpoint_root(s)
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]
