import os
import tempfile

import pytest

from tallyrow.session import build_session


def data_root(sf: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", shuffle_partitions=8, app="tallyrow-tests")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyrow-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
