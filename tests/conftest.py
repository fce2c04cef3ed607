import os
import tempfile

import pytest

from docweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docweave-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables():
    """Folder of the smallest shared tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def tables_dir():
    return os.environ["TEST_DATA_DIR"]
