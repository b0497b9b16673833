import os
import tempfile

import pytest

from feedpulse.session import build_session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="feedpulse-tests-")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g",
                                   "spark.checkpoint.dir": scratch + "/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
