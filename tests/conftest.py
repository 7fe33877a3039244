import os
import tempfile

import pytest

from quarry.session import build_session

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A folder of test tables below ``TEST_DATA_DIR`` (``sf0.001``, ``odd``, ...)."""
    return os.path.join(TEST_DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="quarry-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    scratch = tempfile.mkdtemp(prefix="quarry-tests-")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch + "/checkpoints")
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.conf.set("quarry.output.dir", scratch + "/output")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="quarry-test-")
