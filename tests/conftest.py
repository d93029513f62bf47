import os
import tempfile
from pathlib import Path

import pytest

from strata.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("strata-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def scratch(spark):
    from strata.session import new_work_dir
    return new_work_dir(spark, "test")
