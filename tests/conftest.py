import os
import tempfile
import time

import pytest

from marquee.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # Python-side timestamps (collect) in UTC, like the session time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    s = build_session("local[8]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
