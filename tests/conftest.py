import os
import sys
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from stormlake.session import build_session

    scratch = tempfile.mkdtemp(prefix="stormlake-tests-")
    session = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=scratch)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
