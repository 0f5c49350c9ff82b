import os
import tempfile

import pytest

from headway.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="headway-tests-")
    s = build_session("local[4]", app_name="headway-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": scratch})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(scratch)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="headway-case-")
