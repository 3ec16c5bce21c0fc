import os

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = str(tmp_path_factory.mktemp("ckpt"))
    s = build_session("local[4]", 4, extra={"spark.checkpoint.dir": ckpt})
    yield s
    s.stop()
