import os
import tempfile

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="llm-tests-")})
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    def make(*rows):
        return spark.createDataFrame([(*r, None)[:3] for r in rows], "doc_id long, text string, source string")
    return make
