import os
import tempfile

import pytest

from lodgewise.session import build_session


def _data_dir() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the environment only.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", "lodgewise-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "8g"})
    # Tests write into their own scratch folder when the session names none.
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="lodgewise-test-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
