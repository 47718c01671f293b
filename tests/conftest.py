import os

import pytest

from freightline.session import LAKE_CONF, build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", 8, "freightline-tests")
    session.sparkContext.setLogLevel("ERROR")
    base = tmp_path_factory.mktemp("freightline")
    session.conf.set(LAKE_CONF, str(base / "lake"))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(base / "checkpoints"))
    yield session


@pytest.fixture()
def fresh_lake(spark, tmp_path):
    """A lake folder of its own for tests that write tables."""
    old = spark.conf.get(LAKE_CONF)
    spark.conf.set(LAKE_CONF, str(tmp_path / "lake"))
    yield str(tmp_path / "lake")
    spark.conf.set(LAKE_CONF, old)
