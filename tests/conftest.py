import os

import pytest

from ironledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    session = build_session(master="local[4]", app="ironledger-tests", shuffle_partitions=4,
                            conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
