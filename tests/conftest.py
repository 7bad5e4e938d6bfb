import os

import pytest

from deskpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="deskpulse-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("deskpulse.as_of", "2025-03-01 00:00:00")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
