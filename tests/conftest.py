import os
import time

import pytest
from pyspark.sql import SparkSession

from claimwise.session import build_session

# Timestamps collected to Python are rendered in the process time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        master="local[8]",
        app_name="claimwise-tests",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "8g"},
    )
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
