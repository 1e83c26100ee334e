import os
from pathlib import Path

import pytest

from spanloom.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["small", "large"])
def either_size(request, spark):
    """Run a test twice: with default settings, and with thresholds low enough to force the large-input query plans."""
    low_thresholds = {
        TASK_ROWS_KEY: "3",
        BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, low_thresholds if request.param == "large" else {}):
        yield
