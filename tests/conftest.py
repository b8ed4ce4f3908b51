import os
from pathlib import Path

import pytest

from roadbeat.session import build_session
from roadbeat.workspace import SHARED_FOLDER_SETTING
from tests import odd_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving, to expose code that assumes UTC."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("roadbeat-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the folder containing the datasets for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(spark):
    """Return small edge-case inputs as Arrow tables keyed by name."""
    return odd_data.build_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory):
    """Write the edge-case tables to a temporary folder and return its path."""
    return odd_data.write_tables(odd_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    """Parametrise a test over the realistic sample dataset and the edge-case dataset."""
    return data_root / "sf0.01" if request.param == "sample" else odd_dir
