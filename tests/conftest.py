import os
from pathlib import Path

import pytest

from skytrace.operators.timeline import MIN_HOT_ROWS_SETTING
from skytrace.session import build_session
from tests import awkward
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC SparkSession to catch results that depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
    }
    session = build_session("skytrace-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_series_are_hot(spark):
    """Set the hot-key row threshold to zero so that small inputs also exercise skew handling."""
    spark.conf.set(MIN_HOT_ROWS_SETTING, "0")
    yield
    spark.conf.unset(MIN_HOT_ROWS_SETTING)
