import os

import pytest

from tests.made_up import write_edge_case_tables
from theftmart.operators.sizing import BROADCAST_BYTES_SETTING, MIN_SLICE_ROWS_SETTING
from theftmart.session import build_session, changed_settings
from theftmart.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a time zone far from UTC to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_dir / "scratch"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size so that a few dozen rows are split across tasks."""
    with changed_settings(spark, {MIN_SLICE_ROWS_SETTING: 20}):
        yield


@pytest.fixture
def no_broadcasts(spark, tiny_slices):
    """Disable broadcast joins, in addition to `tiny_slices`, to simulate cluster-scale tables."""
    with changed_settings(
        spark, {BROADCAST_BYTES_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse")).initialise()
