import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fleetzones.session import MIN_SLICE_ROWS, build_session, configured
from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("fleetzones-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Split even small groups into many slices to exercise the hot-key handling used at scale."""
    with configured(spark, {MIN_SLICE_ROWS.key: "1"}):
        yield
