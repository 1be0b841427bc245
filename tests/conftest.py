import logging
import os

import pytest

from tests.awkward import EdgeCaseTableGenerator
from tests.support import append_parquet_file, session_settings
from viewlake.schemas import INPUT_TABLE_SCHEMAS
from viewlake.session import get_spark_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_spark_session("viewlake-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def job_figures_are_logged(caplog):
    caplog.set_level(logging.INFO, "viewlake")


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sample tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return EdgeCaseTableGenerator(seed=1).write(
        tmp_path_factory.mktemp("awkward"), *INPUT_TABLE_SCHEMAS
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLE_SCHEMAS:
        append_parquet_file(output_dir, table, [])
    return str(output_dir)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs run like large ones."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, spark_conf):
        yield
